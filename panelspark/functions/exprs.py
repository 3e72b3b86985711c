"""Null-safe arithmetic and statistics as Spark column expressions.

Spark 4 runs in ANSI mode, where ``x / 0`` raises. Every ratio here goes through
``try_divide`` so a zero denominator yields NULL, which is what every report in
this library wants for a rate over zero exposure or a correlation of a constant
series.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """``num / den`` as double; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def clip_unit(c) -> Column:
    """Clamps a correlation to [-1, 1] against rounding; keeps NULL."""
    c = _col(c)
    return F.when(c.isNull(), None).otherwise(F.least(F.greatest(c, F.lit(-1.0)), F.lit(1.0)))


def pearson(x, y, x_spread: Column | None = None, y_spread: Column | None = None) -> Column:
    """Pearson r of two columns over the rows where both are non-NULL.

    Built on the centred co-moments ``regr_sxy``, ``regr_sxx`` and ``regr_syy``,
    which skip rows with a NULL in either column and are exact for a constant
    column. Fewer than two rows or a constant column give NULL rather than the
    division-by-zero error ``corr`` raises under ANSI mode. If neither column has
    NULLs, their sums of squares can be given as ``x_spread`` and ``y_spread``.
    """
    x, y = _col(x).cast("double"), _col(y).cast("double")
    if x_spread is None or y_spread is None:
        x_spread, y_spread = F.regr_sxx(y, x), F.regr_syy(y, x)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(x_spread * y_spread))
    return clip_unit(r)


def zscore_expr(x, mean, sd, n) -> Column:
    """``(x - mean) / sd``; 0.0 for a group with one value or no spread; NULL x stays NULL."""
    x = _col(x).cast("double")
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when((_col(n) <= 1) | (_col(sd) == 0) | _col(sd).isNull(), F.lit(0.0))
        .otherwise((x - _col(mean)) / _col(sd))
    )


def series_label(entity, measure, sep: str = "_") -> Column:
    """Display label ``<entity><sep><measure>``; never parse it back."""
    return F.concat(_col(entity), F.lit(sep), _col(measure))
