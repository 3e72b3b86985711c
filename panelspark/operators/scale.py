"""Scaling: per-capita rates, max-norm, z-scores and feature vectors.

Row-wise arithmetic runs on the wide panel in a single projection. Statistics
across entities within a period are aggregated per period and joined back; the
moments table has one row per period, a bound that does not grow with the
number of entities, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.exprs import ratio, zscore_expr
from panelspark.spec import CRIME_PANEL, PanelSpec


def per_capita(df: DataFrame, spec: PanelSpec = CRIME_PANEL, per: float = 1.0, keep: Sequence[str] = ()) -> DataFrame:
    """Each measure divided by exposure (times ``per``) as double.

    Zero exposure or a NULL measure gives a NULL rate. Key columns, ``keep`` and
    the exposure are carried through unchanged.
    """
    rates = [(ratio(m, spec.exposure) * F.lit(float(per)) if per != 1 else ratio(m, spec.exposure)).alias(m) for m in spec.measures]
    return df.select(spec.period, spec.entity, *keep, spec.exposure, *rates)


def max_norm(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Divides each of ``cols`` by the largest absolute value among them in the row.

    NULLs stay NULL and do not count toward the maximum; a row whose maximum is
    0 keeps its zeros.
    """
    m = F.greatest(*[F.abs(F.col(c).cast("double")) for c in cols])
    out = [
        F.when(m == 0, F.col(c).cast("double")).otherwise(F.try_divide(F.col(c).cast("double"), m)).alias(c)
        for c in cols
    ]
    return df.select(*keep, *out)


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features", keep: Sequence[str] = ()) -> DataFrame:
    """Packs numeric columns into one ordered ``array<double>``; NULL stays a NULL element."""
    return df.select(*keep, F.array(*[F.col(c).cast("double") for c in cols]).alias(out))


def to_ml_vector(df: DataFrame, col: str = "features", out: str | None = None) -> DataFrame:
    """Converts an ``array<double>`` column to a Spark ML dense vector.

    ML vectors cannot hold NULL, so a row with a NULL element gets a NULL
    vector; the conversion runs in the JVM.
    """
    from pyspark.ml.functions import array_to_vector

    arr = F.col(col)
    complete = ~F.exists(arr, lambda e: e.isNull())
    return df.withColumn(out or col, F.when(arr.isNotNull() & complete, array_to_vector(arr)))


def expand_features(df: DataFrame, col: str, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpacks an array (or an ML vector) column into named double columns."""
    arr = F.col(col)
    if dict(df.dtypes)[col] == "vector":
        from pyspark.ml.functions import vector_to_array

        arr = vector_to_array(arr)
    return df.select(*keep, *[arr[i].alias(n) for i, n in enumerate(names)])


def measure_moments(df: DataFrame, group: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group: count, mean and sample deviation of each column's non-NULL values.

    Wide output: ``<col>__n``, ``<col>__mean``, ``<col>__sd``.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd")]
    return df.groupBy(*group).agg(*aggs)


def zscore(
    df: DataFrame,
    cols: Sequence[str],
    group: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Standardises each column within each group: ``(x - mean) / sample sd``.

    Moments are aggregated per group (partial aggregation, no whole group in one
    task) and joined back. A group with one value or no spread gives 0.0.
    """
    moments = measure_moments(df, group, cols)
    joined = df.join(F.broadcast(moments), list(group), "inner") if _bounded(group) else df.join(moments, list(group), "inner")
    return joined.select(
        *group,
        *keep,
        *[zscore_expr(c, f"{c}__mean", f"{c}__sd", f"{c}__n").alias(c) for c in cols],
    )


def _bounded(group: Sequence[str]) -> bool:
    # Grouping by the period alone yields one row per period, a count fixed by
    # the time span rather than the data volume, so broadcasting it is safe.
    return tuple(group) == (CRIME_PANEL.period,)


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[int, float | None, float | None]]:
    """Fits a standard scaler: per column the count, mean and sample deviation.

    Like Spark ML's ``StandardScaler.fit`` this is an action that returns a
    small model (three numbers per column), not a DataFrame.
    """
    row = measure_moments(df, (), cols).first()
    return {c: (row[f"{c}__n"], row[f"{c}__mean"], row[f"{c}__sd"]) for c in cols}


def apply_scaler(df: DataFrame, model: dict, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Scales each column with a fitted model: ``(x - mean) / sd``.

    0.0 when the fit saw one value or no spread; NULL x stays NULL.
    """
    out = []
    for c in cols:
        n, mean, sd = model[c]
        out.append(
            zscore_expr(c, F.lit(mean).cast("double"), F.lit(sd).cast("double"), F.lit(n or 0)).alias(c)
        )
    return df.select(*keep, *out)


def normalize_panel(df: DataFrame, spec: PanelSpec = CRIME_PANEL, method: str = "per_capita", keep: Sequence[str] = ()) -> DataFrame:
    """A same-shaped panel of scaled values, totals kept.

    ``per_capita`` divides each measure by the exposure; ``max_norm`` divides
    the exposure and the measures by the row's largest absolute value.
    """
    if method == "per_capita":
        return per_capita(df, spec, keep=keep)
    if method == "max_norm":
        return max_norm(df, spec.series_columns, keep=(spec.period, spec.entity, *keep))
    raise ValueError(f"unknown method {method!r}")
