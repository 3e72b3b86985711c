"""When a series turned: two straight lines instead of one.

The single line through a whole series is taken off first. What is left has the
same error under any pair of lines, but no large common part that running sums
would have to cancel. One pass of running sums then gives both lines of every
split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Errors this close, as a part of the single line's error, count as equal.
CLOSE = 1e-9


def turning_points(long: DataFrame, keys: Sequence[str], period: str = "year", value: str = "value", least: int = 5) -> DataFrame:
    """Splits each series where two least-squares lines fit it best.

    ``long`` has one row per ``keys`` and ``period``; rows with a NULL ``value``
    are left out. Each part has at least ``least`` points, and shorter series give
    no row. Among equally good splits the earliest wins.

    Returns ``keys``, ``n_years``, ``turning_year`` (the last of the earlier part),
    ``slope_before``, ``slope_after`` and ``error_ratio`` (the error of both lines
    by that of one). These four are NULL if all values are equal.
    """
    whole = Window.partitionBy(*keys)
    so_far = whole.orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x, y = F.col(period).cast("double"), F.col(value)
    fitted = (
        long.where(y.isNotNull())
        .select(
            *keys,
            period,
            value,
            F.count("*").over(whole).alias("n"),
            (x - F.avg(x).over(whole)).alias("x"),
            F.regr_slope(y, x).over(whole).alias("slope"),
            F.avg(y).over(whole).alias("mean"),
            (F.min(y).over(whole) == F.max(y).over(whole)).alias("flat"),
        )
        .where(F.col("n") >= 2 * least)
        .withColumn("rest", F.col(value) - F.col("mean") - F.col("slope") * F.col("x"))
    )
    terms = {
        "k": F.lit(1.0),
        "x": F.col("x"),
        "r": F.col("rest"),
        "xx": F.col("x") * F.col("x"),
        "xr": F.col("x") * F.col("rest"),
        "rr": F.col("rest") * F.col("rest"),
    }
    sums = fitted.select(
        *keys, period, "n", "flat", "slope",
        *[F.sum(t).over(so_far).alias(f"{name}_before") for name, t in terms.items()],
        *[F.sum(t).over(whole).alias(f"{name}_all") for name, t in terms.items()],
    )

    def line(part: dict[str, Column]) -> tuple[Column, Column]:
        """Slope of the part's own line, and its error."""
        xx = part["xx"] - part["x"] * part["x"] / part["k"]
        xr = part["xr"] - part["x"] * part["r"] / part["k"]
        return xr / xx, part["rr"] - part["r"] * part["r"] / part["k"] - xr * xr / xx

    splits = sums.where(F.col("k_before").between(least, F.col("n") - least))
    before = {name: F.col(f"{name}_before") for name in terms}
    after = {name: F.col(f"{name}_all") - F.col(f"{name}_before") for name in terms}
    (slope_before, error_before), (slope_after, error_after) = line(before), line(after)
    splits = splits.select(
        *keys, period, "n", "flat",
        (F.col("slope") + slope_before).alias("slope_before"),
        (F.col("slope") + slope_after).alias("slope_after"),
        F.greatest(error_before + error_after, F.lit(0.0)).alias("error"),
        F.col("rr_all").alias("single"),
    )
    best = F.col("error") <= F.min("error").over(whole) + CLOSE * F.col("single")
    found = splits.withColumn("best", best).where("best").groupBy(*keys).agg(
        F.min_by(F.struct("*"), period).alias("s")
    )
    turned = lambda c: F.when(~F.col("s.flat"), c)
    return found.select(
        *keys,
        F.col("s.n").alias("n_years"),
        turned(F.col(f"s.{period}")).cast("int").alias("turning_year"),
        turned(F.col("s.slope_before")).alias("slope_before"),
        turned(F.col("s.slope_after")).alias("slope_after"),
        turned(F.try_divide("s.error", "s.single")).alias("error_ratio"),
    )
