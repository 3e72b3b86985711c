"""Growth of rates over a changing set of reporters, and how well it can be foreseen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def like_for_like(rows: DataFrame, group: str, entity: str, exposure: str, measures: Sequence[str], period: str = "year") -> DataFrame:
    """Chains yearly rate changes of those entities that report in both years.

    ``rows`` has one row per ``group``, ``entity`` and ``period``, with an
    ``exposure`` above 0. A NULL measure counts as not reported.

    Returns, per ``group``, measure and period with any report: ``n_areas`` (that
    reported in the period before too), ``change`` (their rate by the one before;
    NULL if there are none or it was 0) and ``rate_index``, 100 at first and then
    multiplied by each change. A NULL change ends the index.
    """
    own = Window.partitionBy(entity, group).orderBy(period)
    before = F.lag(F.struct(period, exposure, *measures)).over(own)
    paired = rows.select(group, period, exposure, *measures, before.alias("b"))
    paired = paired.withColumn("b", F.when(F.col(f"b.{period}") == F.col(period) - 1, F.col("b")))
    reports = [
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x"), F.col(f"b.{m}").cast("double").alias("x0"))
        for m in measures
    ]
    long = paired.select(group, period, F.col(exposure).alias("n"), F.col(f"b.{exposure}").alias("n0"), F.inline(F.array(*reports)))
    both = lambda c: F.sum(F.when(F.col("x0").isNotNull(), F.col(c)))
    steps = long.where("x IS NOT NULL").groupBy(group, "measure", period).agg(
        F.count("x0").alias("n_areas"),
        F.try_divide(both("x") / both("n"), both("x0") / both("n0")).alias("change"),
    )
    # A group and measure has one row per period here, so the list stays short.
    chain = Window.partitionBy(group, "measure").orderBy(period)
    changes = F.collect_list(F.struct("change")).over(chain.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = F.slice(changes, 2, F.size(changes))
    return steps.withColumn("rate_index", F.aggregate(later, F.lit(100.0), lambda index, step: index * step["change"]))


def forecast_errors(long: DataFrame, entity: str, least: int = 10, horizon: int = 10, period: str = "year") -> DataFrame:
    """Mean error of trend forecasts and of assuming no change, by years ahead.

    ``long`` has one ``value`` per ``entity``, ``measure`` and ``period``. From a
    series' ``least``-th value on, the straight line through all values so far is
    compared with each value up to ``horizon`` periods later.
    """
    series = Window.partitionBy(entity, "measure").orderBy(period)
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x, y = F.col(period).cast("double"), F.col("value")
    starts = (
        long.where(y.isNotNull())
        .select(
            "measure",
            period,
            "value",
            F.count("*").over(so_far).alias("n"),
            F.avg(x).over(so_far).alias("mean_x"),
            F.avg(y).over(so_far).alias("mean_y"),
            F.regr_slope(y, x).over(so_far).alias("slope"),
            F.collect_list(F.struct(F.col(period).alias("at"), y.alias("actual"))).over(series.rangeBetween(1, horizon)).alias("ahead"),
        )
        .where(F.col("n") >= least)
        .select("*", F.inline("ahead"))
    )
    trend = F.col("mean_y") + F.col("slope") * (F.col("at") - F.col("mean_x"))
    return starts.groupBy("measure", (F.col("at") - F.col(period)).cast("int").alias("horizon")).agg(
        F.count("*").alias("n_forecasts"),
        F.avg(F.abs(trend - F.col("actual"))).alias("trend_error"),
        F.avg(F.abs(y - F.col("actual"))).alias("no_change_error"),
    )
