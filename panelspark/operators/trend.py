"""Per-series statistics over time: trends, changes, moving averages,
volatility and per-decade means.

The input is the wide panel (one row per entity and period, one column per
measure), already hash-partitioned by entity after cleaning. Every statistic
is an aggregate or window keyed by the entity alone, computed for all measures
at once, so Spark reuses that partitioning and adds no shuffle; only the small
per-series result is unpivoted to one row per (entity, measure).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.exprs import ratio


def _long(df: DataFrame, keys: Sequence[str], measures: Sequence[str], fields: dict[str, callable]) -> DataFrame:
    """Unpivots per-measure expressions to (keys..., measure, field...) rows."""
    entries = [F.struct(F.lit(m).alias("measure"), *[fn(m).alias(name) for name, fn in fields.items()]) for m in measures]
    return df.select(*keys, F.inline(F.array(*entries)))


def rate_trend(wide: DataFrame, entity: str, measures: Sequence[str], period: str = "year") -> DataFrame:
    """Per (entity, measure) over non-NULL values: count, first and last value
    with their periods, change, and least-squares slope (NULL under two points)."""
    aggs = []
    for m in measures:
        ok = F.col(m).isNotNull()
        p = F.when(ok, F.col(period))
        aggs += [
            F.count(m).alias(f"{m}__n"),
            F.min(p).alias(f"{m}__fy"),
            F.min_by(F.col(m), F.when(ok, F.col(period))).alias(f"{m}__fv"),
            F.max(p).alias(f"{m}__ly"),
            F.max_by(F.col(m), F.when(ok, F.col(period))).alias(f"{m}__lv"),
            F.regr_slope(F.col(m), F.col(period).cast("double")).alias(f"{m}__slope"),
        ]
    agg = wide.groupBy(entity).agg(*aggs)
    out = _long(
        agg,
        (entity,),
        measures,
        {
            "n_years": lambda m: F.col(f"{m}__n"),
            "first_year": lambda m: F.col(f"{m}__fy").cast("int"),
            "first_rate": lambda m: F.col(f"{m}__fv"),
            "last_year": lambda m: F.col(f"{m}__ly").cast("int"),
            "last_rate": lambda m: F.col(f"{m}__lv"),
            "change": lambda m: F.col(f"{m}__lv") - F.col(f"{m}__fv"),
            "slope": lambda m: F.when(F.col(f"{m}__n") >= 2, F.col(f"{m}__slope")),
        },
    )
    return out.filter(F.col("n_years") >= 1)


def trend_forecast(wide: DataFrame, entity: str, measures: Sequence[str], at: int, period: str = "year") -> DataFrame:
    """Least-squares line of each measure against the period, evaluated at ``at``."""
    x = F.col(period).cast("double")
    aggs = []
    for m in measures:
        aggs += [
            F.count(m).alias(f"{m}__n"),
            F.regr_slope(F.col(m), x).alias(f"{m}__b"),
            F.regr_intercept(F.col(m), x).alias(f"{m}__a"),
        ]
    agg = wide.groupBy(entity).agg(*aggs)
    out = _long(
        agg,
        (entity,),
        measures,
        {
            "n_years": lambda m: F.col(f"{m}__n"),
            f"forecast_{at}": lambda m: F.when(F.col(f"{m}__n") >= 2, F.col(f"{m}__a") + F.col(f"{m}__b") * F.lit(float(at))),
        },
    )
    return out.filter(F.col("n_years") >= 1)


def volatility(wide: DataFrame, entity: str, measures: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation and coefficient of variation per series."""
    aggs = []
    for m in measures:
        aggs += [F.count(m).alias(f"{m}__n"), F.avg(m).alias(f"{m}__mean"), F.stddev_samp(m).alias(f"{m}__sd")]
    agg = wide.groupBy(entity).agg(*aggs)

    def sd(m: str) -> Column:
        return F.when(F.col(f"{m}__n") >= 2, F.col(f"{m}__sd"))

    out = _long(
        agg,
        (entity,),
        measures,
        {
            "n_years": lambda m: F.col(f"{m}__n"),
            "mean_rate": lambda m: F.col(f"{m}__mean"),
            "sd_rate": sd,
            "cv": lambda m: ratio(sd(m), F.col(f"{m}__mean")),
        },
    )
    return out.filter(F.col("n_years") >= 1)


def decade_means(wide: DataFrame, entity: str, measures: Sequence[str], period: str = "year") -> DataFrame:
    """Mean and count of non-NULL values per series and decade."""
    decade = (F.floor(F.col(period) / 10) * 10).cast("int").alias("decade")
    aggs = []
    for m in measures:
        aggs += [F.avg(m).alias(f"{m}__mean"), F.count(m).alias(f"{m}__n")]
    agg = wide.groupBy(entity, decade).agg(*aggs)
    out = _long(
        agg,
        (entity, "decade"),
        measures,
        {"mean_rate": lambda m: F.col(f"{m}__mean"), "n_years": lambda m: F.col(f"{m}__n")},
    )
    return out.filter(F.col("n_years") >= 1)


def rank_measures(wide: DataFrame, entity: str, measures: Sequence[str]) -> DataFrame:
    """Per entity, each measure's mean and its rank among the entity's measures
    (highest mean first, ties by measure name). The ranking sorts an array of
    at most ``len(measures)`` entries inside each entity's row: no window."""
    agg = wide.groupBy(entity).agg(*[F.avg(m).alias(m) for m in measures])
    entries = F.array(*[F.struct((-F.col(m)).alias("k"), F.lit(m).alias("measure"), F.col(m).alias("mean_rate")) for m in measures])
    ranked = F.array_sort(F.filter(entries, lambda e: e["mean_rate"].isNotNull()))
    return agg.select(entity, F.posexplode(ranked).alias("pos", "e")).select(
        entity, F.col("e.measure").alias("measure"), F.col("e.mean_rate").alias("mean_rate"), (F.col("pos") + 1).cast("int").alias("rank")
    )


def change_from_previous(wide: DataFrame, entity: str, measures: Sequence[str], period: str = "year") -> DataFrame:
    """Value, the value of exactly one period before, and the change; one row
    per (period, entity, measure) with a non-NULL value."""
    w = Window.partitionBy(entity).orderBy(period)
    prev_p = F.lag(period).over(w)
    cols = [F.when(prev_p == F.col(period) - 1, F.lag(m).over(w)).alias(f"{m}__prev") for m in measures]
    staged = wide.select(period, entity, *measures, *cols)
    out = _long(
        staged,
        (period, entity),
        measures,
        {"rate": lambda m: F.col(m), "prev_rate": lambda m: F.col(f"{m}__prev"), "change": lambda m: F.col(m) - F.col(f"{m}__prev")},
    )
    return out.filter(F.col("rate").isNotNull())


def moving_average(wide: DataFrame, entity: str, measures: Sequence[str], span: int = 3, period: str = "year") -> DataFrame:
    """Mean and count of the non-NULL values in the ``span`` calendar periods
    ending at each row."""
    w = Window.partitionBy(entity).orderBy(F.col(period)).rangeBetween(-(span - 1), 0)
    cols = []
    for m in measures:
        cols += [F.avg(m).over(w).alias(f"{m}__avg"), F.count(m).over(w).alias(f"{m}__n")]
    staged = wide.select(period, entity, *cols)
    return _long(
        staged,
        (period, entity),
        measures,
        {"avg_rate": lambda m: F.col(f"{m}__avg"), "n_used": lambda m: F.col(f"{m}__n").cast("int")},
    )


def first_last(df: DataFrame, key: str, period: str, value: str) -> DataFrame:
    """Per key, the value in its earliest and latest period and their ratio."""
    agg = df.groupBy(key).agg(
        F.min(period).alias("first_year"),
        F.min_by(value, period).alias("first_value"),
        F.max(period).alias("last_year"),
        F.max_by(value, period).alias("last_value"),
    )
    return agg.withColumn("growth", ratio("last_value", "first_value"))


def period_gaps(df: DataFrame, key: str, period: str) -> DataFrame:
    """Periods strictly between an entity's first and last period with no row.

    One bounded aggregate per entity (its set of periods) and an array
    difference; no join against a generated calendar.
    """
    per = df.groupBy(key).agg(F.collect_set(period).alias("_seen"), F.min(period).alias("_lo"), F.max(period).alias("_hi"))
    gaps = F.array_except(F.sequence(F.col("_lo"), F.col("_hi")), F.col("_seen"))
    return per.select(key, F.explode(gaps).alias(period))
