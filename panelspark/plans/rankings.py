"""Jobs that rank areas and states by rate or count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import rank as R
from panelspark.operators.clean import select_periods
from panelspark.operators.reshape import to_long
from panelspark.plans.panel import areas, prepared, rates
from panelspark.plans.rates import state_rates
from panelspark.spec import DECADE_MEASURES, DECADE_YEARS, MEASURES


def top5_states_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every year and measure, the five states with the highest rate."""
    long = to_long(state_rates(spark, data_dir), ("year", "state_abbr"), MEASURES, value="rate")
    top = R.top_k(long, ("year", "measure"), "rate", ("state_abbr",), k=5)
    return top.select("year", "measure", F.col("rank").cast("int"), "state_abbr", "rate")


def _decade_long(df: DataFrame, measures) -> DataFrame:
    rows = select_periods(areas(df), DECADE_YEARS)
    return to_long(rows, ("year", "area_code", "area_name"), measures, drop_nulls=True)


def top5_rates_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """In each decade year, the five areas with the highest rate of four measures."""
    long = _decade_long(rates(spark, data_dir), DECADE_MEASURES)
    top = R.top_k(long, ("year", "measure"), "value", ("area_code",), k=5)
    return top.select("year", "measure", F.col("rank").cast("int"), "area_code", "area_name", "value")


def top5_counts_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """In each decade year, the five areas with the highest count of each measure."""
    long = _decade_long(prepared(spark, data_dir), MEASURES)
    top = R.top_k(long, ("year", "measure"), "value", ("area_code",), k=5)
    return top.select("year", "measure", F.col("rank").cast("int"), "area_code", "area_name", "value")


def rate_vs_count_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rank beside rate rank for areas in either top five.

    Counts and rates come from the same prepared rows, so they are unpivoted
    side by side from one scan instead of joining two panels.
    """
    from panelspark.functions.exprs import ratio

    rows = select_periods(areas(prepared(spark, data_dir)), DECADE_YEARS)
    pairs = rows.select(
        "year",
        "area_code",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        F.col(m).cast("double").alias("count"),
                        ratio(m, "population").alias("rate"),
                    )
                    for m in DECADE_MEASURES
                ]
            )
        ),
    )
    from panelspark.session import checkpoint_root

    checkpoint_root(spark)
    # Read by four branches (two top lists, the candidates, the counting pass).
    pairs = pairs.checkpoint()
    out = R.compare_rankings(pairs, ("year", "measure"), "area_code", "count", "rate", k=5)
    return out.select("year", "measure", "area_code", F.col("count_rank").cast("int"), F.col("rate_rank").cast("int"))


def top5_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who stayed in, entered or left the rate top five between 1990 and 2020."""
    long = to_long(select_periods(areas(rates(spark, data_dir)), (1990, 2020)), ("year", "area_code"), DECADE_MEASURES, drop_nulls=True)
    top = R.top_k(long, ("year", "measure"), "value", ("area_code",), k=5)
    out = R.turnover(top, ("measure",), "area_code", "year", 1990, 2020)
    return out.select("measure", "area_code", F.col("rank_start").cast("int"), F.col("rank_end").cast("int"), "status")


def rank_shift_between_years(spark: SparkSession, data_dir: str, start: int = 1990, end: int = 2020) -> DataFrame:
    """Full rate rank of every area in two years per measure, and how far it moved.

    Only areas with a rate in both years are ranked. The two rates of an area
    are paired by one aggregation; each ranking numbers the areas across tasks.
    """
    long = to_long(select_periods(areas(rates(spark, data_dir)), (start, end)), ("year", "area_code"), MEASURES, drop_nulls=True)
    paired = long.groupBy("measure", "area_code").agg(
        F.max(F.when(F.col("year") == start, F.col("value"))).alias("v_start"),
        F.max(F.when(F.col("year") == end, F.col("value"))).alias("v_end"),
    ).filter(F.col("v_start").isNotNull() & F.col("v_end").isNotNull())
    order_start = [F.col("v_start").desc(), F.col("area_code")]
    order_end = [F.col("v_end").desc(), F.col("area_code")]
    ranked = R.spread_row_number(paired, ("measure",), order_start, "rank_start")
    ranked = R.spread_row_number(ranked, ("measure",), order_end, "rank_end")
    return ranked.select(
        "measure",
        "area_code",
        F.col("rank_start").cast("int"),
        F.col("rank_end").cast("int"),
        (F.col("rank_start") - F.col("rank_end")).cast("int").alias("shift"),
    )


def top_areas_within_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every state, year and measure, the five areas with the highest rate.

    One state holds a large share of all areas; the top-5 window is planned as
    a group limit that trims each map task's rows to five per group before the
    shuffle, so that state's groups stay small. Most rates are ruled out before
    that, as the limit sorts every rate it gets.
    """
    r = areas(prepared(spark, data_dir)).filter(F.col("state_abbr") != "TOTAL")
    from panelspark.functions.exprs import ratio

    per_area = r.select("state_abbr", "year", "area_code", *[ratio(m, "population").alias(m) for m in MEASURES])
    per_area = R.blank_beaten(per_area, ("state_abbr", "year"), MEASURES, k=5)
    long = to_long(per_area, ("state_abbr", "year", "area_code"), MEASURES, value="rate", drop_nulls=True)
    top = R.top_k(long, ("state_abbr", "year", "measure"), "rate", ("area_code",), k=5)
    return top.select("state_abbr", "year", "measure", F.col("rank").cast("int"), "area_code", "rate")


def measure_rank_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's nine measures ordered by their mean rate over the years."""
    from panelspark.operators.trend import rank_measures

    return rank_measures(rates(spark, data_dir), "area_code", MEASURES)


def minor_measures(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Area measures whose mean rate is below ``threshold`` (one percent)."""
    from panelspark.operators.trend import rank_measures

    means = rank_measures(rates(spark, data_dir), "area_code", MEASURES)
    return means.filter(F.col("mean_rate") < threshold).select("area_code", "measure", "mean_rate")
