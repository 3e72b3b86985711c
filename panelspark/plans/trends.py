"""Jobs that follow each area's rates over time.

All of them start from the wide area rates, which are still partitioned by
area from cleaning, and compute every measure in one aggregate or window per
area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import trend as TR
from panelspark.operators.chained import forecast_errors, like_for_like
from panelspark.operators.reshape import pivot_periods, to_long, with_series_label
from panelspark.operators.turning import turning_points
from panelspark.plans.panel import area_rates_long, area_values_long, areas, prepared, rates
from panelspark.sources.tables import read_states
from panelspark.spec import MEASURES, TOTAL


def _area_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas(rates(spark, data_dir))


def rate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, last, change and slope of each area's rate of each measure."""
    return TR.rate_trend(_area_rates(spark, data_dir), "area_code", MEASURES)


def national_rate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same trend statistics for the published national totals."""
    national = rates(spark, data_dir).filter(F.col("area_code") == TOTAL)
    return TR.rate_trend(national, "area_code", MEASURES)


def rate_trend_forecast(spark: SparkSession, data_dir: str, at: int = 2021) -> DataFrame:
    """Straight-line trend of each area's rate, evaluated at ``at``."""
    return TR.trend_forecast(_area_rates(spark, data_dir), "area_code", MEASURES, at=at)


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's rate, the rate one year before, and the change."""
    out = TR.change_from_previous(_area_rates(spark, data_dir), "area_code", MEASURES)
    return out.select("year", "area_code", "measure", "rate", "prev_rate", "change")


def rolling_three_year_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-year moving average of each area's rates over calendar years."""
    out = TR.moving_average(_area_rates(spark, data_dir), "area_code", MEASURES, span=3)
    return out.select("year", "area_code", "measure", "avg_rate", "n_used")


def decade_average_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rate of each measure per area and decade."""
    out = TR.decade_means(_area_rates(spark, data_dir), "area_code", MEASURES)
    return out.select("area_code", "decade", "measure", "mean_rate", "n_years")


def rate_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation and coefficient of variation of each area's rates."""
    return TR.volatility(_area_rates(spark, data_dir), "area_code", MEASURES)


def long_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared area panel unpivoted to (year, area, measure, value, series)."""
    long = with_series_label(area_values_long(spark, data_dir), "area_code")
    return long.select("year", "area_code", "measure", "value", "series")


def series_by_year_wide(spark: SparkSession, data_dir: str, first: int = 1979, last: int = 2020) -> DataFrame:
    """Each (area, measure) series as one row with a column per year."""
    return pivot_periods(area_values_long(spark, data_dir), ("area_code", "measure"), "year", range(first, last + 1))


def rate_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each area's and the national rate of each measure turned, and how
    fast it moved before and after."""
    long = to_long(rates(spark, data_dir), ("year", "area_code"), MEASURES)
    return turning_points(long, ("area_code", "measure"))


def like_for_like_rate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How rates grew, nationally and per region, over areas that report in both of
    two following years, so that areas that start or stop reporting change nothing."""
    panel = areas(prepared(spark, data_dir)).where("population > 0")
    placed = panel.join(read_states(spark, data_dir).select("state_abbr", "region"), "state_abbr", "left")
    regions = F.explode(F.array_compact(F.array(F.lit(TOTAL), "region"))).alias("region")
    rows = placed.select(regions, "area_code", "year", "population", *MEASURES)
    index = like_for_like(rows, "region", "area_code", "population", MEASURES)
    return index.select("region", "measure", "year", "n_areas", "change", "rate_index")


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far trend forecasts of area rates were off, 1 to 10 years ahead, beside
    simply assuming no change."""
    return forecast_errors(area_rates_long(spark, data_dir), "area_code")
