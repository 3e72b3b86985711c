"""Jobs that turn the prepared panel into rates, roll-ups and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.exprs import ratio
from panelspark.operators import scale as S
from panelspark.operators.reshape import to_long
from panelspark.plans.panel import areas, prepared, prepared_checkpoint, rates
from panelspark.sources.tables import read_states
from panelspark.spec import MEASURES, SERIES_COLUMNS, SPLICED, TOTAL


def normalize_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared measure divided by population; totals kept."""
    return rates(spark, data_dir)


def normalize_max_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and the nine measures divided by the row's largest absolute value."""
    return S.max_norm(prepared(spark, data_dir), SERIES_COLUMNS, keep=("year", "area_code", "area_name"))


def national_total_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published national totals as per-capita rates, one row per year."""
    r = rates(spark, data_dir).filter(F.col("area_code") == TOTAL)
    return r.select("year", "population", *MEASURES)


def rate_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's nine rates packed into one ordered array."""
    return S.assemble_features(rates(spark, data_dir), MEASURES, keep=("year", "area_code"))


def _sums(cols=SERIES_COLUMNS):
    """Sums as bigint for counts, double over non-NULL values for the spliced measure."""
    out = []
    for c in cols:
        out.append(F.sum(c).alias(c) if c != SPLICED else F.sum(F.col(c)).cast("double").alias(c))
    return out


def rollup_states(panel: DataFrame) -> DataFrame:
    """Area rows of a prepared panel summed to one row per (year, state)."""
    rows = areas(panel).filter(F.col("state_abbr") != TOTAL)
    return rows.groupBy("year", "state_abbr").agg(F.count(F.lit(1)).alias("n_areas"), *_sums())


def state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state-level panel: areas summed per state and year."""
    return rollup_states(prepared(spark, data_dir))


def state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-capita rates of the nine measures per state and year."""
    r = state_rollup(spark, data_dir)
    return r.select("year", "state_abbr", "population", *[ratio(m, "population").alias(m) for m in MEASURES])


def region_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and year: summed population and the rate of each measure.

    No broadcast hint on the states list: Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    rollup = state_rollup(spark, data_dir)
    states = read_states(spark, data_dir).select("state_abbr", "region")
    joined = rollup.join(states, "state_abbr", "inner")
    agg = joined.groupBy("region", "year").agg(*_sums())
    return agg.select("region", "year", "population", *[ratio(m, "population").alias(m) for m in MEASURES])


def national_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's share of the all-area total of each measure in each year.

    Totals are aggregated per year (one row per year, a bound set by the time
    span) and broadcast back, so no window holds a whole year in one task.
    """
    panel = areas(prepared_checkpoint(spark, data_dir))
    totals = panel.groupBy("year").agg(*[F.sum(F.col(m).cast("double")).alias(f"_t_{m}") for m in MEASURES])
    joined = panel.join(F.broadcast(totals), "year")
    shares = joined.select(
        "year", "area_code", *[ratio(F.col(m), F.col(f"_t_{m}")).alias(m) for m in MEASURES]
    )
    return to_long(shares, ("year", "area_code"), MEASURES, value="share")


def area_measure_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area (totals included), the sum over all years of each column."""
    return prepared(spark, data_dir).groupBy("area_code").agg(F.count(F.lit(1)).alias("n_years"), *_sums())


def population_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population in each area's first and last prepared year and their ratio."""
    from panelspark.operators.trend import first_last

    fl = first_last(areas(prepared(spark, data_dir)), "area_code", "year", "population")
    return fl.select(
        "area_code",
        F.col("first_year").cast("int").alias("first_year"),
        F.col("first_value").alias("first_population"),
        F.col("last_year").cast("int").alias("last_year"),
        F.col("last_value").alias("last_population"),
        "growth",
    )




def rate_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each year's change in the national rate comes from each state.

    A state's contribution is the change of its cases per national inhabitant.
    It splits into a population effect (people moved to a state with this rate)
    and a rate effect (the state's own rate changed). The effects add up to the
    contribution, and the contributions to the national change.
    """
    rows = areas(prepared(spark, data_dir)).filter(F.col("state_abbr") != TOTAL)
    long = to_long(rows, ("year", "state_abbr", "population"), MEASURES, drop_nulls=True)
    # At most years x measures x states rows from here on.
    state = long.groupBy("year", "measure", "state_abbr").agg(
        F.sum(F.col("value").cast("double")).alias("c"), F.sum(F.col("population").cast("double")).alias("p")
    )
    nation = state.groupBy("year", "measure").agg(F.sum("c").alias("nc"), F.sum("p").alias("np")).filter("np > 0")
    none = F.lit(0.0)
    now = state.select("year", "measure", "state_abbr", "c", "p", none.alias("c0"), none.alias("p0"))
    before = state.select((F.col("year") + 1).alias("year"), "measure", "state_abbr", none, none, "c", "p")
    both = now.union(before).groupBy("year", "measure", "state_abbr").agg(*[F.sum(x).alias(x) for x in ("c", "p", "c0", "p0")])
    earlier = nation.select((F.col("year") + 1).alias("year"), "measure", F.col("nc").alias("nc0"), F.col("np").alias("np0"))
    joined = both.join(nation, ["year", "measure"]).join(earlier, ["year", "measure"])
    contribution = F.expr("c / np - c0 / np0")
    lived = F.expr("p > 0 AND p0 > 0")
    return joined.select(
        F.col("year").cast("int").alias("year"),
        "measure",
        "state_abbr",
        F.expr("nc / np - nc0 / np0").alias("national_change"),
        contribution.alias("contribution"),
        F.when(lived, F.expr("(p / np - p0 / np0) * (try_divide(c, p) + try_divide(c0, p0)) / 2"))
        .otherwise(contribution)
        .alias("population_effect"),
        F.when(lived, F.expr("(try_divide(c, p) - try_divide(c0, p0)) * (p / np + p0 / np0) / 2"))
        .otherwise(0.0)
        .alias("rate_effect"),
    )


def smoothed_area_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area rates drawn towards the overall rate as far as chance explains them.

    In a small population one case more or less moves the rate a lot. Per year
    and measure, the spread between areas beyond such chance is estimated; an
    area keeps as much of its distance from the overall rate as this spread has
    in its total variance.
    """
    rows = areas(rates(spark, data_dir)).filter(F.col("population") > 0)
    long = to_long(rows, ("year", "area_code", "population"), MEASURES, value="rate", drop_nulls=True)
    group = ["year", "measure"]
    # One row per year and measure each time.
    means = long.groupBy(*group).agg(F.expr("sum(population * rate) / sum(population)").alias("m"))
    centred = long.join(F.broadcast(means), group)
    spread = centred.groupBy(*group).agg(
        F.expr("greatest(sum(population * (rate - m) * (rate - m)) / sum(population) - first(m) / avg(population), 0.0)").alias("v")
    )
    kept = F.expr("CASE WHEN m = 0 THEN 0.0 ELSE m + (rate - m) * v / (v + m / population) END")
    return centred.join(F.broadcast(spread), group).select(
        "year", "area_code", "measure", "population", "rate", kept.alias("smoothed_rate")
    )
