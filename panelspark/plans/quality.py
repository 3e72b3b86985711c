"""Jobs that check the consistency of the figures themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.exprs import ratio
from panelspark.plans.panel import cleaned, prepared
from panelspark.spec import MEASURES, TOTAL

# Offences that make up each published total in the cleaned rows.
VIOLENT_PARTS = ("homicide", "rape_final", "robbery", "aggravated_assault")
PROPERTY_PARTS = ("burglary", "larceny", "motor_vehicle_theft")


def total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and column: the published national total beside the sum of the
    area rows, their gap and the published-to-summed ratio.

    The published totals are estimates of their own, not sums, so the gap
    shows how far the area rows cover the nation. Both sides come from one
    aggregation per year over the prepared panel.
    """
    panel = prepared(spark, data_dir)
    cols = ("population",) + MEASURES
    is_total = F.col("area_code") == TOTAL
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.sum(F.when(is_total, v)).alias(f"{c}__pub"), F.sum(F.when(~is_total, v)).alias(f"{c}__sum")]
    agg = panel.groupBy("year").agg(F.count_if(~is_total).alias("n_areas"), F.count_if(is_total).alias("_n_total"), *aggs)
    entries = [
        F.struct(
            F.lit(c).alias("measure"),
            F.col(f"{c}__pub").alias("published"),
            F.col(f"{c}__sum").alias("area_sum"),
            (F.col(f"{c}__pub") - F.col(f"{c}__sum")).alias("gap"),
            ratio(F.col(f"{c}__pub"), F.col(f"{c}__sum")).alias("coverage_ratio"),
        )
        for c in cols
    ]
    return agg.filter(F.col("_n_total") > 0).select("year", "n_areas", F.inline(F.array(*entries)))


def count_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows whose violent or property total differs from the sum of its parts.

    Violent crime is compared with homicide, rape (the revised count where
    reported, else the legacy one), robbery and aggravated assault; property
    crime with burglary, larceny and motor vehicle theft. One row per
    (year, area_code, total) that differs, with both figures; a total with a
    missing part cannot be checked.
    """
    rows = cleaned(spark, data_dir).withColumn("rape_final", F.coalesce("rape_revised", "rape_legacy"))
    checks = []
    for total, parts in (("violent_crime", VIOLENT_PARTS), ("property_crime", PROPERTY_PARTS)):
        summed = sum((F.col(p) for p in parts[1:]), F.col(parts[0]))
        checks.append(F.struct(F.lit(total).alias("total"), F.col(total).alias("reported"), summed.alias("sum_of_parts")))
    long = rows.select("year", "area_code", F.inline(F.array(*checks)))
    return long.filter(F.col("reported") != F.col("sum_of_parts")).withColumn(
        "difference", F.col("reported") - F.col("sum_of_parts")
    )




def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much revisions moved the area totals of each year.

    Over landed area rows (national totals left out, a copy counted once): per
    (year, area_code) the first delivered version (earliest ``loaded_at``, then
    smallest ``report_id``) and the latest one. Per year and column
    (population and the eight counts): the sum over first versions, the sum
    over latest versions, the change, and how many keys' values differ
    between the two (NULL equal to NULL). One aggregation per key picks both
    versions; a second per year sums them.
    """
    from panelspark.operators.clean import dedupe_copies
    from panelspark.sources.tables import read_estimates
    from panelspark.spec import COUNTS

    cols = ("population",) + COUNTS
    rows = dedupe_copies(read_estimates(spark, data_dir)).filter(F.col("year").isNotNull() & F.col("area_code").isNotNull())
    version = F.struct("loaded_at", "report_id", *cols)
    keyed = rows.groupBy("year", "area_code").agg(F.min(version).alias("_first"), F.max(version).alias("_last"))
    aggs = []
    for c in cols:
        a, b = F.col(f"_first.{c}"), F.col(f"_last.{c}")
        aggs += [F.sum(a).alias(f"{c}__f"), F.sum(b).alias(f"{c}__l"), F.count_if(~a.eqNullSafe(b)).alias(f"{c}__n")]
    per_year = keyed.groupBy("year").agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("measure"),
            F.col(f"{c}__f").alias("first_total"),
            F.col(f"{c}__l").alias("latest_total"),
            (F.col(f"{c}__l") - F.col(f"{c}__f")).alias("change"),
            F.col(f"{c}__n").alias("n_changed"),
        )
        for c in cols
    ]
    return per_year.select("year", F.inline(F.array(*entries)))


def area_rate_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Area-years whose per-capita rate lies far from areas of similar size.

    Areas are banded by the order of magnitude of their population
    (``floor(log10(population))``), since small areas have far noisier rates.
    Per (year, measure, band) the mean and sample deviation of the rates are
    aggregated (one row per group, a number bounded by years x measures x
    bands) and broadcast back; rows with ``|z| >= threshold`` are returned with
    their band, rate and z-score. A band with one area or no spread has no
    outliers.
    """
    from panelspark.operators.reshape import to_long
    from panelspark.plans.panel import areas, rates

    r = areas(rates(spark, data_dir)).filter(F.col("population") > 0)
    band = F.floor(F.log10(F.col("population").cast("double"))).cast("int")
    long = to_long(r.withColumn("band", band), ("year", "area_code", "band"), MEASURES, value="rate", drop_nulls=True)
    moments = long.groupBy("year", "measure", "band").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("rate").alias("_mean"), F.stddev_samp("rate").alias("_sd")
    )
    joined = long.join(F.broadcast(moments), ["year", "measure", "band"])
    z = F.when((F.col("_n") >= 2) & (F.col("_sd") > 0), (F.col("rate") - F.col("_mean")) / F.col("_sd"))
    out = joined.select("year", "area_code", "measure", "band", "rate", z.alias("zscore"))
    return out.filter(F.abs("zscore") >= threshold)
