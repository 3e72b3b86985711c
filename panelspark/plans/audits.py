"""Jobs that check the landed rows themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import audit as A
from panelspark.operators.clean import dedupe_copies, label_totals
from panelspark.sources.tables import read_estimates


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows delivered more than once, and how many copies each has."""
    return A.copies(read_estimates(spark, data_dir), "report_id")


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area-year with several versions: how many, when, and whether figures changed."""
    rows = dedupe_copies(read_estimates(spark, data_dir)).filter(F.col("year").isNotNull())
    rows = label_totals(rows, ("area_code",))
    return A.revisions(rows, ("year", "area_code"))


def area_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, its raw and folded spelling counts and its most common spelling."""
    rows = read_estimates(spark, data_dir).filter(F.col("area_code").isNotNull() & F.col("area_name").isNotNull())
    return A.name_variants(dedupe_copies(rows), "area_code", "area_name")


def approx_areas_per_state_year(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct areas per state and year (HyperLogLog, 1% standard error)."""
    rows = read_estimates(spark, data_dir).filter(
        F.col("year").isNotNull() & F.col("state_abbr").isNotNull() & F.col("area_code").isNotNull()
    )
    return rows.groupBy("state_abbr", "year").agg(F.approx_count_distinct("area_code", rsd).cast("bigint").alias("n_areas"))


def late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, rows that arrived two or more years late and the longest delay."""
    rows = dedupe_copies(read_estimates(spark, data_dir)).filter(F.col("year").isNotNull())
    return A.lateness(rows, "year", "loaded_at")
