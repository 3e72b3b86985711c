"""Merging revised estimate rows into landed ones: the newest version of each
key wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.clean import label_totals, latest_version
from panelspark.sources.release import NUMBERS

MERGED_COLUMNS = (
    "year",
    "area_code",
    "state_abbr",
    "area_name",
    *NUMBERS,
    "caveats",
    "version_at",
    "origin",
)

# Winner order among candidates of one key: newest version first; on equal
# times a release beats a landed estimate, then the greater line number, then
# the greater file name (releases) or report id (estimates).
def winner_order() -> tuple[Column, ...]:
    return (
        F.col("version_at").desc(),
        F.col("_origin_rank").desc(),
        F.col("_line_no").desc(),
        F.col("_file_name").desc(),
        F.col("_report_id").desc(),
    )


def estimate_candidates(raw: DataFrame) -> DataFrame:
    """Landed rows with a year as merge candidates (totals labelled)."""
    rows = label_totals(raw.filter(F.col("year").isNotNull()), ("area_code", "state_abbr", "area_name"))
    return rows.select(
        *[c for c in MERGED_COLUMNS if c not in ("version_at", "origin")],
        F.col("loaded_at").alias("version_at"),
        F.lit("estimates").alias("origin"),
        F.lit(0).alias("_origin_rank"),
        F.lit(None).cast("int").alias("_line_no"),
        F.lit(None).cast("string").alias("_file_name"),
        F.col("report_id").alias("_report_id"),
    )


def release_candidates(valid: DataFrame) -> DataFrame:
    """Valid revision rows as merge candidates."""
    return valid.select(
        *[c for c in MERGED_COLUMNS if c not in ("version_at", "origin")],
        F.col("released_at").alias("version_at"),
        F.lit("release").alias("origin"),
        F.lit(1).alias("_origin_rank"),
        F.col("line_no").alias("_line_no"),
        F.col("file_name").alias("_file_name"),
        F.lit(None).cast("bigint").alias("_report_id"),
    )


def merge_latest(candidates: DataFrame) -> DataFrame:
    """One row per (year, area_code): the winning candidate's values."""
    won = latest_version(candidates, keys=("year", "area_code"), order=winner_order())
    return won.select(*MERGED_COLUMNS)


def merge_newest(candidates: DataFrame) -> DataFrame:
    """The same winner as ``merge_latest`` as one aggregation per key.

    ``max`` over a struct led by the winner order is a plain aggregate, so it
    also runs as a streaming aggregation whose state is one row per key.
    """
    order = ["version_at", "_origin_rank", "_line_no", "_file_name", "_report_id"]
    values = [c for c in MERGED_COLUMNS if c not in ("year", "area_code", "version_at")]
    best = F.max(F.struct(*order, *values)).alias("v")
    out = candidates.groupBy("year", "area_code").agg(best)
    return out.select("year", "area_code", *[F.col(f"v.{c}").alias(c) for c in MERGED_COLUMNS if c not in ("year", "area_code")]).select(*MERGED_COLUMNS)


def version_steps(candidates: DataFrame) -> DataFrame:
    """What each candidate did to its key: ``current`` (it wins), ``first`` (it beats
    no other) and ``unchanged`` (the best one it beats has equal figures)."""
    versions = Window.partitionBy("year", "area_code").orderBy(*winner_order())
    figures = F.struct(*NUMBERS)
    return candidates.select(
        "*",
        (F.row_number().over(versions) == 1).alias("current"),
        F.lead(figures).over(versions).alias("_before"),
    ).select(
        *candidates.columns,
        "current",
        F.col("_before").isNull().alias("first"),
        F.col("_before").eqNullSafe(figures).alias("unchanged"),
    )


def version_history(candidates: DataFrame) -> DataFrame:
    """Every change of a key's figures, with the time from which and until which it held.

    Of versions of the same time only the winner counts. One whose figures equal
    those of the version before adds nothing. All steps share one shuffle and sort.
    """
    versions = Window.partitionBy("year", "area_code").orderBy(*winner_order())
    newer = F.lag("version_at").over(versions)
    figures = F.struct(*NUMBERS)
    won = candidates.withColumn("_newer", newer).where("_newer IS NULL OR _newer != version_at")
    changed = won.withColumn("_before", F.lead(figures).over(versions)).where(~F.col("_before").eqNullSafe(figures))
    return changed.select(
        "year", "area_code", F.col("version_at").alias("valid_from"), newer.alias("valid_to"), "origin", *NUMBERS
    )
