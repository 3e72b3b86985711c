"""Jobs that ingest revision files and export payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import upsert as U
from panelspark.operators.audit import changed_values
from panelspark.operators.clean import CLEAN_COLUMNS, REQUIRED, drop_incomplete
from panelspark.operators.match import folded_name, nearest_candidate
from panelspark.plans.panel import areas, prepare, prepared
from panelspark.session import checkpoint_root, dataset_output, materialize
from panelspark.sources import release as RL
from panelspark.sources.csv import publish_csv
from panelspark.sources.payloads import decode_payloads
from panelspark.sources.tables import read_estimates, read_table
from panelspark.spec import COUNTS, SPLICED, TOTAL


def classified_release_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return RL.classify_release_lines(read_table(spark, data_dir, "release_lines"))


def _candidates(spark: SparkSession, data_dir: str, valid: DataFrame) -> DataFrame:
    """Landed estimates and valid revision rows, as versions of the same keys."""
    return U.estimate_candidates(read_estimates(spark, data_dir)).unionByName(U.release_candidates(valid))


def ingest_release_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid revision rows, typed with a fixed schema; bad lines quarantined.

    The lines are parsed once into a staging table; the quarantine table and
    the returned valid rows are both read from it.
    """
    staged = materialize(classified_release_lines(spark, data_dir), dataset_output(spark, data_dir, "staging", "release_lines"))
    materialize(RL.quarantined_lines(staged), dataset_output(spark, data_dir, "quarantine", "release_lines"))
    return RL.valid_release_rows(staged)


def apply_release_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed estimates merged with valid revision rows, newest version per key.

    Writes the merged table (replacing the previous one) and returns it. The
    merge is a pure function of its inputs, so rerunning it on the same inputs
    writes the same table.
    """
    candidates = _candidates(spark, data_dir, ingest_release_lines(spark, data_dir))
    return materialize(U.merge_latest(candidates), dataset_output(spark, data_dir, "merged_estimates"))


def estimate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every area's yearly figures, with the time it was valid.

    The rows valid at any past moment are the estimates as they stood then. Writes
    the history as a table, replacing the previous one, and returns it.
    """
    candidates = _candidates(spark, data_dir, ingest_release_lines(spark, data_dir))
    return materialize(U.version_history(candidates), dataset_output(spark, data_dir, "estimate_history"))


def release_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each revision file did: usable lines, what they changed, what still stands."""
    checkpoint_root(spark)
    lines = classified_release_lines(spark, data_dir).checkpoint()
    steps = U.version_steps(_candidates(spark, data_dir, RL.valid_release_rows(lines))).where("origin = 'release'")
    did = steps.groupBy(F.col("_file_name").alias("file_name")).agg(
        F.count("*").alias("n_valid"),
        F.count_if("first").alias("n_new"),
        F.count_if(~F.col("first") & ~F.col("unchanged")).alias("n_changed"),
        F.count_if("unchanged").alias("n_unchanged"),
        F.count_if("current").alias("n_current"),
    )
    bad = RL.quarantined_lines(lines).groupBy("file_name").agg(F.count("*").alias("n_bad"))
    files = read_table(spark, data_dir, "release_lines").groupBy("file_name").agg(F.max("released_at").alias("released_at"))
    counts = ("n_valid", "n_bad", "n_new", "n_changed", "n_unchanged", "n_current")
    report = files.join(did, "file_name", "left").join(bad, "file_name", "left")
    return report.select("file_name", "released_at", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def decode_export_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched base64 CSV payloads as typed rows; one id-only row per bad payload."""
    return decode_payloads(read_table(spark, data_dir, "payloads"))


def refresh_panel_from_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings the prepared panel up to date with all revision files, and lists
    every published figure that changes.

    Writes the new panel as the table and the CSV file that ``prepare_estimates``
    writes. A revised year can change an area's definition-change factor, and with
    it the spliced measure in years that no file touches.
    """
    merged = drop_incomplete(apply_release_upsert(spark, data_dir), REQUIRED).select(*CLEAN_COLUMNS)
    new = materialize(prepare(merged), dataset_output(spark, data_dir, "prepared_estimates"), partition_by=("year",))
    publish_csv(new, dataset_output(spark, data_dir, "prepared_estimates.csv"), ["year", "area_code"])
    return changed_values(
        prepared(spark, data_dir), new, ("year", "area_code"), exact=("population", *COUNTS), close=(SPLICED,)
    )


def match_exports_to_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting area behind each exported row, as exports carry names but no codes.

    Candidates had one of their names and a row in the prepared panel that year;
    the one whose population is nearest wins.
    """
    exported = decode_export_payloads(spark, data_dir).where("row_no IS NOT NULL")
    exported = exported.select("payload_id", "row_no", "year", "area_name", "population")
    named = read_estimates(spark, data_dir).where(f"area_code != '{TOTAL}' AND area_name IS NOT NULL")
    names = named.select("area_code", folded_name("area_name").alias("name")).distinct()
    candidates = areas(prepared(spark, data_dir)).select("year", "area_code", "population").join(names, "area_code")
    matched = nearest_candidate(
        exported.withColumn("name", folded_name("area_name")), candidates, ("year", "name"), "population", "area_code"
    )
    return matched.select(
        *exported.columns, "n_candidates", "area_code", F.col("nearest_population").alias("area_population")
    )
