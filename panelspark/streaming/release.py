"""Streaming revision files into the merged estimates table.

Landed estimate rows and revision-file lines are two file streams. Lines are
parsed and validated on arrival (stateless); valid rows and estimate rows
become merge candidates, and a streaming aggregation keeps the winning
candidate of each (year, area_code) in the state store. Each micro-batch
writes the keys it changed, then complete snapshots of the years it touched;
bad lines go to a quarantine folder through Spark's exactly-once file sink. A file delivered twice yields
the same candidates again, which cannot change any winner.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelspark.operators import upsert as U
from panelspark.sources import release as RL
from panelspark.sources.tables import CRIME_ESTIMATES_SCHEMA, RELEASE_LINES_SCHEMA
from panelspark.streaming import changelog


@dataclass(frozen=True)
class ReleasePaths:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint/merged"

    @property
    def quarantine_checkpoint(self) -> str:
        return f"{self.root}/checkpoint/quarantine"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def merged(self) -> str:
        return f"{self.root}/merged"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def start_release_streams(
    spark: SparkSession,
    estimates_source: str,
    lines_source: str,
    paths: ReleasePaths,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Starts the merge stream and the quarantine stream; both run until no input is left."""
    def read(schema, source):
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(source)

    classified = RL.classify_release_lines(read(RELEASE_LINES_SCHEMA, lines_source), dedupe=False)
    candidates = U.estimate_candidates(read(CRIME_ESTIMATES_SCHEMA, estimates_source)).unionByName(
        U.release_candidates(RL.valid_release_rows(classified))
    )

    def apply(changed: DataFrame, batch_id: int) -> None:
        # Changes are written once, then complete snapshots of the years they
        # touch replace those years' previous snapshots.
        changelog.write_batch(changed, paths.changes, batch_id)
        written = spark.read.parquet(f"{paths.changes}/batch_id={batch_id}")
        years = sorted(r[0] for r in written.select("year").distinct().collect())
        if years:
            changelog.write_snapshot(written, paths.merged, batch_id, ("year", "area_code"), years)

    merged = (
        U.merge_newest(candidates)
        .writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    bad = RL.quarantined_lines(
        RL.classify_release_lines(read(RELEASE_LINES_SCHEMA, lines_source), dedupe=False)
    )
    quarantine = (
        bad.writeStream.format("parquet")
        .option("path", paths.quarantine)
        .option("checkpointLocation", paths.quarantine_checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return merged, quarantine


def read_merged(spark: SparkSession, paths: ReleasePaths) -> DataFrame:
    """The merged table as of the last completed batch."""
    return changelog.read_snapshots(spark, paths.merged).select(*U.MERGED_COLUMNS)


def read_quarantine(spark: SparkSession, paths: ReleasePaths) -> DataFrame:
    """Quarantined lines, one row per (file, line) however often it was delivered."""
    return spark.read.parquet(paths.quarantine).dropDuplicates(["file_name", "line_no"])
