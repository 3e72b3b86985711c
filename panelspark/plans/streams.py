"""Streaming jobs run to completion over the landed tables.

Each call streams the table files in (trigger ``availableNow``), waits until
every available file is processed and returns the maintained output. Checkpoint
and outputs lie in ``run_dir``: called again with the same folder, a job goes on
where it stopped and reads only files that are new. Without one, it starts afresh.
The streaming functions in ``panelspark.streaming`` take explicit source,
checkpoint and output paths for long-running use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.session import fresh_run_dir
from panelspark.streaming import estimates as ES


def table_glob(data_dir: str, name: str) -> str:
    """A file-stream source pattern that matches exactly ``<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def _run_estimates(spark: SparkSession, data_dir: str, run_dir: str | None, job: str, outputs) -> ES.EstimatePaths:
    paths = ES.EstimatePaths(run_dir or fresh_run_dir(spark, job))
    ES.start_estimates_stream(spark, table_glob(data_dir, "crime_estimates"), paths, outputs=outputs).awaitTermination()
    return paths


def stream_latest_estimates(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The cleaned latest-version panel, maintained while estimate rows stream in."""
    return ES.read_latest(spark, _run_estimates(spark, data_dir, run_dir, "stream_latest_estimates", ("latest",)))


def stream_national_rates(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per-year area totals and violent and property rates, maintained per batch."""
    return ES.read_national(spark, _run_estimates(spark, data_dir, run_dir, "stream_national_rates", ("latest", "national")))


def stream_top5_rates(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per year, the five areas with the highest violent and property rates."""
    return ES.read_top5(spark, _run_estimates(spark, data_dir, run_dir, "stream_top5_rates", ("latest", "top5")))


def stream_release_upsert(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Merged estimates kept current while revision lines stream in."""
    from panelspark.streaming import release as SR

    paths = SR.ReleasePaths(run_dir or fresh_run_dir(spark, "stream_release_upsert"))
    merged, quarantine = SR.start_release_streams(
        spark, table_glob(data_dir, "crime_estimates"), table_glob(data_dir, "release_lines"), paths
    )
    merged.awaitTermination()
    quarantine.awaitTermination()
    return SR.read_merged(spark, paths)


def stream_decode_payloads(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Export payloads decoded as they are fetched, into the batch decoder's rows."""
    from panelspark.streaming import payloads as SP

    root = run_dir or fresh_run_dir(spark, "stream_decode_payloads")
    SP.start_payload_stream(spark, table_glob(data_dir, "payloads"), f"{root}/decoded", f"{root}/checkpoint").awaitTermination()
    return SP.read_decoded(spark, f"{root}/decoded")
