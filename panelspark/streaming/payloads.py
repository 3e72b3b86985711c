"""Streaming export payloads into typed rows.

Decoding is stateless per payload, so the stream is a projection written by
Spark's file sink, whose commit log makes every micro-batch land exactly once
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelspark.sources.payloads import decode_payloads
from panelspark.sources.tables import PAYLOADS_SCHEMA


def start_payload_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    reader = spark.readStream.schema(PAYLOADS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    decoded = decode_payloads(reader.parquet(source))
    return (
        decoded.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_decoded(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)
