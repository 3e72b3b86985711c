"""Readers for the landed tables, each with an explicit schema.

Parquet carries its own schema, but reading with a declared one makes a missing
or retyped column fail at once instead of deep inside a job, and lets the CSV
readers share the same declaration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelspark.spec import COUNTS, LEGACY, REVISED

_LONG = T.LongType()
_STR = T.StringType()


def _fields(names, dtype):
    return [T.StructField(n, dtype, True) for n in names]


CRIME_ESTIMATES_SCHEMA = T.StructType(
    [
        T.StructField("report_id", _LONG, True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("state_abbr", _STR, True),
        T.StructField("area_code", _STR, True),
        T.StructField("area_name", _STR, True),
        T.StructField("population", _LONG, True),
        *_fields(COUNTS[:2], _LONG),
        T.StructField(LEGACY, _LONG, True),
        T.StructField(REVISED, _LONG, True),
        *_fields(COUNTS[2:], _LONG),
        T.StructField("caveats", _STR, True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

RELEASE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", _STR, True),
        T.StructField("released_at", T.TimestampType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", _STR, True),
    ]
)

PAYLOADS_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", _LONG, True),
        T.StructField("path", _STR, True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("body", _STR, True),
    ]
)

STATES_SCHEMA = T.StructType(
    _fields(("state_abbr", "state_name", "region", "division", "kind"), _STR)
)

SCHEMAS = {
    "crime_estimates": CRIME_ESTIMATES_SCHEMA,
    "release_lines": RELEASE_LINES_SCHEMA,
    "payloads": PAYLOADS_SCHEMA,
    "states": STATES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one landed Parquet table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crime_estimates")


def read_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "states")
