"""A merge-on-read table of per-key versions written by micro-batches.

Each micro-batch writes the keys whose current version changed into its own
folder ``batch_id=<n>``, replacing any earlier attempt of that batch. The
current table is, for every key, the row of the highest batch that wrote it.
Partitioning by ``year`` lets readers and per-batch maintenance read only the
years they need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ("year",)) -> None:
    """Writes one micro-batch's changed rows; a replay of the batch overwrites it."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/batch_id={batch_id}")


def _matches(spark: SparkSession, pattern: str) -> list:
    """Hadoop paths that match a glob pattern."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [status.getPath() for status in found or []]


def finished_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Folders of the batches written to their end, by batch id."""
    folders = [marker.getParent() for marker in _matches(spark, f"{root}/batch_id=*/_SUCCESS")]
    return {int(f.getName().split("=", 1)[1]): f.toString() for f in folders}


def current(spark: SparkSession, root: str, keys: Sequence[str], schema=None, years=None) -> DataFrame | None:
    """The current row of every key: the one from the highest batch id.

    ``years`` restricts the read to those year partitions. Returns None while
    nothing has been written yet.
    """
    folders = finished_batches(spark, root)
    if not folders:
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(*folders.values())
    if years is not None:
        df = df.filter(F.col("year").isin(list(years)))
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n", "batch_id")


def _snapshot_folders(spark: SparkSession, root: str, before: int | None = None) -> dict[int, str]:
    """Newest finished snapshot folder of each year (``batch_id`` below ``before``)."""
    finished = finished_batches(spark, root)
    newest: dict[int, tuple[int, str]] = {}
    for path in _matches(spark, f"{root}/batch_id=*/year=*"):
        year = int(path.getName().split("=", 1)[1])
        batch = int(path.getParent().getName().split("=", 1)[1])
        if batch not in finished or before is not None and batch >= before:
            continue
        if year not in newest or batch > newest[year][0]:
            newest[year] = (batch, path.toString())
    return {y: p for y, (_, p) in newest.items()}


def read_snapshots(spark: SparkSession, root: str, years=None, before: int | None = None, schema=None) -> DataFrame | None:
    """The rows of each year's newest snapshot (only ``years`` when given)."""
    folders = _snapshot_folders(spark, root, before)
    paths = [p for y, p in sorted(folders.items()) if years is None or y in years]
    if not paths:
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*paths).drop("batch_id")


def write_snapshot(changed: DataFrame, root: str, batch_id: int, keys: Sequence[str], years) -> DataFrame:
    """Writes complete snapshots of the touched ``years``: the previous snapshot
    of each year without the changed keys, plus the changed rows. Returns the
    written rows. A replayed batch overwrites its own folder and never reads it.
    """
    spark = changed.sparkSession
    previous = read_snapshots(spark, root, years=set(years), before=batch_id)
    rows = changed
    if previous is not None:
        kept = previous.join(changed.select(*keys), list(keys), "left_anti")
        rows = kept.unionByName(changed)
    write_batch(rows, root, batch_id)
    return spark.read.option("basePath", root).parquet(f"{root}/batch_id={batch_id}").drop("batch_id")
