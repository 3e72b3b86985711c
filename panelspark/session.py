"""Where jobs keep their durable files.

Jobs that write tables, publish files or run streams need a folder every
executor can reach. Checkpoints go under the session's ``spark.checkpoint.dir``
(the shared folder a cluster names for this); published tables go under
``spark.panelspark.output.dir`` when set, else under the session's warehouse folder.
Neither falls back to a machine-local temporary folder: when the checkpoint
setting is missing (a local session), a folder inside the warehouse is set.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.panelspark.output.dir"


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, made known to the SparkContext.

    Read from ``spark.checkpoint.dir`` (or the context's own setting); only
    when neither names one is a folder inside the warehouse set.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """The folder published tables and files go to."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "panelspark")
    return root


def output_path(spark: SparkSession, *parts: str) -> str:
    return _join(output_root(spark), *parts)


def dataset_output(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """An output path under a folder named for the input dataset.

    Rerunning a job on the same input replaces its earlier output; another
    input never touches it.
    """
    import hashlib

    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, f"dataset-{tag}", *parts)


def fresh_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of a job."""
    return _join(checkpoint_root(spark), job, uuid.uuid4().hex)


def materialize(df, path: str, partition_by=()):
    """Writes ``df`` as a new version of the Parquet table at ``path`` and
    returns it with the same columns in the same order.

    Each version has its own folder and counts once it is complete. Runs at the
    same time do not meet, a failed write leaves the version before it, and a
    result still held stays readable. ``partition_by`` gives one folder per
    value, which readers filtering on it skip; rows are dealt out by these
    values first, so the number of files does not grow with the tasks.
    """
    version = _join(path, f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    writer = df.write
    if partition_by:
        # AQE splits a value that is too large for one file and joins small ones.
        writer = df.hint("rebalance", *[F.col(c) for c in partition_by]).write.partitionBy(*partition_by)
    writer.parquet(version)
    back = df.sparkSession.read.parquet(version)
    return back.select(*[back[f.name].cast(f.dataType).alias(f.name) for f in df.schema.fields])


def latest(spark: SparkSession, path: str):
    """The newest complete version of the table written to ``path`` by ``materialize``."""
    Path = spark._jvm.org.apache.hadoop.fs.Path
    folder = Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    versions = [v.getPath() for v in fs.listStatus(folder)]
    done = [v.toString() for v in versions if fs.exists(Path(v, "_SUCCESS"))]
    return spark.read.parquet(max(done))
