"""Line deduplication against sorted runs of line hashes.

Documents arrive in batches. The hashes of all lines seen so far lie in runs:
tables bucketed and sorted by hash, one file per bucket. A new batch is dealt
out and sorted once, then merge-anti-joined with each run as it lies on disk,
and its unseen lines become a run of their own. When a level holds ``fanout``
runs they are merged, bucket by bucket, into one of the next level, so a batch
meets few runs however many came before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text import BLANKS, ascii_lower, delete_folder, discard, staged, table
from panelspark.session import fresh_run_dir

KEY = ["line_hash", "line_check"]  # 64 + 32 bits: no chance meetings among 10^12 lines


@contextmanager
def runs_in_order(spark: SparkSession) -> Iterator[None]:
    """Lets Spark read runs by bucket and rely on their order while a job is planned and run."""
    settings = {
        "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
        "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


class LineRuns:
    """Levelled runs of the line hashes seen so far.

    The runs are tables in the session's catalog with their files under the
    checkpoint folder. ``levels`` lists their names by level; hand it to a new
    object to go on with them. Runs that were merged into larger ones stay
    until ``drop_merged``, as results of ``add`` may still read them; those
    that another object wrote are left to their owner.
    """

    def __init__(self, spark: SparkSession, fanout: int = 3, levels: list[list[str]] | None = None):
        self.spark = spark
        self.fanout = fanout
        self.levels = levels or []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._folders: dict[str, str] = {}  # of the runs written here

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The hashes of ``lines`` that no run holds, each with its smallest doc_id."""
        new = lines.groupBy(*KEY).agg(F.min("doc_id").alias("doc_id"))
        for name in self._current():
            new = new.join(self.spark.table(name), KEY, "left_anti")
        return new.repartition(self.buckets, *KEY)

    def add(self, lines: DataFrame) -> DataFrame:
        """Adds a batch of (hash, doc_id) rows; returns its unseen hashes, each
        with the smallest doc_id of the batch that holds it."""
        with runs_in_order(self.spark):
            name = self._store(self.unseen(lines))
            self._place(name, 0)
        return self.spark.table(name)

    def drop_merged(self) -> None:
        """Deletes the runs written here that larger ones have replaced."""
        self._drop(set(self._folders) - set(self._current()))

    def drop_all(self) -> None:
        """Deletes all runs written here."""
        self._drop(set(self._folders))
        self.levels = []

    def _current(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def _drop(self, names: set[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")
            delete_folder(self.spark, self._folders.pop(name))

    def _store(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        folder = fresh_run_dir(self.spark, "line-runs")
        writer = run.write.format("parquet").option("path", folder)
        writer.bucketBy(self.buckets, *KEY).sortBy(*KEY).saveAsTable(name)
        self._folders[name] = folder
        return name

    def _place(self, name: str, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) >= self.fanout:
            merged = reduce(lambda one, other: self._store(self.merged(one, other)), self.levels[level])
            self.levels[level] = []
            self._place(merged, level + 1)

    def merged(self, one: str, other: str) -> DataFrame:
        """The hashes of two runs, merged bucket by bucket.

        No hash is in both, so the outer join only lays them in one order. A
        union would lose the buckets and need a shuffle.
        """
        return self.spark.table(one).select(*KEY).join(self.spark.table(other).select(*KEY), KEY, "full_outer")


def drop_seen_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    min_chars: int = 10,
    batches: int = 4,
    runs: LineRuns | None = None,
) -> DataFrame:
    """Keeps each line only in the document with the smallest id that holds it.

    Lines are compared without outer blanks and with A-Z lower-cased; those
    with fewer than ``min_chars`` characters always stay, and so do repeats
    inside the first document. The table is worked off in ``batches`` ranges of
    ascending ids; with ``runs`` from earlier calls, lines seen there go too.

    Returns ``docs`` with ``clean_text`` (the lines left, NULL read as one
    empty line), ``n_lines`` and ``n_dropped``, in place of columns of these
    names. Rows with equal id and text are one document; rows without an id
    keep all their lines and hide nobody else's.
    """
    own_runs = runs is None
    runs = runs or LineRuns(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    own = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(body).alias("body"), ascii_lower(body).alias("t"))
    keyed = own.where(F.col("doc_id").isNotNull()).select(
        "doc_id", "body", F.posexplode(F.transform(F.split("t", "\n"), lambda x: F.btrim(x, F.lit(BLANKS))))
    )
    lines = staged(
        keyed.where(F.char_length("col") >= min_chars).select(
            "doc_id", "body", "pos", F.xxhash64("col").alias(KEY[0]), F.hash("col").alias(KEY[1])
        ),
        "line-hashes",
    )
    cuts = lines.agg(F.percentile_approx("doc_id", [k / batches for k in range(1, batches)])).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    seen = None
    for low, high in zip(bounds, bounds[1:]):
        batch = lines if low is None else lines.where(F.col("doc_id") > low)
        batch = batch if high is None else batch.where(F.col("doc_id") <= high)
        firsts = runs.add(batch)
        # Joined on hash and document together, a line in every document is no hot key.
        gone = batch.join(firsts, [*KEY, "doc_id"], "left_anti")
        seen = gone if seen is None else seen.unionByName(gone)
    drops = staged(
        seen.groupBy("doc_id", "body").agg(F.sort_array(F.collect_set("pos")).alias("_drops")), "dropped-lines"
    )
    discard(lines)
    if own_runs:
        runs.drop_all()
    else:
        runs.drop_merged()
    joined = docs.withColumns({"_id": F.col(id_col), "_body": F.xxhash64(body)}).join(
        drops.select(F.col("doc_id").alias("_id"), F.col("body").alias("_body"), "_drops").hint("shuffle_hash"),
        ["_id", "_body"],
        "left",
    )
    parts, gaps = F.col("_lines"), F.col("_drops")
    start = lambda k: F.coalesce(F.get(gaps, k - 1) + 1, F.lit(0))
    kept = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size(gaps)),
            lambda k: F.slice(parts, start(k) + 1, F.coalesce(F.get(gaps, k), F.size(parts)) - start(k)),
        )
    )
    return (
        joined.withColumn("_lines", F.split(body, "\n"))
        .withColumns(
            {
                "clean_text": F.when(gaps.isNull(), body).otherwise(F.array_join(kept, "\n")),
                "n_lines": F.size(parts).cast("bigint"),
                "n_dropped": F.coalesce(F.size(gaps), F.lit(0)).cast("bigint"),
            }
        )
        .drop("_id", "_body", "_drops", "_lines")
    )


def line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and a digest of the rest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_seen_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("clean_text", 256).alias("kept_sha256")
    )
