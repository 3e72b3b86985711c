"""Column expressions and staging shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import fresh_run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of staged tables


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A lambda variable is bound to the value; naming a column instead lets the
    optimizer copy its expression into every use, inside inner lambdas too.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept.

    ``lower`` is exact for plain ASCII and several times faster than
    ``translate``, which the other texts need.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def split_words(text: Column, separators: str = BLANK_RUN) -> Column:
    """The non-empty pieces of ``text`` between runs of separators; NULL gives none."""
    pieces = F.split(F.coalesce(text, F.lit("")), separators)
    return let(
        pieces,
        lambda p: F.slice(
            p,
            F.when(F.get(p, F.lit(0)) == "", 2).otherwise(1),
            F.greatest(
                F.size(p)
                - F.when(F.get(p, F.lit(0)) == "", 1).otherwise(0)
                - F.when((F.size(p) > 1) & (F.element_at(p, -1) == ""), 1).otherwise(0),
                F.lit(0),
            ),
        ),
    )


def window_hashes(items: Column, width: int) -> Column:
    """Hashes of each ``width`` consecutive items of an array; none if it is shorter."""
    return F.when(
        F.size(items) >= width,
        F.transform(
            F.sequence(F.lit(0), F.size(items) - width),
            lambda i: F.xxhash64(*[F.get(items, i + k) for k in range(width)]),
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files instead of repeating the work, a lost executor
    costs nothing that was finished, and the planner knows the true size. The
    shuffle files of the write go as soon as it is done, not when the driver
    next collects garbage.
    """
    conf = df.sparkSession.conf
    path = fresh_run_dir(df.sparkSession, job)
    before = conf.get(_CLEANUP)
    conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_CLEANUP, before)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[back] = path
    return back


def discard(frame: DataFrame) -> None:
    """Deletes the files of a table that ``staged`` returned, once nothing reads them any more."""
    delete_folder(frame.sparkSession, _folders.pop(frame))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder from ``fresh_run_dir`` that the calling code filled itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
