"""Streaming the landed estimate rows into the cleaned panel.

The newest version of each (year, area_code) is kept in Spark's state store by
a streaming aggregation: ``max`` over a struct led by (loaded_at, report_id),
so copies and older revisions never displace it, however late they arrive. No
watermark is set because no row may be dropped for lateness; the state holds
one row per key, which grows with the panel, not with the number of
deliveries.

Each micro-batch then
  * rewrites complete snapshots of the years it touched (``latest``): the
    previous snapshot of each such year without the changed keys, plus the
    changed rows,
  * recomputes the national per-year totals of those years (``national``), and
  * recomputes their violent and property top five (``top5``),
so per-batch work follows the size of the touched years, not the history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelspark.functions.exprs import ratio
from panelspark.operators.clean import CLEAN_COLUMNS, REQUIRED, drop_incomplete, labelled_estimates
from panelspark.operators.rank import top_k
from panelspark.operators.reshape import to_long
from panelspark.sources.tables import CRIME_ESTIMATES_SCHEMA
from panelspark.spec import TOTAL
from panelspark.streaming import changelog

VALUE_COLUMNS = [c for c in CLEAN_COLUMNS if c not in ("year", "area_code")]
KEY = ("year", "area_code")
TOP_MEASURES = ("violent_crime", "property_crime")


@dataclass(frozen=True)
class EstimatePaths:
    """Where one streaming run keeps its checkpoint and its three outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def latest(self) -> str:
        return f"{self.root}/latest"

    @property
    def national(self) -> str:
        return f"{self.root}/national"

    @property
    def top5(self) -> str:
        return f"{self.root}/top5"


def newest_versions(rows: DataFrame) -> DataFrame:
    """Streaming aggregation keeping the newest version of each key."""
    labelled = labelled_estimates(rows)
    best = F.max(F.struct("loaded_at", "report_id", *VALUE_COLUMNS)).alias("v")
    return labelled.groupBy(*KEY).agg(best).select(*KEY, *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS])


def clean_view(latest: DataFrame) -> DataFrame:
    """Current versions with the cleaning rules applied (incomplete rows left out)."""
    return drop_incomplete(latest, REQUIRED).select(*CLEAN_COLUMNS)


def national_totals(clean: DataFrame) -> DataFrame:
    """Per year: areas, population and the violent and property sums and rates."""
    rows = clean.filter(F.col("area_code") != TOTAL)
    agg = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_areas"),
        F.sum("population").alias("population"),
        F.sum("violent_crime").alias("violent_crime"),
        F.sum("property_crime").alias("property_crime"),
    )
    return agg.select(
        "year", "n_areas", "population", "violent_crime", "property_crime",
        ratio("violent_crime", "population").alias("violent_rate"),
        ratio("property_crime", "population").alias("property_rate"),
    )


def top_rates(clean: DataFrame, k: int = 5) -> DataFrame:
    """Per year and measure, the ``k`` areas with the highest rate (population above 0)."""
    rows = clean.filter((F.col("area_code") != TOTAL) & (F.col("population") > 0))
    rates = rows.select("year", "area_code", *[ratio(m, "population").alias(m) for m in TOP_MEASURES])
    long = to_long(rates, ("year", "area_code"), TOP_MEASURES, value="rate", drop_nulls=True)
    top = top_k(long, ("year", "measure"), "rate", ("area_code",), k=k)
    return top.select("year", "measure", F.col("rank").cast("int"), "area_code", "rate")


OUTPUTS = ("latest", "national", "top5")


def _apply_batch(paths: EstimatePaths, outputs=OUTPUTS):
    def apply(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        # The batch's changes are written once (the stateful plan runs once)
        # and everything below reads them back.
        changelog.write_batch(changed, paths.changes, batch_id)
        changes = spark.read.parquet(f"{paths.changes}/batch_id={batch_id}")
        years = sorted(r[0] for r in changes.select("year").distinct().collect())
        if not years:
            return
        # Complete snapshots of the touched years: per-batch work follows the
        # size of those years, not the number of batches so far.
        touched = clean_view(changelog.write_snapshot(changes, paths.latest, batch_id, KEY, years))
        # Every touched year gets a row in this batch, a marker row when its
        # result is now empty, so an older batch's rows stop counting.
        marks = spark.createDataFrame([(y,) for y in years], "year int")
        if "national" in outputs:
            national = marks.join(national_totals(touched), "year", "left")
            changelog.write_batch(national, paths.national, batch_id)
        if "top5" in outputs:
            top = marks.join(top_rates(touched), "year", "left")
            changelog.write_batch(top, paths.top5, batch_id)

    return apply


def start_estimates_stream(
    spark: SparkSession,
    source: str,
    paths: EstimatePaths,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    outputs=OUTPUTS,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Starts the stream over the estimate files at ``source`` (a folder or glob).

    ``outputs`` names what each batch maintains besides the state: the
    ``latest`` changelog (always), the ``national`` totals and the ``top5``
    lists. With ``available_now`` the stream stops once the files present
    at its start are processed; otherwise it runs every ``interval``.
    """
    reader = spark.readStream.schema(CRIME_ESTIMATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    writer = (
        newest_versions(rows)
        .writeStream.outputMode("update")
        .foreachBatch(_apply_batch(paths, outputs))
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_latest(spark: SparkSession, paths: EstimatePaths) -> DataFrame:
    """The cleaned latest-version panel as of the last completed batch."""
    return clean_view(changelog.read_snapshots(spark, paths.latest))


def read_national(spark: SparkSession, paths: EstimatePaths) -> DataFrame:
    cur = changelog.current(spark, paths.national, ("year",)).filter(F.col("n_areas").isNotNull())
    return cur.select("year", "n_areas", "population", "violent_crime", "property_crime", "violent_rate", "property_rate")


def read_top5(spark: SparkSession, paths: EstimatePaths) -> DataFrame:
    """The top five of each year from the last batch that recomputed that year."""
    root = paths.top5
    df = spark.read.option("basePath", root).parquet(*changelog.finished_batches(spark, root).values())
    last = df.groupBy("year").agg(F.max("batch_id").alias("batch_id"))
    rows = df.join(last, ["year", "batch_id"]).filter(F.col("measure").isNotNull())
    return rows.select("year", "measure", "rank", "area_code", "rate")
