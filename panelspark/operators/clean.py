"""Cleaning: labelling totals, choosing the current version of each key,
dropping incomplete rows, and the small projections and filters around them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.spec import COUNTS, CRIME_PANEL, PanelSpec


def label_totals(df: DataFrame, cols: Iterable[str], label: str = CRIME_PANEL.total_label) -> DataFrame:
    """Replaces NULL in each of ``cols`` with ``label``, each column on its own.

    Published total rows arrive without an entity; labelling them turns them
    into an ordinary key that joins, groups and partitions like any entity.
    """
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(label)) for c in cols})


def fill_measures(df: DataFrame, cols: Sequence[str], value=0) -> DataFrame:
    """Replaces NULL in chosen numeric columns with ``value``.

    Unlike ``DataFrame.fillna`` this never skips a column silently when the
    value's type does not match it: the value is cast to each column's type.
    """
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(types[c])) for c in cols})


def drop_incomplete(df: DataFrame, required: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """Drops the ``ignore`` columns, then every row with a NULL in ``required``."""
    out = df.drop(*ignore) if ignore else df
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return out.filter(cond)


def latest_version(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    cluster_by: Sequence[str] | None = None,
) -> DataFrame:
    """Keeps one row per ``keys``: the first by ``order`` (newest first).

    Exact copies tie on every ordering column and are interchangeable, so they
    need no separate de-duplication. ``cluster_by`` pre-partitions the rows on a
    subset of the keys so that later per-entity windows and aggregations reuse
    this one shuffle instead of adding their own.
    """
    if cluster_by:
        df = df.repartition(*[F.col(c) for c in cluster_by])
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


def dedupe_copies(df: DataFrame, id_col: str = "report_id") -> DataFrame:
    """Keeps one row of each group of copies that share ``id_col``.

    Planned as an aggregation, so copies collapse map-side before the shuffle.
    """
    return df.dropDuplicates([id_col])


def overlap_rows(df: DataFrame, legacy: str, revised: str) -> DataFrame:
    """Rows reported under both the legacy and the revised definition."""
    return df.filter(F.col(legacy).isNotNull() & F.col(revised).isNotNull())


def total_rows(df: DataFrame, spec: PanelSpec = CRIME_PANEL) -> DataFrame:
    """Only the published total rows."""
    return df.filter(F.col(spec.entity) == spec.total_label)


def entity_rows(df: DataFrame, spec: PanelSpec = CRIME_PANEL) -> DataFrame:
    """Only entity rows: drops the total rows and rows without an entity."""
    return df.filter(F.col(spec.entity).isNotNull() & (F.col(spec.entity) != spec.total_label))


def select_periods(df: DataFrame, periods: Iterable[int], spec: PanelSpec = CRIME_PANEL) -> DataFrame:
    """Only the chosen periods; an ``IN`` filter that reaches the Parquet scan."""
    return df.filter(F.col(spec.period).isin(list(periods)))


def project_measures(df: DataFrame, measures: Sequence[str], spec: PanelSpec = CRIME_PANEL, extra: Sequence[str] = ()) -> DataFrame:
    """Keeps the key columns, ``extra`` and the chosen measures."""
    return df.select(spec.period, spec.entity, *extra, *measures)


def rename_measures(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Renames many columns at once."""
    return df.withColumnsRenamed(mapping)


def sort_panel(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Orders a result by the given columns (a range-partitioned parallel sort)."""
    return df.orderBy(*by)


def entity_sums(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Sums the chosen columns per entity; map-side partial sums before the shuffle."""
    return df.groupBy(key).agg(*[F.sum(c).alias(c) for c in cols])


def panel_counts(df: DataFrame, spec: PanelSpec = CRIME_PANEL) -> DataFrame:
    """Rows against the full grid of periods times entities, in one aggregation."""
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(spec.period).alias("n_years"),
        F.count_distinct(spec.entity).alias("n_entities"),
        F.count_if(F.col(spec.entity) == spec.total_label).alias("n_total_rows"),
    )
    return agg.select(
        "n_rows",
        "n_years",
        "n_entities",
        (F.col("n_years") * F.col("n_entities")).alias("n_expected"),
        (F.col("n_years") * F.col("n_entities") - F.col("n_rows")).alias("n_missing"),
        "n_total_rows",
    )


def distinct_periods(df: DataFrame, spec: PanelSpec = CRIME_PANEL) -> DataFrame:
    """The periods present."""
    return df.select(spec.period).distinct()


# Columns of a cleaned estimate row, in output order.
CLEAN_COLUMNS = (
    "year",
    "state_abbr",
    "area_code",
    "area_name",
    "population",
    *COUNTS,
    "rape_legacy",
    "rape_revised",
)

# A cleaned row needs the exposure and all eight counts.
REQUIRED = ("population",) + COUNTS

def newest_first() -> tuple[Column, ...]:
    """Version order of landed rows: latest arrival, then greatest report id."""
    return (F.col("loaded_at").desc(), F.col("report_id").desc())


def labelled_estimates(raw: DataFrame) -> DataFrame:
    """Landed rows with a year, totals labelled in all three key columns."""
    return label_totals(raw.filter(F.col("year").isNotNull()), ("state_abbr", "area_code", "area_name"))


def clean_estimates(raw: DataFrame) -> DataFrame:
    """One current, complete row per (year, area_code), totals labelled.

    The newest version of each key wins (latest ``loaded_at``, then greatest
    ``report_id``); if that version is incomplete the key is dropped rather than
    falling back to an older one. The window is keyed by (area_code, year), so
    Spark keeps only each map task's newest row per key before the shuffle:
    copies and superseded revisions of even a very hot key never cross the
    network, and no task receives more than its share of keys.
    """
    latest = latest_version(
        labelled_estimates(raw).select(*CLEAN_COLUMNS, "loaded_at", "report_id"),
        keys=("area_code", "year"),
        order=newest_first(),
    )
    return drop_incomplete(latest, REQUIRED).select(*CLEAN_COLUMNS)
