"""The shared stages every report builds on: cleaned rows, the prepared panel,
per-capita rates and their long form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import clean as C
from panelspark.operators import scale as S
from panelspark.operators import splice as SP
from panelspark.operators.reshape import to_long
from panelspark.sources.tables import read_estimates
from panelspark.spec import CRIME_PANEL, LEGACY, MEASURES, REVISED, SERIES_COLUMNS, SPLICED, TOTAL

PREPARED_COLUMNS = (
    "year",
    "state_abbr",
    "area_code",
    "area_name",
    "population",
    *MEASURES,
)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, complete row per (year, area_code), totals labelled."""
    return C.clean_estimates(read_estimates(spark, data_dir))


def prepare(clean: DataFrame, basis: str = "overlap") -> DataFrame:
    """Splices the two rape definitions of cleaned rows into ``rape_final``.

    ``overlap`` (default): the factor is taken over the years reported under
    both definitions and a revised 0 is a true zero. ``all_periods``: NULL counts
    read as 0, the factor spans every year and a revised 0 counts as missing.
    """
    if basis == "overlap":
        with_factor = SP.with_overlap_factor(clean, "area_code", LEGACY, REVISED)
        spliced = SP.splice_measure(with_factor, LEGACY, REVISED, "factor", SPLICED)
    elif basis == "all_periods":
        filled = C.fill_measures(clean, [LEGACY, REVISED], 0)
        with_factor = SP.with_all_periods_factor(filled, "area_code", LEGACY, REVISED)
        spliced = SP.splice_measure(with_factor, LEGACY, REVISED, "factor", SPLICED, zero_is_missing=True)
    else:
        raise ValueError(f"unknown basis {basis!r}")
    return spliced.select(*PREPARED_COLUMNS)


def prepare_panel(raw: DataFrame, basis: str = "overlap") -> DataFrame:
    """Raw landed estimate rows to the prepared panel in one lazy plan."""
    return prepare(C.clean_estimates(raw), basis)


def prepared(spark: SparkSession, data_dir: str, basis: str = "overlap") -> DataFrame:
    """The prepared panel: cleaned rows with the spliced measure."""
    return prepare(cleaned(spark, data_dir), basis)


def areas(df: DataFrame) -> DataFrame:
    """Area rows only: leaves out the published national totals."""
    return df.filter(F.col("area_code") != TOTAL)


def rates_of(panel: DataFrame) -> DataFrame:
    """Per-capita rates of a prepared panel (rate per person)."""
    return S.per_capita(panel, CRIME_PANEL, keep=("area_name",)).select(
        "year", "area_code", "area_name", "population", *MEASURES
    )


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates_of(prepared(spark, data_dir))


def area_rates_long(spark: SparkSession, data_dir: str, drop_nulls: bool = False) -> DataFrame:
    """Area rates as (year, area_code, measure, value) rows."""
    return to_long(areas(rates(spark, data_dir)), ("year", "area_code"), MEASURES, drop_nulls=drop_nulls)


def area_values_long(spark: SparkSession, data_dir: str, cols=SERIES_COLUMNS) -> DataFrame:
    """Prepared area values (population and measures) as (year, area_code, measure, value)."""
    return to_long(areas(prepared(spark, data_dir)), ("year", "area_code"), cols)


def prepared_checkpoint(spark: SparkSession, data_dir: str, columns=PREPARED_COLUMNS) -> DataFrame:
    """The prepared panel, or some of its columns, written once to the checkpoint folder.

    For jobs that read the panel twice (per-row values and per-year moments):
    both reads hit the written rows instead of repeating the scan and the
    cleaning shuffle, and the lineage is cut, so a lost executor recomputes
    nothing upstream.
    """
    from panelspark.session import checkpoint_root

    checkpoint_root(spark)
    return prepared(spark, data_dir).select(*columns).checkpoint()
