"""Reshaping between the wide panel and the long (entity, period, measure, value) form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.exprs import series_label

_FEW = 30  # values that are pivoted with an aggregate each


def to_long(
    df: DataFrame,
    ids: Sequence[str],
    cols: Sequence[str],
    measure: str = "measure",
    value: str = "value",
    drop_nulls: bool = False,
) -> DataFrame:
    """Unpivots ``cols`` into ``(measure, value)`` rows, values as double.

    A single Expand in the plan (no join, no shuffle). NULL values are kept
    unless ``drop_nulls``.
    """
    casted = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    out = casted.unpivot(list(ids), list(cols), measure, value)
    return out.filter(F.col(value).isNotNull()) if drop_nulls else out


def with_series_label(df: DataFrame, entity: str, measure: str = "measure", out: str = "series", sep: str = "_") -> DataFrame:
    """Adds the display label ``<entity>_<measure>``; group on the pair, not the label."""
    return df.withColumn(out, series_label(entity, measure, sep))


def series_key(long: DataFrame, entity: str, measure: str = "measure", out: str = "series", sep: str = "_") -> DataFrame:
    """Adds the series label ``<entity><sep><measure>``; a label for display only."""
    return with_series_label(long, entity, measure, out, sep)


def pivot_series(long: DataFrame, period: str, series: str, labels: Sequence[str], value: str = "value") -> DataFrame:
    """One row per period and one column per series label (given, not
    discovered); duplicate cells are summed and gaps stay NULL."""
    return long.groupBy(period).pivot(series, list(labels)).agg(F.sum(value))


def pivot_periods(
    long: DataFrame,
    keys: Sequence[str],
    period: str,
    periods: Sequence[int],
    value: str = "value",
    prefix: str = "y",
) -> DataFrame:
    """One row per ``keys`` with one column per period, ``<prefix><period>``.

    The period list is given, so the pivot needs no extra job to discover its
    columns, and it is written as conditional aggregates, which Spark plans as
    one hash aggregation with map-side partial aggregation.
    """
    aggs = [F.max(F.when(F.col(period) == p, F.col(value))).alias(f"{prefix}{p}") for p in periods]
    return long.groupBy(*keys).agg(*aggs)


def pivot_values(
    long: DataFrame,
    keys: Sequence[str],
    column: str,
    values: Sequence[str],
    value: str,
) -> DataFrame:
    """One row per ``keys`` with one column per value of ``column``.

    The values are given, so Spark skips the extra job that would discover
    them. A few are written as conditional aggregates, which hold one entry per
    row of the result; Spark's own pivot first holds one for each of its cells, but
    plans a single aggregate however many values there are.
    """
    if len(values) > _FEW:
        return long.groupBy(*keys).pivot(column, list(values)).agg(F.first(value, ignorenulls=True))
    cells = [F.first(F.when(F.col(column) == v, F.col(value)), ignorenulls=True).alias(v) for v in values]
    return long.groupBy(*keys).agg(*cells)
