"""Checks on landed rows: copies, revisions, late arrivals, name spellings and
validation rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.match import folded_name
from panelspark.spec import COUNTS, LEGACY, REVISED

# Figures compared between versions of one key.
FIGURES = ("population", COUNTS[0], COUNTS[1], LEGACY, REVISED, *COUNTS[2:])


def copies(df: DataFrame, id_col: str = "report_id") -> DataFrame:
    """Ids delivered more than once, with their number of rows."""
    return df.groupBy(id_col).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")


def revisions(df: DataFrame, keys, version_id: str = "report_id", loaded: str = "loaded_at") -> DataFrame:
    """Keys with several distinct versions: how many, first and last arrival,
    and whether any figure differs (NULL equal to NULL)."""
    figures = F.struct(*[F.col(c) for c in FIGURES])
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(loaded).alias("first_loaded_at"),
        F.max(loaded).alias("last_loaded_at"),
        F.min(figures).alias("_lo"),
        F.max(figures).alias("_hi"),
    )
    return agg.filter("n_versions >= 2").select(
        *keys, "n_versions", "first_loaded_at", "last_loaded_at", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("changed")
    )


def lateness(df: DataFrame, period: str = "year", loaded: str = "loaded_at", late_after_years: int = 2) -> DataFrame:
    """Per period: rows, rows arriving on or after 1 January of period +
    ``late_after_years`` (UTC), and the longest delay in whole days after the
    period ended."""
    def jan1(offset):
        return F.make_timestamp(F.col(period) + offset, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))

    lag_days = F.floor((F.unix_micros(loaded) - F.unix_micros(jan1(1))) / F.lit(86_400_000_000))
    return df.groupBy(period).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(loaded) >= jan1(late_after_years)).alias("n_late"),
        F.max(lag_days).cast("bigint").alias("max_lag_days"),
    )


def name_variants(df: DataFrame, key: str, name: str) -> DataFrame:
    """Per key: distinct raw spellings, distinct spellings after trimming white
    space and case folding, and the most common raw spelling (ties: smallest)."""
    folded = folded_name(name)
    return df.groupBy(key).agg(
        F.count_distinct(name).alias("n_raw"),
        F.count_distinct(folded).alias("n_folded"),
        F.mode(name, deterministic=True).alias("canonical"),
    )


def first_failed_rule(rules) -> F.Column:
    """The name of the first rule whose condition holds, else NULL."""
    out = None
    for reason, cond in rules:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def estimate_rules():
    """Validation rules for landed estimate rows, in the order they are checked."""
    code = F.col("area_code").isNotNull()
    any_count_missing = F.lit(False)
    for c in COUNTS:
        any_count_missing = any_count_missing | F.col(c).isNull()
    return [
        ("missing_year", F.col("year").isNull()),
        ("missing_population", F.col("population").isNull()),
        ("zero_population", F.col("population") == 0),
        ("missing_count", any_count_missing),
        ("missing_area_name", code & F.col("area_name").isNull()),
        ("missing_state", code & F.col("state_abbr").isNull()),
    ]


def changed_values(old: DataFrame, new: DataFrame, keys: Sequence[str], exact: Sequence[str], close: Sequence[str] = ()) -> DataFrame:
    """The figures that differ between two versions of a table, one row for each.

    A row that only one version has counts as NULL in the other; NULL differs from
    any value but not from NULL. ``close`` columns differ only by more than one part
    in 10^9. Returns ``keys``, ``measure``, ``old_value`` and ``new_value``.
    """
    columns = (*exact, *close)
    joined = old.select(*keys, F.struct(*columns).alias("old")).join(new.select(*keys, F.struct(*columns).alias("new")), list(keys), "full")

    def entry(c):
        a, b = F.col(f"old.{c}").cast("double"), F.col(f"new.{c}").cast("double")
        differs = ~a.eqNullSafe(b)
        if c in close:
            differs = differs & F.coalesce(F.abs(a - b) > 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(True))
        return F.when(differs, F.struct(F.lit(c).alias("measure"), a.alias("old_value"), b.alias("new_value")))

    changes = F.filter(F.array(*map(entry, columns)), lambda e: e.isNotNull())
    return joined.select(*keys, F.inline(changes))
