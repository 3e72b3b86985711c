"""Splicing a measure whose definition changed.

Between two definitions some periods are reported under both. The ratio of the
revised to the legacy sums over those periods is the entity's definition-change
factor; a period reported only under the legacy definition is scaled by it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.exprs import ratio


def factor_overlap(df: DataFrame, key: str, legacy: str, revised: str) -> DataFrame:
    """Per ``key``, the revised-to-legacy ratio over the rows that carry both.

    Keys without such a row are absent; a zero legacy sum gives a NULL factor.
    """
    both = df.filter(F.col(legacy).isNotNull() & F.col(revised).isNotNull())
    agg = both.groupBy(key).agg(F.sum(legacy).alias("rl"), F.sum(revised).alias("rr"))
    return agg.select(key, "rl", "rr", ratio("rr", "rl").alias("factor"))


def factor_all_periods(df: DataFrame, key: str, legacy: str, revised: str) -> DataFrame:
    """Per ``key``, the same ratio over every row with NULL read as zero."""
    agg = df.groupBy(key).agg(
        F.sum(F.coalesce(F.col(legacy), F.lit(0))).alias("rl"),
        F.sum(F.coalesce(F.col(revised), F.lit(0))).alias("rr"),
    )
    return agg.select(key, "rl", "rr", ratio("rr", "rl").alias("factor"))


def with_overlap_factor(df: DataFrame, key: str, legacy: str, revised: str, out: str = "factor") -> DataFrame:
    """Adds ``factor_overlap`` to each row as a window over ``key``.

    A window instead of an aggregate joined back: when ``df`` is already
    partitioned by ``key`` this needs neither a shuffle nor a join.
    """
    both = F.col(legacy).isNotNull() & F.col(revised).isNotNull()
    w = Window.partitionBy(key)
    rl = F.sum(F.when(both, F.col(legacy))).over(w)
    rr = F.sum(F.when(both, F.col(revised))).over(w)
    return df.withColumn(out, ratio(rr, rl))


def with_all_periods_factor(df: DataFrame, key: str, legacy: str, revised: str, out: str = "factor") -> DataFrame:
    """Adds ``factor_all_periods`` to each row as a window over ``key``."""
    w = Window.partitionBy(key)
    rl = F.sum(F.coalesce(F.col(legacy), F.lit(0))).over(w)
    rr = F.sum(F.coalesce(F.col(revised), F.lit(0))).over(w)
    return df.withColumn(out, ratio(rr, rl))


def attach_factors(df: DataFrame, factors: DataFrame, key: str) -> DataFrame:
    """Adds each key's factor to its rows, keeping rows without one.

    No broadcast hint: the factor table has one row per entity and grows with
    the data, so adaptive execution decides from its measured size.
    """
    return df.join(factors.select(key, "factor"), key, "left")


def align_panels(left: DataFrame, right: DataFrame, keys: Sequence[str], suffix: str = "_right") -> DataFrame:
    """Lines up two panels on their natural keys (period, entity).

    Columns present on both sides keep the left name and get ``suffix`` on
    the right. Matching on keys, never on generated row ids, is what makes the
    result independent of how either side is partitioned.
    """
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    renamed = right.select(*keys, *[F.col(c).alias(c + suffix if c in clash else c) for c in right.columns if c not in keys])
    return left.join(renamed, list(keys), "inner")


def splice_measure(
    df: DataFrame,
    legacy: str,
    revised: str,
    factor: str,
    out: str,
    zero_is_missing: bool = False,
) -> DataFrame:
    """``out`` = revised where reported, else legacy times factor; drops the inputs.

    With ``zero_is_missing`` a revised value of 0 also counts as not reported.
    """
    missing = F.col(revised).isNull()
    if zero_is_missing:
        missing = missing | (F.col(revised) == 0)
    spliced = F.when(missing, F.col(legacy).cast("double") * F.col(factor)).otherwise(F.col(revised).cast("double"))
    cols = [c for c in df.columns if c not in (legacy, revised, factor)]
    return df.select(*cols, spliced.alias(out))


def truncate_measure(df: DataFrame, col: str) -> DataFrame:
    """Truncates an estimate toward zero, keeping it a double."""
    x = F.col(col).cast("double")
    return df.withColumn(col, F.signum(x) * F.floor(F.abs(x)))
