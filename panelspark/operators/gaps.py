"""Completing series: rows for the periods an entity did not report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interpolate_gaps(wide: DataFrame, entity: str, columns: Sequence[str], period: str = "year", carry: Sequence[str] = ()) -> DataFrame:
    """One row for every period from an entity's first to its last.

    ``wide`` has one row per ``entity`` and ``period``. A missing period lies on
    the straight line between the rows before and after it, and is NULL where one
    of them is; ``carry`` columns are copied from the row before. Each row fills
    the gap that follows it, so this takes one window over the entity and no join.

    Returns ``period``, ``entity``, ``carry``, ``imputed`` and ``columns`` as double.
    """
    values = [F.col(c).cast("double").alias(c) for c in columns]
    rows = wide.select(entity, *carry, F.struct(F.col(period), *values).alias("here")).select(
        "*", F.lead("here").over(Window.partitionBy(entity).orderBy(f"here.{period}")).alias("next")
    )
    here, later = F.col(f"here.{period}"), F.col(f"next.{period}")
    filled = rows.select("*", F.explode(F.sequence(here, F.coalesce(later - 1, here))).alias("at"))
    imputed = F.col("at") > here
    line = lambda c: F.col(f"here.{c}") + (F.col(f"next.{c}") - F.col(f"here.{c}")) * (F.col("at") - here) / (later - here)
    return filled.select(
        F.col("at").alias(period),
        entity,
        *carry,
        imputed.alias("imputed"),
        *[F.when(imputed, line(c)).otherwise(F.col(f"here.{c}")).alias(c) for c in columns],
    )
