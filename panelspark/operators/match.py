"""Matching records that share no key: equal names, nearest figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def folded_name(name: str | Column) -> Column:
    """A name without white space around it, in lower case; accents stay."""
    return F.lower(F.regexp_replace(name, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))


def nearest_candidate(rows: DataFrame, candidates: DataFrame, keys: Sequence[str], value: str, label: str) -> DataFrame:
    """For each row, the candidate with equal ``keys`` and the nearest ``value``.

    ``candidates`` has ``keys``, ``value`` and ``label``, each label once per key
    without NULLs. Equally near ones are decided by the smaller label. Rows and
    candidates are sorted together and each row looks at its neighbour on either
    side, so a name that very many share costs a sort, not all pairs.

    Returns ``rows`` with ``n_candidates``, ``label`` and ``nearest_<value>``. A row
    with a NULL among its keys or as its value has no candidates.
    """
    complete = F.lit(True)
    for c in (*keys, value):
        complete = complete & F.col(c).isNotNull()
    offer = candidates.select(*keys, value, F.struct(value, label).alias("_offer"))
    both = rows.where(complete).unionByName(offer, allowMissingColumns=True)
    group = Window.partitionBy(*keys)
    # Among equal values, candidates come before rows and the smallest label last.
    ties = (F.col("_offer").isNull(), F.col(f"_offer.{label}").desc())
    last = lambda order: F.last("_offer", ignorenulls=True).over(
        group.orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    looked = both.select(
        "*", last(F.col(value).asc()).alias("_below"), last(F.col(value).desc()).alias("_above"), F.count("_offer").over(group).alias("n_candidates")
    ).where("_offer IS NULL")
    near = lambda side: F.when(
        F.col(side).isNotNull(), F.struct(F.abs(F.col(f"{side}.{value}") - F.col(value)).alias("gap"), F.col(f"{side}.{label}").alias("label"), F.col(f"{side}.{value}").alias("value"))
    )
    matched = looked.withColumn("_best", F.least(near("_below"), near("_above"))).select(
        *rows.columns, "n_candidates", F.col("_best.label").alias(label), F.col("_best.value").alias(f"nearest_{value}")
    )
    return matched.unionByName(rows.where(~complete).withColumn("n_candidates", F.lit(0).cast("bigint")), allowMissingColumns=True)
