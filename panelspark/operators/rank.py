"""Rankings: top k per group, full ranks, and comparisons between rankings.

Top k is a ``row_number`` window filtered at k, which Spark plans as a
``WindowGroupLimit``: each map task keeps only its k best rows per group before
the shuffle, so even a group holding a large share of all rows sends at most k
rows per task across the network.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _order(value: str, tiebreak: Sequence[str], descending: bool = True) -> list[Column]:
    v = F.col(value).desc() if descending else F.col(value).asc()
    return [v, *[F.col(t).asc() for t in tiebreak]]


def top_k(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    tiebreak: Sequence[str],
    k: int = 5,
    rank: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """The k rows with the highest ``value`` per group, numbered 1..k.

    Ties are broken by ``tiebreak`` ascending so the result is the same however
    the input is partitioned; NULL values are not ranked.
    """
    w = Window.partitionBy(*group).orderBy(*_order(value, tiebreak, descending))
    ranked = df.filter(F.col(value).isNotNull()).withColumn(rank, F.row_number().over(w))
    return ranked.filter(F.col(rank) <= k)


def blank_beaten(df: DataFrame, group: Sequence[str], values: Sequence[str], k: int = 5) -> DataFrame:
    """``df`` with NULL for most of the ``values`` that cannot be among their group's ``k`` highest.

    Meant for wide rows whose columns are ranked one by one: unpivoted, they would be
    sorted many times over just to keep a few. Each task goes through its rows once
    and blanks a value when it has seen ``k`` greater ones; ties stay. It remembers
    ``k`` numbers per group and column, so groups should be few.
    """
    group, values = list(group), list(values)

    def blank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, int] = {}
        best = np.full((len(values), 0, k), -np.inf)  # ascending
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = pa.Table.from_batches([batch.select(group)]).append_column("_row", pa.array(np.arange(batch.num_rows)))
            found = keys.group_by(group).aggregate([("_row", "list")])
            rows = found["_row_list"].combine_chunks()
            numbers = [seen.setdefault(key, len(seen)) for key in zip(*(found[g].to_pylist() for g in group))]
            of = np.empty(batch.num_rows, dtype=np.int64)
            of[rows.flatten().to_numpy()] = np.repeat(numbers, np.diff(rows.offsets.to_numpy()))
            if len(seen) > best.shape[1]:
                more = np.full((len(values), 2 * len(seen) - best.shape[1], k), -np.inf)
                best = np.concatenate([best, more], axis=1)
            for top, name in zip(best, values):
                at = batch.schema.get_field_index(name)
                v = batch.column(at).to_numpy(zero_copy_only=False)
                new = np.flatnonzero(v > top[of, 0])
                new = new[np.lexsort((-v[new], of[new]))]
                place = np.arange(len(new)) - np.searchsorted(of[new], of[new])
                new, place = new[place < k], place[place < k]
                changed, row = np.unique(of[new], return_inverse=True)
                fresh = np.full((len(changed), k), -np.inf)
                fresh[row, place] = v[new]
                top[changed] = np.sort(np.concatenate([top[changed], fresh], axis=1), axis=1)[:, k:]
                beaten = pa.array(v < top[of, 0])
                batch = batch.set_column(at, batch.schema.field(at), pc.if_else(beaten, None, batch.column(at)))
            yield batch

    return df.mapInArrow(blank, df.schema)


def full_rank(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    tiebreak: Sequence[str] = (),
    rank: str = "rank",
    method: str = "row_number",
    descending: bool = True,
) -> DataFrame:
    """Numbers every non-NULL row of each group by ``value``.

    ``row_number`` gives 1..n with ties broken by ``tiebreak``; ``rank`` gives
    equal values the same rank and skips after them (1, 1, 3).
    """
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    order = _order(value, tiebreak if method == "row_number" else (), descending)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.filter(F.col(value).isNotNull()).withColumn(rank, fn().over(w))


def compare_rankings(
    df: DataFrame,
    group: Sequence[str],
    entity: str,
    first: str,
    second: str,
    k: int = 5,
    names: tuple[str, str] = ("count_rank", "rate_rank"),
) -> DataFrame:
    """Ranks by two values side by side, for entities in either top k.

    Only the candidates (at most 2k per group, found with group-limited
    windows) are ranked: each candidate's rank by a value is one plus the
    number of rows of its group ordered before it (higher value, or equal value
    and smaller entity). The candidates are broadcast into one pass over the
    rows, so no group is ever sorted whole. A NULL value has a NULL rank.
    """
    a, b = names
    top_a = top_k(df, group, first, (entity,), k).select(*group, entity)
    top_b = top_k(df, group, second, (entity,), k).select(*group, entity)
    cands = top_a.unionByName(top_b).distinct().join(df, [*group, entity])
    cands = cands.select(*group, F.col(entity).alias("_ce"), F.col(first).alias("_c1"), F.col(second).alias("_c2"))
    rows = df.select(*group, entity, first, second)
    # At most 2k candidates per group, whatever the size of the input.
    joined = rows.join(F.broadcast(cands), list(group))

    def before(v, c):
        return (F.col(v) > F.col(c)) | ((F.col(v) == F.col(c)) & (F.col(entity) < F.col("_ce")))

    counted = joined.groupBy(*group, "_ce").agg(
        F.first("_c1").alias("_c1"),
        F.first("_c2").alias("_c2"),
        F.count_if(before(first, "_c1")).alias("_b1"),
        F.count_if(before(second, "_c2")).alias("_b2"),
    )
    return counted.select(
        *group,
        F.col("_ce").alias(entity),
        F.when(F.col("_c1").isNotNull(), F.col("_b1") + 1).alias(a),
        F.when(F.col("_c2").isNotNull(), F.col("_b2") + 1).alias(b),
    )


def turnover(top: DataFrame, group: Sequence[str], entity: str, period: str, start, end, rank: str = "rank") -> DataFrame:
    """Who stayed in, entered or left a top list between two periods.

    ``top`` holds the ranked rows of both periods; one aggregation per
    (group, entity) pivots the two ranks side by side.
    """
    both = top.filter(F.col(period).isin(start, end))
    agg = both.groupBy(*group, entity).agg(
        F.max(F.when(F.col(period) == start, F.col(rank))).alias("rank_start"),
        F.max(F.when(F.col(period) == end, F.col(rank))).alias("rank_end"),
    )
    status = (
        F.when(F.col("rank_start").isNotNull() & F.col("rank_end").isNotNull(), "stayed")
        .when(F.col("rank_end").isNotNull(), "entered")
        .otherwise("left")
    )
    return agg.withColumn("status", status)


def spread_row_number(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    out: str = "rank",
    partitions: int | None = None,
    keep_partition: bool = False,
) -> DataFrame:
    """``row_number`` within groups of any size.

    ``order`` must be a total order within a group (end it with a unique
    column). Rows are range-partitioned on (group, order), so a large group
    spreads over many partitions, and sorted within each; a row's local
    position comes from ``monotonically_increasing_id``. A small table of
    per-(partition, group) counts, at most partitions + groups rows, gives
    each partition's offset within its group and is broadcast back. The
    numbered rows are checkpointed so both uses see the same ids.
    """
    from panelspark.session import checkpoint_root

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group]
    checkpoint_root(spark)
    tagged = (
        df.repartitionByRange(n, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = tagged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group, "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    # At most partitions + groups rows, whatever the size of the input.
    numbered = tagged.join(F.broadcast(offsets), ["_pid", *group])
    numbered = numbered.withColumn(out, F.col("_mid") - F.col("_first") + F.col("_off") + 1).drop("_mid", "_first", "_off")
    return numbered if keep_partition else numbered.drop("_pid")


def _with_tie_start(df: DataFrame, group: Sequence[str], value: str, out: str) -> DataFrame:
    """Adds where a row's run of equal values begins: the number of rows of its group
    that come before in the same partition. Partitions are sorted by group and value."""
    group = list(group)

    def repeats(now: pa.Array, before: pa.Array) -> np.ndarray:
        """Which items equal the one before; NULL equals NULL and NaN equals NaN."""
        none = pc.and_(pc.is_null(now, nan_is_null=True), pc.is_null(before, nan_is_null=True))
        none = pc.and_(none, pc.equal(pc.is_null(now), pc.is_null(before)))
        return pc.or_(pc.fill_null(pc.equal(now, before), False), none).to_numpy(zero_copy_only=False)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, done, first, tie = None, 0, 0, 0
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            same = {}
            for c in (*group, value):
                now = batch.column(c)
                before = pa.concat_arrays([now[:1] if last is None else last.column(c), now[: n - 1]])
                same[c] = repeats(now, before)
            in_group = np.logical_and.reduce([np.ones(n, dtype=bool), *[same[g] for g in group]])
            row = np.arange(done, done + n)
            firsts = np.maximum.accumulate(np.where(in_group, first, row))
            ties = np.maximum.accumulate(np.where(in_group & same[value], tie, row))
            last, done, first, tie = batch.slice(n - 1), done + n, firsts[-1], ties[-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ties - firsts)], names=[*batch.schema.names, out])

    return df.mapInArrow(mark, T.StructType([*df.schema.fields, T.StructField(out, T.LongType())]))


def spread_rank(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    tiebreak: Sequence[str],
    out: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """``rank`` (ties share the lowest position, the next rank skips) within
    groups of any size. NULL values are not ranked.

    Rows are range-partitioned like those of ``spread_row_number`` and move only once.
    A value shared by much of a group lies in many partitions. A small table with a
    row per partition and group says how many rows come before, and where a value
    that continues from the partition before began; it is broadcast.
    """
    from panelspark.session import checkpoint_root

    spark = df.sparkSession
    order = _order(value, tiebreak, descending)
    keys = [F.col(g) for g in group]
    checkpoint_root(spark)
    rows = df.filter(F.col(value).isNotNull()).repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *keys, *order
    )
    rows = _with_tie_start(rows.sortWithinPartitions(*keys, order[0]), group, value, "_tie")
    rows = rows.withColumn("_pid", F.spark_partition_id()).checkpoint()
    low, high = F.min(value), F.max(value)
    parts = rows.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("_tie").alias("_last_tie"),
        (high if descending else low).alias("_first"),
        (low if descending else high).alias("_last"),
    )
    in_order = Window.partitionBy(*group).orderBy("_pid")
    before = F.coalesce(F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.withColumn("_before", before).withColumn("_continues", F.lag("_last").over(in_order) == F.col("_first"))
    began = F.min(F.col("_before") + F.col("_last_tie")).over(Window.partitionBy(*group, "_last"))
    parts = parts.withColumn("_began", began).withColumn("_began", F.lag("_began").over(in_order))
    parts = parts.select(
        F.col("_pid").alias("_part"),
        *[F.col(g).alias(f"_of_{g}") for g in group],
        "_before",
        F.when(F.col("_continues"), F.col("_began")).otherwise(F.col("_before")).alias("_start"),
    )
    same = F.col("_pid") == F.col("_part")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    # At most partitions + groups rows, whatever the size of the input.
    ranked = rows.join(F.broadcast(parts), same)
    rank = F.when(F.col("_tie") == 0, F.col("_start")).otherwise(F.col("_before") + F.col("_tie")) + 1
    return ranked.select(*df.columns, rank.alias(out))


def exact_percentiles(df: DataFrame, group: Sequence[str], value: str, qs: dict[str, float], accuracy: int = 2_000) -> DataFrame:
    """Exact percentiles per group, interpolated between neighbours, and the count ``n``.

    ``df`` is read twice and never sorted. A first pass finds two values around each
    percentile, whose ranks are off by at most n / ``accuracy``. A second one counts
    the values between these one by one and the rest in bulk, which gives their exact
    ranks. Groups of up to ``accuracy`` values are counted whole. There is one row of
    bounds per group, which is broadcast, so groups should be few.
    """
    margin = 3 / accuracy
    around = [min(max(q + d, 0.0), 1.0) for q in qs.values() for d in (-margin, margin)]
    ends = df.filter(F.col(value).isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, around, accuracy).alias("_ends")
    )
    near, passed = F.col("n") <= accuracy, [F.lit(float("-inf"))]
    for k in range(len(qs)):
        low, high = F.col("_ends")[2 * k], F.col("_ends")[2 * k + 1]
        near = near | F.col(value).between(low, high)
        passed.append(F.when(high < F.col(value), high))
    # Other values count for the nearest bound below them: no percentile lies there.
    counted = df.filter(F.col(value).isNotNull()).join(F.broadcast(ends), list(group))
    counted = counted.withColumn("_value", F.when(near, F.col(value)).otherwise(F.greatest(*passed)))
    counted = counted.groupBy(*group, "n", "_value").agg(F.count(F.lit(1)).alias("_count"))
    ranked = counted.withColumn("_last", F.sum("_count").over(Window.partitionBy(*group).orderBy("_value")))
    aggs = []
    for name, q in qs.items():
        pos = F.lit(1.0) + F.lit(q) * (F.col("n") - 1)
        low, high = (F.min(F.when(F.col("_last") >= at, F.col("_value"))) for at in (F.floor(pos), F.ceil(pos)))
        aggs.append((low + (high - low) * F.first(pos - F.floor(pos))).alias(name))
    return ranked.groupBy(*group).agg(F.first("n").alias("n"), *aggs)


def top_entities(df: DataFrame, spec, period, measure: str, k: int = 5) -> DataFrame:
    """The k entities with the highest ``measure`` in one period, totals left
    out, ties by entity. Planned as a single ordered limit (no full sort)."""
    rows = df.filter(
        (F.col(spec.period) == period)
        & (F.col(spec.entity) != spec.total_label)
        & F.col(measure).isNotNull()
    )
    return rows.orderBy(F.col(measure).desc(), F.col(spec.entity)).limit(k).select(spec.period, spec.entity, measure)


def _ranked_long(df: DataFrame, spec, periods, measures, k: int) -> DataFrame:
    from panelspark.operators.clean import entity_rows, select_periods
    from panelspark.operators.reshape import to_long

    rows = select_periods(entity_rows(df, spec), periods, spec)
    long = to_long(rows, (spec.period, spec.entity), measures, drop_nulls=True)
    return top_k(long, (spec.period, "measure"), "value", (spec.entity,), k=k)


def top_by_rate(df: DataFrame, spec, periods, measures, k: int = 5) -> DataFrame:
    """Top k entities by per-capita rate for every chosen period and measure."""
    from panelspark.operators.scale import per_capita

    return _ranked_long(per_capita(df, spec), spec, periods, measures, k)


def top_by_count(df: DataFrame, spec, periods, measures, k: int = 5) -> DataFrame:
    """Top k entities by raw value for every chosen period and measure."""
    return _ranked_long(df, spec, periods, measures, k)


def top_turnover(df: DataFrame, spec, start, end, measures, k: int = 5, by: str = "rate") -> DataFrame:
    """Who stayed in, entered or left the top k between two periods."""
    pick = top_by_rate if by == "rate" else top_by_count
    top = pick(df, spec, (start, end), measures, k)
    return turnover(top, ("measure",), spec.entity, spec.period, start, end)


def rank_by_zscore(df: DataFrame, spec, measures, periods=None) -> DataFrame:
    """Entities ranked by z-score per period and measure (ties share a rank).

    Within a period the z-score increases with the raw value, so the rank is
    taken on the value itself and ties are exact.
    """
    from panelspark.operators.clean import entity_rows, select_periods
    from panelspark.operators.reshape import to_long
    from panelspark.operators.scale import zscore

    rows = entity_rows(df, spec)
    if periods is not None:
        rows = select_periods(rows, periods, spec)
    raw = [f"_raw_{m}" for m in measures]
    rows = rows.select(spec.period, spec.entity, *measures, *[F.col(m).cast("double").alias(r) for m, r in zip(measures, raw)])
    z = zscore(rows, measures, group=(spec.period,), keep=(spec.entity, *raw))
    entries = [F.struct(F.lit(m).alias("measure"), F.col(m).alias("zscore"), F.col(r).alias("_raw")) for m, r in zip(measures, raw)]
    long = z.select(spec.period, spec.entity, F.inline(F.array(*entries)))
    return spread_rank(long.filter(F.col("zscore").isNotNull()), (spec.period, "measure"), "_raw", (spec.entity,)).drop("_raw")
