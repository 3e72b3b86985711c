"""Groups of linked documents or passages, without all pairs of a group.

Near copies come in groups of thousands. To link such a group, every member is
first compared with one other per shared key. The components that this gives
need no more pairs inside them: afterwards only members of different components
can meet. Of these pairs, each component first tries the one that looks most alike,
which joins most of what belongs together, and only what is still apart is compared
in full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.text import discard, staged


def components(links: DataFrame) -> DataFrame:
    """Components of the undirected ``links`` (a, b), of any orderable type.

    Returns ``node`` and ``component`` (its smallest node) for every node with
    a link to another. Each round hangs larger neighbours, then smaller ones,
    under the smallest node in sight; the number of rounds grows with the
    logarithm of a component's size, and no component is gathered in one place.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    before = None
    while True:
        both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = staged(large.distinct(), "components")
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        used, edges = edges, staged(small.unionByName(lowest.withColumnRenamed("low", "v")).distinct(), "components")
        discard(large)
        if before is not None:  # the first edges are the caller's
            discard(used)
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def linked_groups(
    entries: DataFrame,
    near: Callable[[str, str], Column],
    far: Callable[[str, str], Column],
    gap: Callable[[str, str], Column],
    verify: Callable[[DataFrame], DataFrame],
    tries: int = 2,
) -> DataFrame:
    """Components of the nodes that share a ``token`` and pass ``verify``.

    ``entries`` has one row per (``token``, ``node``) and any columns the tests
    need. ``near`` and ``far`` take two aliases and say whether a pair is worth
    verifying, in the first pass (each token's smallest entry with the others)
    and between components; ``gap`` says how different the two look. Each component
    tries its best pair ``tries`` times before all others follow. ``verify`` keeps
    the linked ones among distinct pairs (a, b). No link between two components is
    lost: a pair of them has a member outside its token's largest component, and
    all such members meet all others.

    Returns ``node`` and ``component`` for every node with a link.
    """
    others = [c for c in entries.columns if c != "token"]
    dealt = entries.repartition("token")  # moved once, for the smallest entries and for the others
    pair = [F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")]
    pivots = dealt.groupBy("token").agg(F.min(F.struct(*others)).alias("p")).select("token", "p.*")
    star = (
        dealt.alias("x")
        .join(pivots.alias("y"), "token")
        .where((F.col("x.node") != F.col("y.node")) & near("x", "y"))
        .select(*pair)
        .distinct()
    )
    links = verify(star)
    groups = components(links)

    placed = _in_different_groups(entries, groups)
    met = (
        (F.col("x.token") == F.col("y.token"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.largest")) | (F.col("x.node") < F.col("y.node")))
        & far("x", "y")
    )
    across = placed.where("component != largest").alias("x").join(placed.alias("y"), met).select(*pair, gap("x", "y").alias("gap"))
    left = staged(across.groupBy("a", "b").agg(F.min("gap").alias("gap")), "component-pairs")
    discard(placed)
    for turn in range(tries + 1):
        left = _between_groups(left, groups)
        if turn < tries:
            best = F.min(F.struct("gap", "a", "b")).alias("best")
            sides = left.select("*", F.explode(F.array("of_a", "of_b")).alias("of"))
            tried = staged(sides.groupBy("of").agg(best).select("best.a", "best.b").distinct(), "component-pairs")
            left = left.join(tried, ["a", "b"], "left_anti")
        else:
            tried = left.select("a", "b")
        more = verify(tried)
        if not more.isEmpty():
            links = links.unionByName(more)
            groups = components(links)
    return groups


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``pairs`` whose nodes lie in different groups, ``of_a`` and ``of_b``."""
    for side in ("a", "b"):
        place = groups.select(F.col("node").alias(side), F.col("component").alias("_of"))
        pairs = pairs.join(place, side, "left").withColumn(f"of_{side}", F.coalesce("_of", side)).drop("_of")
    return staged(pairs.where("of_a != of_b"), "component-pairs")


def _in_different_groups(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of tokens that several groups hold, with their ``component`` and
    the ``largest`` one of the token."""
    placed = entries.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = (
        placed.groupBy("token", "component")
        .agg(F.count("*").alias("size"))
        .groupBy("token")
        .agg(F.max(F.struct("size", "component")).alias("top"), F.count("*").alias("parts"))
        .where("parts > 1")
        .select("token", F.col("top.component").alias("largest"))
    )
    return staged(placed.join(largest, "token"), "components")
