"""Exact set-similarity join of documents on word n-grams.

Two sets that overlap enough share one of their rarest n-grams, so only those
(each document's prefix) are joined. Lengths, positions in the prefix and a
parity sketch of the whole set rule out most pairs before any text is fetched,
and each remaining pair is verified once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.components import linked_groups
from panelspark.llm.hashing import mix, shingle_hashes, similar_enough
from panelspark.llm.text import discard, staged, table

_BUCKETS = 18  # bits; the table of n-gram counts has a fixed size of 2^18
_SKETCH = 8  # longs of 64 parity bits


def _rarity(texts: DataFrame, width: int) -> np.ndarray:
    """Rank by frequency, over all texts, of each bucket of n-gram hashes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << _BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, hashes, _ in shingle_hashes(batch["text"], width):
                total += np.bincount((hashes >> np.uint64(64 - _BUCKETS)).astype(np.int64), minlength=len(total))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    rows = texts.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = rows.toArrow()
    counts = np.zeros(1 << _BUCKETS, dtype=np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    ranks = np.empty(len(counts), dtype=np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return ranks


def _profiles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, prefix and sketch."""
    ranks = texts.sparkSession.sparkContext.broadcast(_rarity(texts, width))
    low = np.uint64((1 << (64 - _BUCKETS)) - 1)

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, hashes, counts in shingle_hashes(batch["text"], width):
                shift = np.uint64(64 - _BUCKETS)
                ordered = (ranks.value[(hashes >> shift).astype(np.int64)] << shift) | (hashes & low)
                ends = np.cumsum(counts)
                rows = []
                for start, end in zip(ends - counts, ends):
                    s = np.unique(ordered[start:end])
                    n = len(s)
                    prefix = s[: n - (percent * n + 99) // 100 + 1]
                    bits = np.bincount((s & np.uint64(64 * _SKETCH - 1)).astype(np.int64), minlength=64 * _SKETCH) & 1
                    rows.append(
                        (
                            n,
                            int(mix(s).sum(dtype=np.uint64).view(np.int64)),
                            int(mix(s ^ np.uint64(0x5555)).sum(dtype=np.uint64).view(np.int64)),
                            prefix.view(np.int64),
                            np.packbits(bits.astype(np.uint8)).view(np.int64),
                        )
                    )
                out = pd.DataFrame(rows, columns=["n", "d1", "d2", "prefix", "sketch"])
                out.insert(0, "doc_id", ids[first : first + len(counts)])
                yield out

    schema = "doc_id long, n long, d1 long, d2 long, prefix array<long>, sketch array<long>"
    return staged(texts.mapInPandas(profile, schema), "ngram-profiles")


def _apart(a: str, b: str) -> Column:
    """Parity bits that differ; two sets differ in at least as many n-grams."""
    return sum((F.bit_count(F.col(f"{a}.s{k}").bitwiseXOR(F.col(f"{b}.s{k}"))) for k in range(_SKETCH)), F.lit(0))


def _may_match(a: str, b: str, percent: int, positions: bool = True) -> Column:
    """Length, positional and suffix filter on two sides of a prefix join."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    need = F.expr(f"({percent} * ({a}.n + {b}.n) + {99 + percent}) div {100 + percent}")
    test = (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (_apart(a, b) <= n + m - 2 * need)
    if positions:
        test = test & (F.least(n - F.col(f"{a}.pos"), m - F.col(f"{b}.pos")) >= need)
    return test


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose n-gram sets are similar enough, by full comparison."""
    pairs = staged(pairs, "ngram-pairs")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = similar_enough(batch["text_a"].tolist(), batch["text_b"].tolist(), width, percent)
            yield batch.loc[keep, ["a", "b"]]

    # The texts move once; after that only those that some pair needs.
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = staged(texts.join(needed, "doc_id", "left_semi"), "ngram-texts")
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    links = staged(pairs.join(first, "a").join(second, "b").mapInPandas(compare, "a long, b long"), "ngram-links")
    discard(pairs)
    discard(texts)
    return links


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents that are linked, directly or through others.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. A
    text's set holds its distinct runs of ``width`` words (A-Z lower-cased), or
    its whole sequence if it has fewer; two documents link when their
    intersection is at least ``percent`` percent of their union.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links, itself included. A
    text without words (or NULL) has an empty set and links with nothing. Rows
    without an id have no component and link nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = _profiles(texts, width, percent)
    # Equal sets are one node, named after its smallest document.
    digest = ["n", "d1", "d2"]
    classes = profiles.where("n > 0").groupBy(*digest).agg(F.min("doc_id").alias("node"))
    heads = profiles.join(classes, (profiles.doc_id == classes.node) & (profiles.d1 == classes.d1), "left_semi")
    heads = staged(heads.select("doc_id", "n", "prefix", "sketch"), "ngram-heads")
    sketch = [F.get("sketch", F.lit(k)).alias(f"s{k}") for k in range(_SKETCH)]
    # Moved once, to find the n-grams that several documents hold and to pick their entries.
    prefixes = heads.select("doc_id", "n", F.posexplode("prefix").alias("pos", "token")).repartition("token")
    entry = F.struct("doc_id", "n", "pos")
    repeated = prefixes.groupBy("token").agg(F.min(entry).alias("first"), F.max(entry).alias("last"))
    repeated = repeated.where("first != last").select("token")
    met = staged(prefixes.join(repeated, "token"), "ngram-entries")
    shared = staged(
        met.join(heads.select("doc_id", *sketch), "doc_id")
        .select("token", "n", F.col("doc_id").alias("node"), "pos", *[f"s{k}" for k in range(_SKETCH)]),
        "ngram-prefixes",
    )
    discard(met)
    discard(heads)

    groups = linked_groups(
        shared,
        near=lambda x, y: _may_match(x, y, percent, positions=False),
        far=lambda x, y: _may_match(x, y, percent),
        gap=lambda x, y: _apart(x, y) / (F.col(f"{x}.n") + F.col(f"{y}.n")),
        verify=lambda pairs: _verified(pairs, texts, width, percent),
    )
    labelled = classes.join(groups, "node", "left").select(
        *[F.col(c).alias(f"_{c}") for c in digest], F.coalesce("component", "node").alias("component")
    )
    same = [F.col(c) == F.col(f"_{c}") for c in digest]
    return profiles.join(labelled, same, "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def ngram_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by 90% overlap of their three-word n-grams."""
    return similar_groups(table(spark, data_dir, "documents"), width=3, percent=90)
