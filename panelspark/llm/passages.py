"""Repeated passages, found by MinHash banding of paragraphs.

Each line of a text is a paragraph and is compared whole. Copied passages can
also start and end inside a line, so a text is cut a second time where its own
words say so: after each word whose hash is the smallest around. The same
passage then falls into the same pieces wherever it stands. Lines, and pieces,
that agree in a band of their MinHash signature are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelspark.llm.components import linked_groups
from panelspark.llm.hashing import chunks, mix, shingle_hashes, similar_enough, word_hashes
from panelspark.llm.text import discard, staged, table


def tuned_bands(similarity: float, recall: float, rows: int = 2) -> int:
    """Fewest bands of ``rows`` hashes that find a pair of this similarity with this chance."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def _cuts(words: np.ndarray, doc: np.ndarray, reach: int) -> np.ndarray:
    """Index of each piece's first word: documents' starts, and the words
    after a hash that is smaller than those of its ``reach`` neighbours."""
    low = np.ones(len(words), dtype=bool)
    for k in range(1, reach + 1):
        low[k:] &= words[k:] < words[:-k]
        low[:-k] &= words[:-k] <= words[k:]
    first = np.concatenate([[True], low[:-1]])
    first[1:] |= doc[1:] != doc[:-1]
    return np.flatnonzero(first)


def paragraphs(docs: DataFrame, reach: int, min_words: int, width: int, bands: int, rows: int) -> DataFrame:
    """All lines with a word, and pieces of at least ``min_words`` words:
    ``doc_id``, byte span ``start`` and ``end`` in the text, a hash ``node`` of
    the words (odd for pieces, even for lines), ``bands``."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, run in chunks(batch["text"], lower=True, most=2 << 20):
                data = b"\n".join(run)
                words, at = word_hashes(data)
                if not len(words):
                    continue
                edges = np.cumsum([0, *[len(x) + 1 for x in run]])
                doc = np.searchsorted(edges, at, side="right") - 1
                breaks = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), len(data))
                line = np.searchsorted(breaks, at)
                lines = np.flatnonzero(np.diff(line, prepend=-1))
                pieces = _cuts(words, doc, reach)
                begin = np.concatenate([lines, pieces])
                end = np.concatenate([lines[1:], [len(words)], pieces[1:], [len(words)]])
                piece = np.arange(len(begin)) >= len(lines)
                kept = ~piece | (end - begin >= max(min_words, width))
                begin, end, piece = begin[kept], end[kept], piece[kept].astype(np.uint64)
                grams = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
                for k in range(width):
                    grams = mix(grams * np.uint64(3) + words[k : k + len(grams)])
                # reduceat takes [begin, last gram of the paragraph) and, in between, what is skipped.
                wide = end - begin >= width
                spans = np.stack([begin[wide], end[wide] - width + 1], axis=1).ravel()
                grams = np.append(grams, np.uint64(2**64 - 1))
                lowest = np.stack([np.minimum.reduceat(mix(grams ^ s), spans)[::2] for s in seeds])
                total = np.zeros(len(words) + 1, dtype=np.uint64)
                place = np.arange(len(words), dtype=np.uint64)
                weights = np.full(len(words), 0x9E3779B97F4A7C15, dtype=np.uint64).cumprod(dtype=np.uint64)
                inverse = np.full(len(words), pow(0x9E3779B97F4A7C15, -1, 1 << 64), dtype=np.uint64).cumprod(dtype=np.uint64)
                np.cumsum(words * weights, out=total[1:])
                node = mix((total[end] - total[begin]) * inverse[place[begin].astype(np.int64)])
                node = (node & ~np.uint64(1)) | piece
                # A line without a full shingle is like its equals only.
                keys = np.stack([mix(node + np.uint64(b)) for b in range(bands)])
                for b in range(bands):
                    key = piece[wide]
                    for r in range(rows):
                        key = mix(key * np.uint64(3) + lowest[b * rows + r] + np.uint64(b))
                    keys[b, wide] = key
                stop = np.minimum(np.append(at, len(data) + 1)[end] - 1, breaks[line[end - 1]])
                yield pd.DataFrame(
                    {
                        "doc_id": ids[first + doc[begin]],
                        "start": at[begin] - edges[doc[begin]],
                        "end": stop - edges[doc[begin]],
                        "node": node.view(np.int64),
                        "bands": list(keys.T.copy().view(np.int64)),
                    }
                )

    schema = "doc_id long, start long, end long, node long, bands array<long>"
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def _with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """``texts`` with the distinct hashes of each passage's shingles."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = []
            for _, hashes, counts in shingle_hashes([x.decode("utf-8", "replace") for x in batch["passage"]], width):
                sets += [np.unique(h).view(np.int64) for h in np.split(hashes, np.cumsum(counts)[:-1])]
            yield batch.assign(shingles=sets)

    return texts.mapInPandas(hashed, "node long, passage binary, shingles array<long>")


def _comparable(entries: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``entries`` dealt out once more by the node's rarest common shingles, those that
    another node has too; with ``size`` (shingles of the node) and ``rest`` (its common
    shingles from this one on, the rarest first).

    Where a copied passage begins or ends, a piece mixes it with the text
    around. Such pieces meet by the thousand without being alike. Two nodes that are
    alike share at least ``percent`` percent of the shingles of each, so they also
    share one of the few rarest that remain when one less than that is left out; only
    nodes that share a band and such a shingle meet. Lines count for lines and pieces
    for pieces, as a piece shares all it has with its line.
    """
    kind = F.col("node").bitwiseAND(1).alias("kind")
    shingles = texts.select("node", kind, F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle", "kind").agg(F.count("*").alias("holders")).where("holders > 1")
    common = shingles.join(shared, ["shingle", "kind"]).groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("rarest")
    )
    sizes = texts.select("node", F.size("shingles").alias("size")).join(common, "node")
    sizes = sizes.select("node", "size", F.size("rarest").alias("common"), "rarest")
    # None are left of a node that has too few common shingles.
    left = f"greatest(0, int(common - ({percent} * size + 99) div 100 + 1))"
    sizes = sizes.withColumn("rarest", F.expr(f"slice(rarest.shingle, 1, {left})"))
    met = entries.join(sizes, "node").select("token", "node", "size", "common", F.posexplode("rarest").alias("place", "shingle"))
    met = met.select(F.xxhash64("token", "shingle").alias("token"), "node", "size", (F.col("common") - F.col("place")).alias("rest"))
    return staged(met, "passage-comparable")


def _likely(x: str, y: str, percent: int) -> Column:
    """Whether two entries of ``_comparable`` that share a token can be alike.

    All nodes order their shingles in the same way. So where two meet by the first
    shingle that they share, they share no more than what either has from there on.
    Alike nodes pass there, and edited copies of one text mostly pass nowhere.
    """
    most = F.least(f"{x}.rest", f"{y}.rest")
    return 100 * most >= percent * (F.col(f"{x}.size") + F.col(f"{y}.size") - most)


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = ([x.decode("utf-8", "replace") for x in batch[c]] for c in ("text_a", "text_b"))
            yield batch.loc[similar_enough(a, b, width, percent), ["a", "b"]]

    a = texts.select(F.col("node").alias("a"), F.col("passage").alias("text_a"))
    b = texts.select(F.col("node").alias("b"), F.col("passage").alias("text_b"))
    return staged(pairs.join(a, "a").join(b, "b").mapInPandas(compare, "a long, b long"), "passage-links")


def repeated_passages(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    recall: float = 0.98,
    reach: int = 6,
    min_words: int = 8,
) -> DataFrame:
    """Paragraphs that several documents share, exactly or nearly.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Paragraphs are the lines of a text, however short, and pieces of about
    ``2 * reach`` words, at least ``min_words``, for passages that start inside
    a line. Two lines, or two pieces, are alike when their sets of
    ``width``-word shingles overlap by ``percent`` percent. Pairs just that
    similar are found with the chance ``recall``, equal ones always. Of a short
    passage inside different lines, a part or all can go unnoticed.

    Returns one row per paragraph whose group spans two documents or more:
    ``doc_id``, its span ``start`` to ``end`` in bytes of the UTF-8 text,
    ``component_id`` (the smallest doc_id of the group), ``group_id`` and
    ``removed`` (false in that first document). A line and its pieces are rows of
    their own, so spans overlap. NULL and blank texts have no paragraphs; rows
    without an id are left out, and rows that repeat an id count as one document.
    """
    bands = tuned_bands(percent / 100, recall)
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    cut = staged(paragraphs(docs, reach, min_words, width, bands, 2), "passages")
    # Equal paragraphs are one node, and a node's bands are compared once however
    # often it occurs. From here on only nodes count that several documents hold
    # or that meet others in a band.
    keys = [F.first(F.get("bands", F.lit(k))).alias(f"b{k}") for k in range(bands)]
    nodes = staged(
        cut.groupBy("node").agg((F.min("doc_id") < F.max("doc_id")).alias("repeated"), *keys), "passage-nodes"
    )
    # Few nodes meet others, but all are shuffled to find out: one band at a time, to save disk.
    by_token = W.partitionBy("token").orderBy("node")
    neighbour = F.coalesce(F.lag("node").over(by_token), F.lead("node").over(by_token))
    met = [
        staged(
            nodes.select(F.col(f"b{k}").alias("token"), "node")
            .withColumn("neighbour", neighbour)
            .where("neighbour IS NOT NULL")
            .drop("neighbour"),
            "passage-bands",
        )
        for k in range(bands)
    ]
    entries = reduce(DataFrame.unionByName, met)
    counted = entries.select("node").unionByName(nodes.where("repeated").select("node")).distinct()
    found = staged(
        cut.select("doc_id", "start", "end", "node").join(counted, "node", "left_semi"), "passage-places"
    )
    discard(cut)
    discard(nodes)
    spots = found.join(entries.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.min(F.struct("doc_id", "start", "end")).alias("at")
    )
    texts = staged(
        spots.select("node", "at.*")
        .join(docs.dropDuplicates(["doc_id"]), "doc_id")
        .select("node", F.expr("substring(encode(text, 'UTF-8'), int(start + 1), int(end - start))").alias("passage"))
        .transform(_with_shingles, width),
        "passage-texts",
    )
    entries = _comparable(entries, texts, percent)
    for band in met:
        discard(band)

    likely = lambda x, y: _likely(x, y, percent)
    gap = lambda x, y: F.abs(F.col(f"{x}.size") - F.col(f"{y}.size"))
    groups = linked_groups(entries, likely, likely, gap, lambda pairs: _verified(pairs, texts, width, percent))
    discard(entries)
    discard(texts)
    member = found.join(groups, "node", "left").select(
        "doc_id", "start", "end", F.coalesce("component", "node").alias("group_id")
    )
    shared = (
        member.groupBy("group_id")
        .agg(F.min("doc_id").alias("component_id"), F.max("doc_id").alias("last"))
        .where("component_id < last")
        .drop("last")
    )
    return member.join(shared, "group_id").select(
        "doc_id", "start", "end", "component_id", "group_id", (F.col("doc_id") != F.col("component_id")).alias("removed")
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of the documents that another document repeats."""
    return repeated_passages(table(spark, data_dir, "documents"))
