"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes, at different places. All documents of a block
are merged at once: one vector holds each document's place in its first and in its
second token sequence. A step links the tokens at these places and moves on behind
whichever ends first; finished documents leave the vector.

How many documents link a pair of ids is known only after all are aligned. A
block therefore lists its distinct pairs once, its documents refer to that list,
and the counts come back to the list, not to every link.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from panelspark.llm.text import staged, table
from panelspark.llm.tokens import Encoder, vocabulary

_CHUNK = 2 << 20  # characters of text aligned together
_COLUMNS = {
    "block": "long", "id": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long",
    "groups": "string", "links": "binary", "pairs": "array<long>", "holders": "array<long>",
}
_ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
_tokenizers: dict = {}


def piece_model(path: str | None = None) -> bytes:
    """The sentencepiece model file ``path``, or ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray):
    """Overlapping tokens of two sequences, for many documents side by side.

    ``ends_*`` has the byte position after each token of all documents in a row,
    ``first_*`` the number of each document's first token, then the total.
    Returns the token numbers of every link, in order, and whether a cut follows:
    a position where both tokens end.
    """
    size = len(ends_a) + len(ends_b)
    link_a, link_b = np.full(size, -1), np.empty(size, dtype=np.int64)
    cut = np.zeros(size, dtype=bool)
    a, b, stop = first_a[:-1], first_b[:-1], first_a[1:]
    a, b, stop = a[a < stop], b[a < stop], stop[a < stop]
    while len(a):
        place = a + b  # each step has a place of its own, in the order of the text
        link_a[place], link_b[place] = a, b
        end_a, end_b = ends_a[a], ends_b[b]
        cut[place] = end_a == end_b
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    linked = link_a >= 0
    return link_a[linked], link_b[linked], cut[linked]


def _stretches(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray, length: int = 512):
    """``first_*`` with further starts inside long documents, behind tokens of both
    that end together. A document of a million tokens then takes as few steps as a short one."""
    a = np.arange(length - 1, len(ends_a), length)
    b = np.searchsorted(ends_b, ends_a[a])
    together = ends_b[b] == ends_a[a]
    return np.union1d(first_a, a[together] + 1), np.union1d(first_b, b[together] + 1)


class _Aligner:
    """Aligns blocks of texts under two vocabularies."""

    def __init__(self, vocab: dict, model: bytes):
        self.first, self.second = Encoder(vocab), SentencePieceProcessor(model_proto=model)
        encoding, pieces = self.first.encoding, self.second
        known = encoding._mergeable_ranks | {k.encode(): v for k, v in encoding._special_tokens.items()}
        self.bytes_a = [b""] * (max(known.values()) + 1)
        for data, i in known.items():
            self.bytes_a[i] = data
        self.bytes_b = [
            bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(len(pieces))
        ]
        self.sizes_a, self.sizes_b = (np.array([*map(len, x)]) for x in (self.bytes_a, self.bytes_b))
        # A group reads "1,2|3;": first ids, second ids, and the next group follows.
        ids_a, ids_b = range(len(self.bytes_a)), range(len(self.bytes_b))
        self.written = [f"{i}{x}" for x, ids in ((",", ids_a), ("|", ids_a), (",", ids_b), (";", ids_b)) for i in ids]

    def _encoded(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text under both; none where the tokens don't spell the text."""
        none = np.empty(0, dtype=np.int64)
        out_a, out_b = [], []
        both = zip(texts, self.first.encode(texts, spaced=True), self.second.encode(texts, num_threads=1))
        for text, a, b in both:
            a, want = np.frombuffer(a, "<u2"), f" {text}".encode()
            spelled = text and b"".join(map(self.bytes_b.__getitem__, b)) == want
            spelled = spelled and b"".join(map(self.bytes_a.__getitem__, a.tolist())) == want
            out_a.append(a if spelled else none)
            out_b.append(np.array(b, dtype=np.int64) if spelled else none)
        return out_a, out_b

    def block(self, texts: list[str]) -> tuple[dict, np.ndarray, np.ndarray]:
        """Columns with a value for each text; the block's pairs and how many texts link each."""
        each_a, each_b = self._encoded(texts)
        first_a, first_b = (np.cumsum([0, *map(len, x)]) for x in (each_a, each_b))
        a, b = np.concatenate(each_a).astype(np.int64), np.concatenate(each_b).astype(np.int64)
        ends = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        link_a, link_b, cut = lockstep(*ends, *_stretches(*ends, first_a, first_b))

        last_a, last_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        last_a[link_a[cut]] = last_b[link_b[cut]] = 1
        groups = np.concatenate([[0], np.cumsum(last_a)])[first_a]
        # In writing, a group's first ids stand before its second ones.
        ends_a = np.flatnonzero(last_a) + 1
        starts_b = np.concatenate([[0], np.flatnonzero(last_b) + 1])
        order = np.empty(len(a) + len(b), dtype=np.int64)
        n = len(self.bytes_a)
        order[np.arange(len(a)) + starts_b[np.cumsum(last_a) - last_a]] = a + n * last_a
        order[np.arange(len(b)) + ends_a[np.cumsum(last_b) - last_b]] = 2 * n + b + len(self.bytes_b) * last_b
        at = (first_a + first_b).tolist()
        written = ["".join(map(self.written.__getitem__, order[x:y].tolist()))[:-1] for x, y in zip(at, at[1:])]

        doc = np.searchsorted(first_a, link_a, side="right") - 1
        bounds = np.searchsorted(link_a, first_a)
        keys = (a[link_a] << 32) | b[link_b]
        by_key = np.argsort(keys, kind="stable")
        keys, doc = keys[by_key], doc[by_key]
        new = np.diff(keys, prepend=-1) != 0
        number = np.cumsum(new) - 1
        holders = np.bincount(number[new | (np.diff(doc, prepend=-1) != 0)], minlength=int(new.sum()))
        links = np.empty(len(keys), dtype="<u4")
        links[by_key] = number
        columns = {
            "n_a": np.diff(first_a),
            "n_b": np.diff(first_b),
            "n_groups": np.diff(groups),
            "n_links": np.diff(bounds),
            "groups": written,
            "links": [links[x:y].tobytes() for x, y in zip(bounds.tolist(), bounds[1:].tolist())],
        }
        return columns, keys[new], holders


def aligned_tokens(docs: DataFrame, vocab: dict, model: bytes, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Aligns the tokens of each text under a byte-level BPE vocabulary (first)
    and a sentencepiece model (second).

    The second puts a blank before a text, so the first gets one too. Strings of
    special tokens are ordinary text. A text that is NULL or empty, or that a
    tokenizer changes, has no tokens. Other columns are ignored, and repeated rows
    count as often as they come.

    Returns one row per input row: the id, ``n_a`` and ``n_b`` tokens, ``n_groups``
    (stretches between common token ends), ``n_links`` (overlapping tokens), the
    ids by ``groups`` (``1,2|3;4|5,6``) and ``links``. These are 32-bit places in
    the list of pairs of its ``block``, which comes as a further row with ``pairs``
    (first id times 2^32, plus second id) and ``holders`` (texts that link each).
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocab, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.value is not _tokenizers.get("shared"):  # kept while the worker lives
            _tokenizers.update(shared=shared.value, aligner=_Aligner(*shared.value))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column("id"), batch.column("text").to_pylist()
            chunk = np.cumsum([len(x) for x in texts]) // _CHUNK
            bounds = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(texts)]
            for x, y in zip(bounds, bounds[1:]):
                columns, pairs, holders = _tokenizers["aligner"].block(texts[x:y])
                rows = {"block": [block] * (y - x), "id": ids[x:y], **columns}
                for part in (rows, {"block": [block], "pairs": [pairs], "holders": [holders]}):
                    none = [None] * len(part["block"])
                    yield pa.RecordBatch.from_pydict({f.name: part.get(f.name, none) for f in fields}, fields)
                block += 1

    fields = pa.schema([(name, _ARROW[kind]) for name, kind in _COLUMNS.items()])
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    return texts.mapInArrow(align, ", ".join(f"{name} {kind}" for name, kind in _COLUMNS.items()))


def pair_support(aligned: DataFrame) -> DataFrame:
    """How usual the links of each document are among all documents.

    Takes the rows of ``aligned_tokens``, written to files, with any columns in
    place of ``groups``. Adds ``count_sum``, the sum over a document's links of the
    number of documents that link the same two ids, and ``n_best``, how many of its
    links have the highest such number that their first id reaches.
    """
    lists = aligned.where("pairs IS NOT NULL")
    entries = lists.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "x")).select(
        "block", "place", F.col("x.pairs").alias("pair"), F.col("x.holders").alias("holders")
    )
    counts = entries.groupBy("pair").agg(F.sum("holders").alias("n"))
    by_first = W.partitionBy(F.shiftright("pair", 32))  # at most one row for each id of the second vocabulary
    counts = counts.withColumn("best", F.col("n") == F.max("n").over(by_first))
    known = entries.join(counts, "pair").select(F.col("block").alias("listed"), "place", "n", "best")
    documents = aligned.where("pairs IS NULL").drop("pairs", "holders")

    def look_up(docs: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        n, best = np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=np.int64)
        n[pairs["place"]], best[pairs["place"]] = pairs["n"], pairs["best"]
        links = [np.frombuffer(x, "<u4") for x in docs["links"]]
        return docs.drop(columns="links").assign(
            n_best=[int(best[x].sum()) for x in links], count_sum=[int(n[x].sum()) for x in links]
        )

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "links"]
    return (
        documents.groupBy("block")
        .cogroup(known.groupBy("listed"))
        .applyInPandas(look_up, ", ".join([*kept, "n_best long", "count_sum long"]))
        .drop("block")
    )


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents aligned under two vocabularies, with a digest of the groups."""
    rows = aligned_tokens(table(spark, data_dir, "documents"), vocabulary(), piece_model())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    names = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = staged(rows.select("block", "id", *names, digest, "links", "pairs", "holders"), "aligned-tokens")
    return pair_support(aligned).select(F.col("id").alias("doc_id"), *names, "n_best", "count_sum", "groups_sha256")
