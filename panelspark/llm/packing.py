"""Packing documents into fixed-length sequences along a space-filling curve.

Each document's hashed token vector is projected to a few dimensions and placed
on a Hilbert curve. Range-sorting by the place puts like documents side by
side, and neighbours are packed into the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.hashing import mix
from panelspark.llm.text import staged, table
from panelspark.llm.tokens import Encoder, vocabulary

_DIMS, _BITS = 4, 12
_encoders: dict = {}


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid coordinates below 2^bits."""
    x = cells.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for b in range(bits - 1, 0, -1):  # undo the rotations of each coarser cell
        low = np.uint64((1 << b) - 1)
        for i in range(len(x)):
            turned = (x[i] >> np.uint64(b)) & one == one
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(turned, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> np.uint64(b)) & one == one, np.uint64((1 << b) - 1), np.uint64(0))
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = (key << one) | ((row >> np.uint64(b)) & one)
    return key.view(np.int64)


def _places(ids: list[np.ndarray]) -> np.ndarray:
    """Curve places of documents, from the mean of their tokens' random directions."""
    features = np.random.Generator(np.random.PCG64(11)).standard_normal((1024, _DIMS)).astype(np.float32)
    joined = np.concatenate(ids)
    starts = np.cumsum([0, *map(len, ids)])[:-1]
    bucket = (mix(np.arange(1 << 16, dtype=np.uint64)) & np.uint64(1023)).astype(np.int64)[joined]
    sums = np.stack([np.add.reduceat(features[:, d][bucket], starts) for d in range(_DIMS)], axis=1)
    unit = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return hilbert_key(np.clip((unit + 1) / 2 * (1 << _BITS), 0, (1 << _BITS) - 1), _BITS)


def _tokenized(docs: DataFrame, vocab: dict, end_id: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(vocab)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if shared.value is not _encoders.get("vocab"):  # kept while the worker lives
            _encoders.update(vocab=shared.value, encoder=Encoder(shared.value))
        end = np.array([end_id], dtype="<u2").tobytes()
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.iloc[k : k + 500]
                data = [x + end for x in _encoders["encoder"].encode(part["text"].tolist())]
                ids = [np.frombuffer(x, "<u2") for x in data]
                yield pd.DataFrame({"doc_id": part["doc_id"], "place": _places(ids), "ids": data})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return staged(texts.mapInPandas(encode, "doc_id long, place long, ids binary"), "token-ids")


def pack(docs: DataFrame, vocab: dict, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Packs the token ids of all documents into sequences of ``length`` ids.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Each
    document's ids are followed by ``end_id``; a NULL or empty text is that id
    alone. Documents are cut where a sequence is full. What is left at the end
    of a range is split into sequences whose lengths are powers of two, so no
    sequence needs padding.

    Returns one row per piece: ``doc_id``, ``start`` (its document's ids before
    it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Repeated rows are packed as
    often as they come.
    """

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 40
        room, held = length, []  # held: pieces of the sequence being filled

        def table_of(pieces):
            columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pd.DataFrame(pieces, columns=columns).astype({"doc_id": "Int64"})

        def cut(doc, start, ids, total):
            nonlocal room, held, sequence
            while len(ids):
                part, ids = ids[:room], ids[room:]
                held.append((doc, start, len(part), part, total, sequence, size - room))
                start, room = start + len(part), room - len(part)
                if not room:
                    done.extend((*p[:3], p[3].astype("<u4").tobytes(), *p[4:]) for p in held)
                    room, held, sequence = size, [], sequence + 1

        size = length
        for batch in batches:
            done: list = []
            for doc, data in zip(batch["doc_id"], batch["ids"]):
                ids = np.frombuffer(data, "<u2")
                cut(None if pd.isna(doc) else int(doc), 0, ids, len(ids))
            yield table_of(done)
        rest, done = held, []
        left = sum(p[2] for p in rest)
        held = []
        while left:
            size = room = 1 << (left.bit_length() - 1)
            left -= size
            now, need = [], size
            while need:
                doc, start, n, ids, total, *_ = rest.pop(0)
                now.append((doc, start, ids[:need], total))
                if n > need:
                    rest.insert(0, (doc, start + need, n - need, ids[need:], total))
                need -= min(n, need)
            for piece in now:
                cut(*piece)
        yield table_of(done)

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    ordered = _tokenized(docs, vocab, end_id).repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    return ordered.select("doc_id", "ids").mapInPandas(fill, schema)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum per piece."""
    pieces = pack(table(spark, data_dir, "documents"), vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
