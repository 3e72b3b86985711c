"""Token ids in binary files, with constant-time access by document key.

A store is a folder of three kinds of files:

* ``ids-*``: nothing but little-endian token ids, document after document in
  ascending order of their keys. Two bytes an id, as the vocabulary allows.
* ``keys-*``: the index, split by a hash of the key. A minimal perfect hash
  function gives each key its own slot, which holds the key's fingerprint and
  where its ids lie. The fingerprint is a one-to-one scramble of the 64-bit key,
  so a key that the store doesn't have is never taken for another.
* ``store.json``: the list of these files.

Tasks write the files themselves. A repeated task writes a new file, and only
files of finished tasks are listed, so lost executors do no harm.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.hashing import mix
from panelspark.llm.text import staged, table
from panelspark.llm.tokens import Encoder, vocabulary
from panelspark.session import fresh_run_dir

_WIDTH = 2  # bytes an id
_SLOT = np.dtype([("print", "<u8"), ("file", "<u4"), ("n", "<u8"), ("offset", "<u8")])
_AHEAD = 1 << 20  # bytes read at once, so that neighbours come together
_LEVEL = 0x9E3779B97F4A7C15
_encoders: dict = {}


class PerfectHash:
    """Numbers n distinct 64-bit keys from 0 to n - 1 in about four bits a key.

    Every key draws a place among twice as many as there are keys. A place that
    only one key drew is that key's; the others draw again at the next level. A
    key's number is the count of taken places before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.sizes = [len(x) * 64 for x in levels]
        self.first = np.cumsum([0, *map(len, levels)])
        self.bits = np.concatenate([*levels, np.zeros(1, "<u8")])
        self.total = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)

    @staticmethod
    def _draw(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * _LEVEL % (1 << 64))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            place = cls._draw(keys, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[place]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; some number or -1 for a key that wasn't there."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            place = self._draw(keys[left], level, size)
            word = self.first[level] + (place >> 6)
            upto = self.bits[word] << (np.uint64(63) - (place & 63).astype(np.uint64))
            found = upto >> np.uint64(63) == 1
            later = np.bitwise_count(self.bits[word]).astype(np.int64) - np.bitwise_count(upto)
            out[left[found]] = (self.total[word] - later - 1)[found]
            left = left[~found]
        return out


class KeyIndex:
    """One index file: the perfect hash of its keys and a slot for each."""

    def __init__(self, hashed: PerfectHash, slots: np.ndarray):
        self.hashed, self.slots = hashed, slots

    @classmethod
    def of(cls, keys: np.ndarray, file: np.ndarray, offset: np.ndarray, n: np.ndarray) -> KeyIndex:
        prints = mix(keys.astype(np.int64).view(np.uint64))
        hashed = PerfectHash.of(prints)
        slots = np.zeros(len(keys), dtype=_SLOT)
        at = hashed.numbers(prints)
        slots["print"][at], slots["file"][at], slots["offset"][at], slots["n"][at] = prints, file, offset, n
        return cls(hashed, slots)

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.hashed.sizes), *self.hashed.sizes], dtype="<u8")
        return sizes.tobytes() + self.hashed.bits[:-1].tobytes() + self.slots.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> KeyIndex:
        count = int(np.frombuffer(data, "<u8", 1)[0])
        sizes = np.frombuffer(data, "<u8", count, 8).astype(np.int64) // 64
        bits = np.frombuffer(data, "<u8", sizes.sum(), 8 + 8 * count)
        slots = np.frombuffer(data, _SLOT, offset=8 + 8 * count + bits.nbytes)
        return cls(PerfectHash(np.split(bits, np.cumsum(sizes)[:-1]) if count else []), slots)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are there, and the slots of those."""
        prints = mix(keys.astype(np.int64).view(np.uint64))
        at = self.hashed.numbers(prints)
        there = at >= 0
        there[there] = self.slots["print"][at[there]] == prints[there]
        return there, self.slots[at[there]]


def _read(path: str) -> bytes:
    system, place = fs.FileSystem.from_uri(path)
    with system.open_input_file(place) as file:
        return file.read()


def _write(path: str, data: bytes) -> None:
    system, place = fs.FileSystem.from_uri(path)
    with system.open_output_stream(place) as file:
        file.write(data)


def _part(key, parts: int):
    return F.pmod(F.xxhash64(key), F.lit(parts))


def write_tokens(
    docs: DataFrame, path: str, vocab: dict, end_id: int = 2, id_col: str = "doc_id", text: str = "text", keys_per_file: int = 1 << 18
) -> TokenStore:
    """Writes the token ids of all texts, each followed by ``end_id``, as a store.

    ``path`` is a new folder that all executors and the driver share. The key
    ``id_col`` is an integer. A NULL or empty text is the end id alone. Texts that
    share a key make one entry, one after the other; rows without a key cannot be
    looked up and are left out. Other columns are ignored.
    """
    spark = docs.sparkSession
    system, place = fs.FileSystem.from_uri(path)
    system.create_dir(place)
    shared = spark.sparkContext.broadcast(vocab)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if shared.value is not _encoders.get("vocab"):  # kept while the worker lives
            _encoders.update(vocab=shared.value, encoder=Encoder(shared.value))
        number = TaskContext.get().partitionId()
        name = f"ids-{number:06d}-{uuid.uuid4().hex}"
        end = np.array([end_id], dtype="<u2").tobytes()
        row = lambda key, offset, n: pd.DataFrame({"key": key, "file": number, "name": name, "offset": offset, "n": n})
        out, last, done = None, None, 0  # last: key and first id of the entry that may go on
        for batch in batches:
            out = out or fs.FileSystem.from_uri(path)[0].open_output_stream(f"{place}/{name}")
            for k in range(0, len(batch), 500):
                keys = batch["key"].to_numpy()[k : k + 500]
                data = [x + end for x in _encoders["encoder"].encode(batch["text"].tolist()[k : k + 500])]
                out.write(b"".join(data))
                starts = done + np.cumsum([0, *[len(x) // _WIDTH for x in data]])
                new = np.flatnonzero(np.append(last is None or keys[0] != last[0], keys[1:] != keys[:-1]))
                first, done = starts[new], int(starts[-1])
                if last is not None:
                    keys, first = np.append(last[0], keys[new]), np.append(last[1], first)
                else:
                    keys = keys[new]
                yield row(keys[:-1], first[:-1], np.diff(first))
                last = keys[-1], first[-1]
        if out:
            out.close()
            yield row([last[0]], [last[1]], [done - last[1]])

    texts = docs.select(F.col(id_col).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = texts.where("key IS NOT NULL").repartitionByRange("key").sortWithinPartitions("key")
    entries = staged(ordered.mapInPandas(write, "key long, file int, name string, offset long, n long"), "token-entries")

    files = entries.groupBy("file").agg(F.first("name"), F.sum("n"), F.count("*")).orderBy("file").collect()
    parts = max(1, -(-sum(f[3] for f in files) // keys_per_file))

    def index(part: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        name = f"keys-{part[0]:06d}-{uuid.uuid4().hex}"
        made = KeyIndex.of(*[rows[c].to_numpy() for c in ("key", "file", "offset", "n")])
        _write(f"{path}/{name}", made.to_bytes())
        return pd.DataFrame({"part": [part[0]], "name": [name]})

    slots = entries.select(_part(F.col("key"), parts).alias("part"), "key", "file", "offset", "n")
    made = dict(slots.groupBy("part").applyInPandas(index, "part long, name string").toPandas().to_numpy().tolist())
    listed = {
        "id_bytes": _WIDTH,
        "ids": [[int(f[0]), f[1], int(f[2])] for f in files],
        "keys": [made.get(k) for k in range(parts)],
    }
    _write(f"{path}/store.json", json.dumps(listed).encode())
    return TokenStore(spark, path)


class TokenStore:
    """Reads a store that ``write_tokens`` has made."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        listed = json.loads(_read(f"{path}/store.json"))
        self.key_files = listed["keys"]
        self.id_files = {number: name for number, name, _ in listed["ids"]}
        ends = np.cumsum([n for *_, n in listed["ids"]], dtype=np.int64)
        self.starts = {x[0]: int(end) - x[2] for x, end in zip(listed["ids"], ends)}

    def fetch(self, keys: DataFrame) -> DataFrame:
        """The ids of the documents whose keys stand in the first column of ``keys``.

        Returns one row per key that the store has, however often it is asked
        for: ``key``, ``start`` (ids of the whole store before it), ``n_tokens``
        and ``ids`` (little-endian 32-bit).
        """
        path, key_files, id_files, starts = self.path, self.key_files, self.id_files, self.starts

        def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            part, index = None, None
            for batch in batches:
                for number, asked in batch.groupby("part", sort=False)["key"]:
                    if number != part:
                        part, name = number, key_files[number]
                        index = name and KeyIndex.from_bytes(_read(f"{path}/{name}"))
                    if index:
                        there, slots = index.find(asked.to_numpy())
                        found = {c: slots[c].astype(np.int64) for c in ("file", "offset", "n")}
                        yield pd.DataFrame({"key": asked.to_numpy()[there], **found})

        def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            number, file, low, held = None, None, 0, b""
            for batch in batches:
                ids: list[bytes] = []
                for now, offset, n in zip(batch["file"].tolist(), batch["offset"].tolist(), batch["n"].tolist()):
                    if now != number:
                        system, place = fs.FileSystem.from_uri(f"{path}/{id_files[now]}")
                        number, file, held = now, system.open_input_file(place), b""
                    at, size = offset * _WIDTH, n * _WIDTH
                    if not low <= at <= at + size <= low + len(held):
                        low, held = at, file.read_at(max(size, _AHEAD), at)
                    ids.append(np.frombuffer(held, "<u2", n, at - low).astype("<u4").tobytes())
                first = batch["file"].map(starts).to_numpy(dtype=np.int64)
                yield pd.DataFrame(
                    {"key": batch["key"], "start": first + batch["offset"], "n_tokens": batch["n"], "ids": ids}
                )

        asked = keys.select(F.col(keys.columns[0]).cast("long").alias("key")).where("key IS NOT NULL").distinct()
        dealt = asked.withColumn("part", _part(F.col("key"), len(key_files))).repartition("part").sortWithinPartitions("part")
        places = dealt.mapInPandas(locate, "key long, file long, offset long, n long")
        # Stretches of a file, so that a task reads forward and a large file isn't one task's.
        stretch = F.expr(f"offset div {32 * _AHEAD}")
        near = places.repartition("file", stretch).sortWithinPartitions("file", "offset")
        return near.mapInPandas(read, "key long, start long, n_tokens long, ids binary")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ids of all documents as a store, then looks each document up in it."""
    docs = table(spark, data_dir, "documents")
    store = write_tokens(docs, fresh_run_dir(spark, "token-store"), vocabulary())
    return store.fetch(docs.select("doc_id")).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
