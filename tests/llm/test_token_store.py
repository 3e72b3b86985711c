"""The token store: round trip to the tokenizer library's ids, and its perfect hash."""

import json
import os
import uuid
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelspark.llm import token_store, tokens
from tests.conftest import data_root


def encoded(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [[*e.ids, 2] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("n", [0, 1, 2, 63, 64, 1000, 200_000])
def test_every_key_has_a_number_of_its_own(n):
    rng = np.random.default_rng(n)
    keys = np.unique(rng.integers(-(1 << 63), (1 << 63) - 1, n))
    offset = np.arange(len(keys))
    index = token_store.KeyIndex.from_bytes(token_store.KeyIndex.of(keys, offset % 7, offset, offset + 1).to_bytes())
    assert sorted(index.hashed.numbers(index.slots["print"].copy())) == list(range(len(keys)))
    there, slots = index.find(keys)
    assert there.all() and (slots["offset"] == offset).all() and (slots["file"] == offset % 7).all()
    others = np.setdiff1d(rng.integers(0, 1 << 40, 5000), keys)
    assert not index.find(others)[0].any()


def test_odd_rows(spark, scratch):
    texts = {-5: None, 3: "", 4: "one two", 9: "a longer text\n" * 4000, 1 << 40: "<|endoftext|> é 日本"}
    rows = [*texts.items(), (None, "no key"), (12, "same"), (12, "same"), (12, "same")]
    df = spark.createDataFrame([(k, t, "own", 1) for k, t in rows], "doc_id long, text string, key string, n int")
    path = f"{scratch}/store-{uuid.uuid4().hex}"
    token_store.write_tokens(df.repartition(3), path, tokens.vocabulary(), keys_per_file=2)
    store = token_store.TokenStore(spark, path)  # opened anew, from its files alone
    want = dict(zip(texts, encoded(texts.values()))) | {12: encoded(["same"])[0] * 3}
    asked = spark.createDataFrame([(k,) for k in [*want, 4, 5, 77, None]], "k long")
    got = {r.key: r for r in store.fetch(asked).collect()}
    assert {k: np.frombuffer(r.ids, "<u4").tolist() for k, r in got.items()} == want
    start = 0
    for k in sorted(want):
        assert (got[k].start, got[k].n_tokens) == (start, len(want[k]))
        start += len(want[k])
    listed = json.loads((Path(path) / "store.json").read_text())["ids"]
    raw = b"".join((Path(path) / name).read_bytes() for _, name, _ in listed)
    assert np.frombuffer(raw, "<u2").tolist() == [i for k in sorted(want) for i in want[k]]


def test_empty_table(spark, scratch):
    df = spark.createDataFrame([], "doc_id long, text string")
    store = token_store.write_tokens(df, f"{scratch}/store-{uuid.uuid4().hex}", tokens.vocabulary())
    assert store.fetch(spark.range(5)).collect() == []


def test_whole_table(spark):
    data = f"{data_root()}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data}/documents.parquet").orderBy("doc_id").collect()}
    want, start = {}, 0
    for k, ids in zip(texts, encoded(texts.values())):
        want[k] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in token_store.stored_documents(spark, data).collect()} == want
