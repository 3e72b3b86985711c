"""Packing: exact round trip to the ids of the reference tokenizer library."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from panelspark.llm import packing, tokens
from tests.conftest import data_root

ODD = [
    "", " ", "\n", "a", " a", "a ", "a  b", "a\n\n b", "a \n b", "tab\tb\r\nc", "it's we'll 'x' !'s", "é  b", "x　y",
    "1234 5.6%", "<|endoftext|> a", "😀 😀\n😀", "\x1c\x1d x", "a\x85b", "word\nWord word\nWord", "ſ K", "a" * 5000, "  lead", "trail  \n",
]


def reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizer_library():
    ref, own = reference(), tokens.Encoder(tokens.vocabulary(), memory=5)
    for _ in range(2):
        for texts in (ODD, [f"{a} {b}\n{a}" for a in ODD for b in ODD[:12]]):
            got = [np.frombuffer(x, "<u2").tolist() for x in own.encode(texts)]
            assert got == [e.ids for e in ref.encode_batch(texts, add_special_tokens=False)]


def check(pieces, texts, length=2048):
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert set(docs) == set(texts)
    encoded = reference().encode_batch([t or "" for t in texts.values()], add_special_tokens=False)
    for (i, _), e in zip(texts.items(), encoded):
        ids, at = np.array([*e.ids, 1], dtype="<u4"), 0
        for p in sorted(docs[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids)) and p.length > 0
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for s in sequences.values():
        at = 0
        for p in sorted(s, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= length and at & (at - 1) == 0  # nothing to pad


def test_every_id_lies_in_one_piece(spark):
    data = f"{data_root()}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    check(packing.packed_sequences(spark, data).collect(), texts)


def test_odd_texts_and_an_empty_table(spark):
    schema = "doc_id long, text string, ids int, place string"
    texts = dict(enumerate([None, *ODD]))
    from pyspark.sql import functions as F

    run = lambda rows: packing.pack(spark.createDataFrame(rows, schema), tokens.vocabulary()).withColumn("ids_crc32", F.crc32("ids")).collect()
    check(run([(i, t, i, "x") for i, t in texts.items()]), texts)
    assert run([]) == []
    assert len(run([(None, "a", 1, ""), (None, "a", 1, "")])) == 2


def test_hilbert_neighbours_are_one_step_apart():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), axis=-1).reshape(-1, dims)
        keys = packing.hilbert_key(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
