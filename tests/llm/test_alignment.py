"""Token alignment against a search for each token's overlaps."""

import hashlib
import os
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelspark.llm import alignment, tokens
from tests.conftest import data_root


def spans(pieces):
    ends = np.cumsum([len(p) for p in pieces]).tolist()
    return list(zip([0, *ends], ends))


def expected(texts):
    """The result for texts by id, found token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    vocab = tokens.Encoder(tokens.vocabulary()).encoding
    found, holders = {}, Counter()
    for k, text in texts.items():
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [vocab.decode_single_token_bytes(i) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            found[k] = ([], [], [], "")
            continue
        at_a, at_b = spans(bytes_a), spans(bytes_b)
        cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
        parts = [defaultdict(list), defaultdict(list)]  # ids by the cut that they stand before
        for part, ids, at in zip(parts, (a, b), (at_a, at_b)):
            for i, (_, e) in zip(ids, at):
                part[bisect_left(cuts, e)].append(str(i))
        groups = [f"{','.join(parts[0][g])}|{','.join(parts[1][g])}" for g in range(len(cuts))]
        from_b, to_b = [s for s, _ in at_b], [e for _, e in at_b]
        links = [(i, j) for i, (s, e) in zip(a, at_a) for j in b[bisect_right(to_b, s) : bisect_left(from_b, e)]]
        holders.update(set(links))
        found[k] = (a, b, links, ";".join(groups))
    best = defaultdict(int)
    for (i, _), n in holders.items():
        best[i] = max(best[i], n)
    return {
        k: (
            len(a), len(b), groups.count(";") + bool(groups), len(links),
            sum(holders[x] == best[x[0]] for x in links), sum(holders[x] for x in links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for k, (a, b, links, groups) in found.items()
    }


ODD = [
    None, "", " ", "\n", "a", " a", "a ", "a  b", "tab\tb\r\nc", "it's we'll 'x' !'s", "é  b", "日本語テキスト", "😀 😀\n😀", "\x00 \x1c",
    "<|endoftext|> a", "<s> and </s> <unk> <0x41>", "▁ mark", "1234 5.6%", "word\nWord word", "ﬁ ½ Å", "unbelievably " * 50, "a" * 900, "  lead", "trail  \n",
]


def run(spark, rows):
    schema = "doc_id long, text string, block long, links string"
    df = spark.createDataFrame([(k, t, 1, "own") for k, t in rows], schema).repartition(3)
    return alignment.aligned_tokens(df, tokens.vocabulary(), alignment.piece_model())


def test_odd_texts_in_several_blocks(spark, tmp_path):
    texts = dict(enumerate([*ODD, *ODD[4:12]]))
    made = run(spark, texts.items())
    made.write.parquet(str(tmp_path / "aligned"))
    back = spark.read.parquet(str(tmp_path / "aligned"))
    assert back.where("pairs is not null").count() > 1  # counts meet across blocks
    want = expected(texts)
    got = {
        r.id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "")
        for r in alignment.pair_support(back).collect()
    }
    assert got == want
    assert want[1][0] == 0 and want[4][0] > 0


def test_missing_ids_and_an_empty_table(spark, tmp_path):
    for n, rows in enumerate([[(None, "two words"), (None, "two words"), (7, "two words")], []]):
        run(spark, rows).write.parquet(str(tmp_path / str(n)))
        got = alignment.pair_support(spark.read.parquet(str(tmp_path / str(n)))).collect()
        assert [r.count_sum for r in got] == [len(rows) * r.n_links for r in got] and len(got) == len(rows)


def test_whole_table(spark):
    data = f"{data_root()}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in alignment.document_alignments(spark, data).collect()}
    assert got == expected(texts)
