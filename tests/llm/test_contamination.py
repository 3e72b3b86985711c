"""Benchmark overlap against a plain-Python search for every window."""

import hashlib
import re

from panelspark.llm import contamination
from tests.conftest import data_root

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, size=10):
    windows = {}
    for i, text in items:
        w = words(text)
        for k in range(max(len(w) - size, 0) + 1):
            if w:
                windows.setdefault(tuple(w[k : k + size]), set()).add(i)
    sizes = {len(w) for w in windows}
    out = {}
    for d, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if at := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= at
        out[d] = (len(w), len(hit), sorted(str(i) for i in found))
    return out


def run(spark, docs, items):
    df = contamination.contamination(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, token string"),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, width int"),
    )
    rows = df.collect()
    assert len(rows) == len(docs)
    return {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in rows}


def test_odd_texts_and_items(spark):
    long = " ".join(f"w{k}" for k in range(14))
    items = [(1, long), (2, "One"), (11, "two, words"), (3, "a b c d e"), (4, None), (5, "... !"), (6, "z " * 12), (7, long)]
    docs = [
        (0, None), (1, ""), (2, f"x {long.upper()} y"), (3, " ".join(f"w{k}" for k in range(9))),
        (4, "one two words"), (5, "a b c d"), (6, "a-b,c\nd.e f a b c d e"), (7, "z " * 40), (8, "É ONE é"),
        (9, "w0 w1 w2 w3 w4 x w5 w6 w7 w8 w9"), (10, (long + " ") * 50),
    ]
    assert run(spark, docs, items) == expected(docs, items)
    only_long = [(1, long), (7, long + " more")]
    assert run(spark, docs, only_long) == expected(docs, only_long)


def test_no_items_no_hits(spark):
    assert run(spark, [(1, "some text"), (2, None)], [(1, "")]) == {1: (2, 0, []), 2: (0, 0, [])}


def test_overlap_over_the_whole_tables(spark):
    data = f"{data_root()}/sf0.01"
    read = lambda t: [tuple(r)[:2] for r in spark.read.parquet(f"{data}/{t}.parquet").collect()]
    want = {
        d: (n, h, len(i), hashlib.sha256(",".join(i).encode()).hexdigest(), h > 0)
        for d, (n, h, i) in expected(read("documents"), read("benchmark")).items()
    }
    got = {r.doc_id: tuple(r)[1:] for r in contamination.benchmark_overlap(spark, data).collect()}
    assert got == want
    assert any(v[4] for v in got.values())
