"""Fill-in-the-middle texts against a version built from strings."""

import hashlib
import re

import pytest

from panelspark.llm import infill
from pyspark.sql import functions as F
from tests.conftest import data_root

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, markers=infill.MARKERS, percent=50, suffix_first=80):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    units = UNIT.findall(text)
    n = len(units)
    if not text or any(m in text for m in markers) or h3 % 100 >= percent:
        return n, "plain", None, None, text
    i, j = sorted([h1 % (n + 1), h2 % (n + 1)])
    prefix, middle, suffix = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    p, s, m = markers
    if h4 % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"{s}{suffix}{p}{prefix}{m}{middle}"
    return n, "psm", len(prefix), len(middle), f"{p}{prefix}{s}{suffix}{m}{middle}"


ODD = [
    None, "", " ", "\n\n", "a", " a", "a ", "a  ", "  a \t b\r\n", "é", "é ü", "日本 語 ", "x\x0b\x0cy", "\x1c \x00 a", "a\xa0b c",
    "<P> in it", "<", "a<P b< S> <M", "😀 😀", "word " * 3000, "ab" * 40_000, " " * 5000, "12345678", "1234567 ", "1234567 8", "\x89 \x8d\xa0",
]


@pytest.mark.parametrize("percent", [100, 50, 0])
def test_odd_texts(spark, percent):
    rows = [(i, t, "own", i) for i, t in enumerate(ODD * 12)]
    df = spark.createDataFrame([*rows, (None, "no id here", "own", 1), *rows[:2]], "doc_id long, text string, form string, n_units int")
    made = infill.fill_in_middle(df, percent=percent).withColumn("back", infill.original_text(F.col("infill_text"), F.col("form")))
    out = made.collect()
    assert len(out) == len(rows) + 3
    for r in out:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.infill_text) == expected(r.doc_id, r.text, percent=percent)
        assert r.back == (r.text or "")


def test_own_markers_and_an_empty_table(spark):
    markers = ("<|prefix|>", "<|suffix|>", "<|middle|>")
    df = spark.createDataFrame([(i, f"some text <P> of number {i}") for i in range(40)], "doc_id long, text string")
    made = infill.fill_in_middle(df, percent=100, markers=markers)
    for r in made.withColumn("back", infill.original_text(F.col("infill_text"), F.col("form"), markers)).collect():
        assert r.infill_text == expected(r.doc_id, r.text, markers, 100)[-1] and r.back == r.text
    assert infill.fill_in_middle(df.limit(0)).collect() == []
    for unclear in (("<<", "<", ">"), ("aba", "x", "y")):
        with pytest.raises(ValueError):
            infill.fill_in_middle(df, markers=unclear)


def test_whole_table(spark):
    data = f"{data_root()}/sf0.01"
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = {}
    for r in spark.read.parquet(f"{data}/documents.parquet").collect():
        *counts, output = expected(r.doc_id, r.text)
        want[r.doc_id] = (*counts, sha(output), sha(r.text or ""))
    assert {r.doc_id: tuple(r)[1:] for r in infill.infill_digests(spark, data).collect()} == want
