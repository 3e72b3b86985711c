"""Similarity groups against a comparison of every pair."""

import random
import re

import pytest

from panelspark.llm import components, similar
from tests.conftest import data_root


def shingles(text, width):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else ({tuple(w)} if w else set())


def expected(texts, width, percent):
    sets = {i: shingles(t, width) for i, t in texts.items()}
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(texts)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: (len(sets[i]), root(i)) for i in texts}


def run(df, width, percent):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(df, width, percent).collect()}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_edited_copies_chains_and_odd_texts(spark, width, percent):
    rnd = random.Random(5)
    texts = {0: None, 1: "", 2: " \n", 3: "One two", 4: "one  TWO", 5: "two one", 6: "a " * 50, 7: "é É"}
    for group in range(6):
        words = [f"w{rnd.randrange(400)}" for _ in range(rnd.choice([20, 60, 150]))]
        for _ in range(25):
            at = rnd.randrange(len(words))
            if rnd.random() < 0.3:  # the base drifts, so that ends of a chain differ
                words[at] = f"x{rnd.randrange(10**6)}"
            copy = list(words)
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = f"y{rnd.randrange(10**6)}"
            texts[100 + len(texts)] = " ".join(copy)
    df = spark.createDataFrame([(i, t, i) for i, t in texts.items()], "doc_id long, text string, n long")
    assert run(df, width, percent) == expected(texts, width, percent)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert run(spark.createDataFrame([], schema), 3, 90) == {}
    rows = similar.similar_groups(spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (None, "a b c d")], schema), 3, 90).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("4", "4"), ("4", "4"), ("None", "None")]


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    out = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {out[i] for i in range(100, 161)} == {100}
    assert {out[i] for i in range(200, 240)} == {7} and out[7] == 7
    assert [out[i] for i in (1, 2, 3)] == [1, 1, 1] and 5 not in out


def test_groups_over_the_whole_table(spark):
    data = f"{data_root()}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in similar.ngram_components(spark, data).collect()}
    assert got == expected(texts, 3, 90)
