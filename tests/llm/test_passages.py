"""Repeated passages: planted copies are found, with the right spans."""

import random

from panelspark.llm import passages


def test_passages_planted_anywhere(spark):
    rnd = random.Random(3)
    text = lambda n: [rnd.choice(["the", "of", "é"]) if rnd.random() < 0.3 else f"w{rnd.randrange(10**7)}" for _ in range(n)]
    docs, planted = {}, {}
    for group in range(60):
        passage = text(51)
        for _ in range(rnd.choice([2, 3, 9])):
            before, after = text(rnd.randrange(200)), text(rnd.randrange(200))
            docs[len(docs)] = " ".join([*before, *passage, *after])
            planted[len(docs) - 1] = group
    clean = {1000 + i: " ".join(text(150)) for i in range(100)} | {2000: None, 2001: "", 2002: "one two"}
    rows = [(i, t, "x") for i, t in {**docs, **clean}.items()]
    out = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, node string")).collect()
    found = {r.doc_id for r in out}
    assert found <= set(docs) and len(found) > 0.97 * len(docs)
    groups = {}
    for r in out:
        part = docs[r.doc_id].encode()[r.start : r.end].decode()
        groups.setdefault(r.group_id, set()).add(planted[r.doc_id])
        assert len(part.split()) >= 8 and part.strip()
        assert planted[r.component_id] == planted[r.doc_id] and r.removed == (r.doc_id != r.component_id)
    assert all(len(g) == 1 for g in groups.values())


def test_near_copies_fall_into_one_group(spark):
    rnd = random.Random(4)
    base = [f"w{rnd.randrange(10**7)}" for _ in range(400)]
    docs = [(i, " ".join(base[i % 2 :] if i % 3 else [*base[:-1], f"end{i}"])) for i in range(40)]
    out = passages.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in out} == set(range(40))
    assert all(sum(r.doc_id == i for r in out) > 20 for i in range(40))


def test_lines_are_compared_whole(spark):
    rnd = random.Random(5)
    text = lambda n: [f"w{rnd.randrange(10**7)}" for _ in range(n)]
    shared = {"one": 1, "three": 3, "nine": 9, "edited": 60}
    shared = {name: text(n) for name, n in shared.items()}
    docs = []
    for i in range(20):
        edited = [*shared["edited"][:30], f"edit{i}", *shared["edited"][31:]]
        lines = [text(40), shared["one"], text(25), shared["three"], text(3), shared["nine"], edited, text(30)]
        docs.append("\n\n".join(" ".join(x) for x in lines) + "\n")
    out = passages.repeated_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    found = {}
    for r in out:
        found.setdefault(docs[r.doc_id].encode()[r.start : r.end].decode(), set()).add((r.doc_id, r.component_id))
    for name in ("one", "three", "nine"):
        assert found[" ".join(shared[name])] == {(i, 0) for i in range(20)}
    for i in range(20):
        assert found[docs[i].split("\n\n")[6]] == {(i, 0)}
        assert docs[i].split("\n\n")[0] not in found


def test_empty_table_and_band_tuning(spark):
    assert passages.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    for recall in (0.5, 0.9, 0.98):
        b = passages.tuned_bands(0.8, recall)
        assert 1 - (1 - 0.64) ** b >= recall > 1 - (1 - 0.64) ** (b - 1)


def test_unlike_lines_of_common_shingles_do_not_meet(spark):
    # Made up: all lines begin alike, and only neighbours go on alike.
    from pyspark.sql import functions as F

    sets = [[*range(8), *range(100 + 40 * (i // 2), 130 + 40 * (i // 2)), 10_000 + i] for i in range(60)]
    texts = spark.createDataFrame([(2 * i, s) for i, s in enumerate(sets)], "node long, shingles array<long>")
    entries = texts.select(F.lit(7).cast("long").alias("token"), "node")
    met = passages._comparable(entries, texts, 80)
    pairs = met.alias("x").join(met.alias("y"), "token").where("x.node < y.node").select("x.node", "y.node").distinct()
    assert sorted(map(tuple, pairs.collect())) == [(4 * i, 4 * i + 2) for i in range(30)]


def test_edited_copies_that_share_too_little_do_not_meet(spark):
    # Made up: 24 shingles are the same in all sets, six more only in each pair of neighbours.
    from pyspark.sql import functions as F

    sets = [[*range(24), *range(100 + 6 * (i // 2), 106 + 6 * (i // 2))] for i in range(60)]
    texts = spark.createDataFrame([(2 * i, s) for i, s in enumerate(sets)], "node long, shingles array<long>")
    entries = texts.select(F.lit(7).cast("long").alias("token"), "node")
    met = passages._comparable(entries, texts, 80)
    pairs = met.alias("x").join(met.alias("y"), "token").where(passages._likely("x", "y", 80) & F.expr("x.node < y.node"))
    assert sorted(map(tuple, pairs.select("x.node", "y.node").distinct().collect())) == [(4 * i, 4 * i + 2) for i in range(30)]
