"""Line deduplication against a plain-Python version of the rule."""

import hashlib

from pyspark.sql import functions as F

from panelspark.llm import lines
from tests.conftest import data_root

BLANK = " \t\n\x0b\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def expected(texts):
    holders = {}
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, t in texts.items():
        all_lines = (t or "").split("\n")
        kept = [x for x in all_lines if min(holders.get(key(x), {i})) == i]
        out[i] = (len(all_lines), len(all_lines) - len(kept), "\n".join(kept))
    return out


def run(df, **how):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.clean_text) for r in lines.drop_seen_lines(df, **how).collect()}


def test_odd_texts_in_any_number_of_batches(spark):
    shared = "A line that many documents share"
    texts = {0: None, 1: "", 5: f"x\n{shared}\n{shared}\ny", 6: f"  {shared.upper()}\t\nown words of six", 7: shared}
    texts |= {9: "É line with an accent\nshort", 11: "é line with an accent\nshort\n", 12: "\n\n", 20: f"{shared}\n" * 500}
    df = spark.createDataFrame([(i, t, "kept", i) for i, t in texts.items()], "doc_id long, text string, pos string, n_lines long")
    for batches in (1, 2, 4, 7):
        assert run(df, batches=batches) == expected(texts)


def test_runs_carry_over_to_a_later_call(spark):
    runs = lines.LineRuns(spark, fanout=2)
    schema = "doc_id long, text string"
    run(spark.createDataFrame([(50, "first seen in here\nand this one too")], schema), runs=runs)
    later = run(spark.createDataFrame([(1, "First seen in here\nbut not that one")], schema), runs=runs)
    assert later == {1: (2, 1, "but not that one")}
    assert len(runs.levels) > 1 and len(runs.levels[0]) < 2
    assert len(run_tables(spark)) == sum(map(len, runs.levels))
    runs.drop_all()
    assert not run_tables(spark)


def hashes(spark, first, last):
    ids = spark.range(first, last)
    return ids.select(F.xxhash64("id").alias("line_hash"), F.hash("id").alias("line_check"), F.col("id").alias("doc_id"))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_runs_are_read_as_they_lie(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        runs = lines.LineRuns(spark, fanout=3)
        for start in (0, 1000, 2000, 3000, 4000):  # one merged run and two of the lowest level
            assert runs.add(hashes(spark, max(start - 500, 0), start + 1000)).count() == 1000
        assert [len(level) for level in runs.levels] == [2, 1]
        with lines.runs_in_order(spark):
            plan = plan_of(runs.unseen(hashes(spark, 0, 6000)))
            assert plan.count("SortMergeJoin") == 3
            # The new batch alone is dealt out and sorted.
            assert plan.count("Exchange ") == 1 and plan.count("Sort ") == 1
            plan = plan_of(runs.merged(*runs.levels[0]))
            assert "SortMergeJoin" in plan and "Exchange " not in plan and "Sort " not in plan
        for name in (n for level in runs.levels for n in level):
            assert len(spark.table(name).inputFiles()) <= runs.buckets
        assert spark.table(runs.levels[1][0]).count() == 3000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    runs.drop_merged()
    assert len(run_tables(spark)) == 3
    runs.drop_all()
    assert not run_tables(spark)


def run_tables(spark):
    return [t.name for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert run(spark.createDataFrame([], schema)) == {}
    rows = lines.drop_seen_lines(spark.createDataFrame([(None, "line of some length"), (3, "line of some length")] * 2, schema)).collect()
    assert [r.n_dropped for r in rows] == [0] * 4


def test_digests_over_the_whole_table(spark):
    data = f"{data_root()}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data}/documents.parquet").collect()}
    want = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, (n, d, t) in expected(texts).items()}
    assert {r.doc_id: tuple(r)[1:] for r in lines.line_digests(spark, data).collect()} == want
