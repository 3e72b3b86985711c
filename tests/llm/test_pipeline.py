"""The corpus pipeline keeps clean documents and acts on what each stage finds."""

import corpus_pipeline
from tests.conftest import data_root


def test_stages_keep_columns_and_clean_documents(spark):
    data = f"{data_root()}/sf0.01"
    docs = spark.read.parquet(f"{data}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, data).cache()
        assert after.columns == docs.columns and dict(after.dtypes) == dict(docs.dtypes)
        docs = after
        sizes.append(docs.count())
    assert sizes[1] >= 0.99 * sizes[0] and sizes == sorted(sizes, reverse=True)
    assert sizes[2] > sizes[3] > sizes[4] > 0.7 * sizes[0]


def test_repeated_rows_are_kept_once(spark):
    first, other = ("".join(f"{w}{i} " for i in range(30)) for w in ("a", "b"))
    rows = [(1, first), (1, first), (2, first), (3, other), (3, other), (4, None), (4, None), (None, "c d"), (None, "c d"), (None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = [tuple(r) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(out, key=str) == sorted([(1, first), (3, other), (4, None), (None, "c d"), (None, "e")], key=str)


def test_run_packs_every_document_left(spark):
    pieces = corpus_pipeline.run(spark, f"{data_root()}/sf0.001")
    assert pieces.where("start = 0").count() == pieces.select("doc_id").distinct().count() > 100


def test_odd_and_empty_tables(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string"
    rows = [(1, None, None, None, None, "a"), (1, None, None, None, None, "a"), (2, "", "en", "s", 0, "b"), (None, "some words", "en", "s", 10, "c")]
    for data in (rows, []):
        docs = spark.createDataFrame(data, schema)
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, f"{data_root()}/sf0.001")
            docs.collect()
