"""Language identification: accuracy on held-out documents, odd texts."""

import zlib

from panelspark.llm import language
from tests.conftest import data_root


def test_held_out_accuracy(spark):
    data = f"{data_root()}/sf0.1"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang").collect()}
    rows = language.document_languages(spark, data).collect()
    assert {r.doc_id for r in rows} == set(truth) and len(rows) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    tested = [r for r in rows if r.held_out and truth[r.doc_id]]
    right = sum(r.lang_pred == truth[r.doc_id] for r in tested) / len(tested)
    assert right > 0.98, right
    assert sum(r.accepted for r in rows) > 0.99 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    model = language.train(["the cat and the dog " * 5, "le chat et le chien " * 5] * 20, ["en", "fr"] * 20)
    texts = [None, "", "123 $$$", "THE DOG", "le chien " * 50_000, "ß", "12 le chat et", "é"]
    df = spark.createDataFrame([(i, t, "old", 0.5) for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string, score double")
    out = {r.doc_id: r for r in language.identify(df, model).collect()}
    assert [out[i].lang_pred for i in range(7) if i != 5] == ["und", "und", "und", "en", "fr", "fr"]
    assert [out[i].accepted for i in range(3)] == [False] * 3
    assert language.identify(df.limit(0), model).collect() == []


def test_no_labels(spark):
    df = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language.identify(df, language.fit(df)).first().lang_pred == "und"


def test_a_text_in_half_of_all_rows_is_sampled_once(spark):
    df = spark.range(200_000).selectExpr("if(id % 2 = 0, 'the same text', concat('text ', id)) as text", "if(id % 10 < 8, 'en', 'fr') as lang")
    drawn = language.sample(df, 1500).groupBy("lang", "text").count().collect()
    assert all(r["count"] == 1 for r in drawn)
    for lang in ("en", "fr"):
        assert 1000 < sum(r.lang == lang for r in drawn) <= 1500


def test_training_on_whole_texts():
    model = language.train(["the cat and the dog " * 5, "le chat et le chien " * 5] * 20, ["en", "fr"] * 20, words_seen=None)
    assert model.probabilities(["the dog", "le chien"]).argmax(axis=1).tolist() == [0, 1]
