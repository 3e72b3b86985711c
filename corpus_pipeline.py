"""Cleans a document table for training and packs it into token sequences.

Each stage reads what the one before it kept. All but the last return rows with
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import contamination, language, lines, packing, similar, tokens
from panelspark.llm.text import staged, table


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in no known language; fills ``lang`` where it is missing."""
    model = language.fit(docs)
    known = language.identify(docs, model).where("accepted")
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_seen_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines that an earlier document has, and documents that lose all their words."""
    kept = lines.drop_seen_lines(docs).where((F.col("n_dropped") == 0) | F.col("clean_text").rlike(r"\S"))
    kept = kept.withColumn("text", F.when(F.col("n_dropped") > 0, F.col("clean_text")).otherwise(F.col("text")))
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates, and one row per id and text."""
    repeated = docs.groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("n")).where("n > 1").select("id")
    same_id = F.col("doc_id").eqNullSafe(F.col("id"))
    # Only rows whose id comes again are dealt out to be compared.
    single = docs.join(repeated, same_id, "left_semi").dropDuplicates(["doc_id", "text"])
    docs = docs.join(repeated, same_id, "left_anti").unionByName(single)
    groups = similar.similar_groups(docs, width=5, percent=80)
    copies = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    found = contamination.contamination(docs, table(spark, data_dir, "benchmark")).where("n_hit > 0")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of the documents left, like ones side by side."""
    return packing.pack(docs, tokens.vocabulary())


STAGES = [
    ("language", identified),
    ("lines", without_seen_lines),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
