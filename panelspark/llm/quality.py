"""Quality rules: repetition inside a document and lines repeated across a site.

Menus, notices and licence lines recur in many documents of one source. The
rule hashes each document's normalised lines, counts per source how many
documents hold a line, removes the lines above the limits and rejects documents
that keep too little of their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text import BLANKS, let, split_words, staged, table, window_hashes

SYMBOLS = "#*$%&|<>"


def _repeated_words(words: Column, width: int = 5) -> Column:
    """How many words lie in a ``width``-word window that occurs twice or more."""

    def covered(hashes: Column) -> Column:
        order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(
            order,
            lambda o: F.sort_array(
                F.transform(
                    F.filter(
                        F.sequence(F.lit(0), F.size(o) - 1),
                        lambda k: F.get(o, k)["h"].eqNullSafe(F.get(o, k - 1)["h"])
                        | F.get(o, k)["h"].eqNullSafe(F.get(o, k + 1)["h"]),
                    ),
                    lambda k: F.get(o, k)["i"],
                )
            ),
        )
        # Each window adds its words up to the start of the next repeated one.
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda p, k: F.least(F.lit(width), F.coalesce(F.get(s, k + 1) - p, F.lit(width)))),
                F.lit(0),
                lambda a, b: a + b,
            ),
        )

    return let(
        window_hashes(words, width),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)),
    ).cast("bigint")


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of words, symbols and repetition of each whole text.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal
    an earlier line) and ``n_repeat_words`` (words in 5-word windows found at
    least twice). A NULL or empty text has zeros.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    counts = let(
        F.transform(split_words(t), lambda w: F.xxhash64(w)),
        lambda w: F.struct(F.size(w).cast("bigint").alias("n"), _repeated_words(w).alias("repeat")),
    )
    return docs.withColumns(
        {
            "_counts": counts,
            "word_chars": F.char_length(F.translate(t, BLANKS, "")).cast("bigint"),
            "n_symbols": (F.char_length(t) - F.char_length(F.translate(t, SYMBOLS, ""))).cast("bigint"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        }
    ).withColumns({"n_words": F.col("_counts.n"), "n_repeat_words": F.col("_counts.repeat")}).drop("_counts")


def _line_key(line: Column) -> Column:
    """Hash of a line without case, digits and outer blanks; NULL for a blank line."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(bare != "", F.xxhash64(F.regexp_replace(F.lower(bare), "[0-9]+", "0")))


def drop_site_lines(
    docs: DataFrame,
    text: str = "text",
    site: str = "source",
    min_documents: int = 10,
    min_share: float = 0.05,
    min_left: float = 0.3,
) -> DataFrame:
    """Removes lines that recur across documents of a site; judges what is left.

    A line goes if at least ``min_documents`` documents of its site, and at
    least the share ``min_share`` of them, hold it. Documents with the same set
    of lines count once, so that a text with many copies is not taken for
    boilerplate. Returns ``docs`` with
    ``clean_text`` and ``depleted`` (less than the share ``min_left`` of the
    text's characters is left). Every row is a document of its own, repeated
    ids included; documents without a site share one. A NULL text stays NULL
    and, like an empty one, is not depleted.
    """
    named = docs.withColumn(
        "_site", F.xxhash64(F.coalesce(F.col(site).cast("string"), F.lit("")), F.col(site).isNull())
    )
    lines = named.select(
        "_site", F.array_compact(F.array_distinct(F.transform(F.split(F.col(text), "\n"), _line_key))).alias("lines")
    ).withColumn("kin", F.xxhash64(F.array_sort("lines")))
    held = lines.select("_site", "kin", F.explode("lines").alias("line")).distinct()
    sizes = lines.select("_site", "kin").distinct().groupBy("_site").agg(F.count("*").alias("n_documents"))
    common = staged(
        held.groupBy("_site", "line")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_documents)
        .join(sizes, "_site")
        .where(F.col("n") >= min_share * F.col("n_documents"))
        # A site has at most (lines per document) / min_share of these, whatever its size.
        .groupBy("_site")
        .agg(F.collect_list("line").alias("_common")),
        "site-lines",
    )
    kept = F.filter(
        F.split(F.col(text), "\n"), lambda x: ~F.coalesce(F.array_contains("_common", _line_key(x)), F.lit(False))
    )
    return (
        named.join(common, "_site", "left")
        .withColumn(
            "clean_text", F.when(F.col("_common").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
        )
        .withColumn(
            "depleted", F.coalesce(F.char_length("clean_text") < min_left * F.char_length(text), F.lit(False))
        )
        .drop("_common", "_site")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document's text, and whether the rules keep it.

    ``base_failed``: under 10 words, or over 20% of them in repeated 5-word
    windows. Others are kept unless removing their site's common lines
    depletes them.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        drop_site_lines(text_measures(docs))
        .withColumn("base_failed", failed)
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            (~F.col("base_failed") & ~F.col("depleted")).alias("kept"),
        )
    )
