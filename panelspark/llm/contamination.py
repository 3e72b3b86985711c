"""Benchmark passages inside training documents, found by a prefix-filtered join.

An item's windows are runs of consecutive words; each is a set of short
shingles. A document holds a window only if it holds its rarest shingle, so
only that one is joined; length and position rule out most of what meets there,
and the rest is compared shingle by shingle at its place in the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from panelspark.llm.text import ascii_lower, let, split_words, staged, table, window_hashes

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # after A-Z became a-z


def _words(column: str):
    return split_words(ascii_lower(F.coalesce(F.col(column), F.lit(""))), NO_WORD)


def item_windows(items: DataFrame, window: int = 10, shingle: int = 3) -> DataFrame:
    """Each item's windows: ``item_id``, shingle width ``width``, ``need`` (the
    hashes of the window's shingles in order). An item with fewer words than
    ``window`` is one window, one without words none."""
    words = items.select("item_id", _words("text").alias("w")).where(F.size("w") > 0)
    width = F.least(F.size("w"), F.lit(shingle))
    hashes = F.lit(None)
    for k in range(1, shingle + 1):
        hashes = F.when(width == k, window_hashes(F.col("w"), k)).otherwise(hashes)
    length = F.least(F.size("h"), F.lit(window - shingle + 1))
    return (
        words.select("item_id", width.alias("width"), hashes.alias("h"))
        .select(
            "item_id",
            "width",
            F.explode(
                F.transform(F.sequence(F.lit(1), F.size("h") - length + 1), lambda i: F.slice("h", i, length))
            ).alias("need"),
        )
        .distinct()
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 3) -> DataFrame:
    """Which words of each document lie in a window of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Words are runs of a-z, 0-9 and
    non-ASCII characters with A-Z lower-cased. Returns one row per document
    row: ``doc_id``, ``n_words``, ``n_hit`` (words inside a window's
    occurrence) and ``items`` (sorted ids, as strings, of the items with an
    occurring window; an item without id adds hits but no name). NULL and empty
    texts have no words and no hits, as has everything when ``items`` is empty.
    """
    windows = staged(item_windows(items, window, shingle), "benchmark-windows")
    wanted = staged(windows.select("width", F.explode("need").alias("token")).distinct(), "benchmark-shingles")
    widths = sorted(r[0] for r in wanted.select("width").distinct().collect()) or [shingle]

    # One pass over the texts keeps the places of item shingles, and for each
    # document one row of width 0 that carries its word count.
    places = [F.array(F.struct(F.lit(0).alias("width"), F.lit(0).alias("pos"), F.lit(None).cast("bigint").alias("token")))]

    def placed(words, width):
        return F.transform(
            window_hashes(words, width),
            lambda h, i: F.struct(F.lit(width).alias("width"), i.alias("pos"), h.alias("token")),
        )

    def tokens(words):
        found = [placed(words, width) for width in widths]
        return F.struct(F.size(words).alias("n_words"), F.concat(*places, *found).alias("places"))

    matched = staged(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", let(_words("text"), tokens).alias("t"))
        .select("row", "doc_id", "t.n_words", F.inline("t.places"))
        .join(wanted.withColumn("known", F.lit(True)), ["width", "token"], "left")
        .where((F.col("width") == 0) | F.col("known"))
        .drop("known"),
        "benchmark-places",
    )
    documents = matched.where("width = 0").select("row", "doc_id", F.col("n_words").cast("bigint"))
    places = matched.where("width > 0").select("row", "n_words", "width", "pos", "token")

    # The rarest shingle of each window, counted over all documents; a window
    # with a shingle that no document has cannot occur.
    counts = places.groupBy("width", "token").agg(F.count("*").alias("n"))
    keyed = windows.select("width", "need").distinct().withColumn("window", F.xxhash64("width", "need"))
    rarest = (
        keyed.select("width", "window", F.size("need").alias("size"), F.posexplode("need").alias("offset", "token"))
        .join(counts, ["width", "token"], "left")
        .groupBy("width", "window", "size")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "token")).alias("first"))
        .where("first.n > 0")
        .select("width", "window", "size", "first.offset", "first.token")
    )
    begins = (
        places.join(staged(rarest, "benchmark-prefixes"), ["width", "token"])
        .withColumn("pos", F.col("pos") - F.col("offset"))
        .where((F.col("pos") >= 0) & (F.col("pos") + F.col("size") + F.col("width") - 1 <= F.col("n_words")))
        .select("row", "width", "pos", "window")
    )
    ahead = W.partitionBy("row", "width").orderBy("pos").rowsBetween(0, window - 1)
    runs = places.select(
        "row", "width", "pos", F.collect_list(F.struct("pos", "token")).over(ahead).alias("run")
    )
    found = (
        begins.join(runs, ["row", "width", "pos"])
        .join(keyed.select("window", "need"), "window")
        .where(
            (F.slice("run.token", F.lit(1), F.size("need")) == F.col("need"))
            & (F.get("run.pos", F.size("need") - 1) == F.col("pos") + F.size("need") - 1)
        )
        .select("row", "pos", (F.col("pos") + F.size("need") + F.col("width") - 1).alias("end"), "window")
    )
    found = staged(found, "benchmark-hits")
    # Windows overlap: each counts the words behind the furthest end so far.
    spans = found.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("pos", "end"))).alias("spans"))
    hit = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["end"]).alias("end"),
            (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["pos"]), F.lit(0))).alias("n"),
        ),
        lambda a: a["n"].cast("bigint"),
    )
    names = (
        found.select("row", "window")
        .distinct()
        .join(windows.select(F.xxhash64("width", "need").alias("window"), F.col("item_id").cast("string")), "window")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    return (
        documents.join(spans.select("row", hit.alias("n_hit")).join(names, "row"), "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in a 10-word window of a benchmark item."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
