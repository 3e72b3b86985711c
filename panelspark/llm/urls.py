"""URL filter: listed hosts and paths first, then a character-model ratio.

The rules decide their URLs. From these, two variable-order Markov models learn
how accepted and rejected URLs are spelt; every other URL is judged by the
difference of its log-likelihoods per character, against a limit calibrated on
ruled URLs that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text import ascii_lower, staged, table

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit(""))
    return ascii_lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule (host and path start) that fits, and what it decides."""
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        on_host, _, on_path = text.partition("/")
        fits = ((host == on_host) | host.endswith("." + on_host)) & path.startswith("/" + on_path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _grams(urls: DataFrame, order: int) -> DataFrame:
    """One row per character of ``spelt``, with the ``order`` characters before it."""
    letters = F.split(F.concat(F.lit("\t" * order), "spelt", F.lit("\n")), "")
    return urls.withColumn("_letters", F.filter(letters, lambda c: c != "")).select(
        *urls.columns,
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.size("_letters") - order - 1),
                lambda i: F.concat(*[F.get("_letters", i + k) for k in range(order + 1)]),
            )
        ).alias("gram"),
    )


def _ratios(counts: DataFrame, order: int) -> DataFrame:
    """Log-likelihood ratio, rejected to accepted, of each gram's last character.

    Each order's estimate is mixed with that of the next shorter context, which
    weighs as much as the context has different successors (Witten-Bell).
    """
    shorter = None
    for size in range(1, order + 2):
        level = counts.groupBy(F.substring("gram", order + 2 - size, size).alias("gram")).agg(
            F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")
        )
        level = level.withColumn("context", F.expr(f"left(gram, {size - 1})"))
        contexts = level.groupBy("context").agg(
            *[F.sum(c).alias(f"n_{c}") for c in ("accepted", "rejected")],
            *[F.count_if(F.col(c) > 0).alias(f"kinds_{c}") for c in ("accepted", "rejected")],
        )
        level = level.join(contexts, "context")
        if shorter is None:
            level = level.withColumns({"p_accepted": F.lit(1 / 256), "p_rejected": F.lit(1 / 256)})
        else:
            level = level.withColumn("ending", F.expr(f"right(gram, {size - 1})")).join(shorter, "ending")
        mixed = lambda c: (F.col(c) + (F.col(f"kinds_{c}") + 1) * F.col(f"p_{c}")) / (
            F.col(f"n_{c}") + F.col(f"kinds_{c}") + 1
        )
        level = level.select("gram", mixed("accepted").alias("p_accepted"), mixed("rejected").alias("p_rejected"))
        shorter = level.withColumnRenamed("gram", "ending")
    return level.select("gram", F.ln(F.col("p_rejected") / F.col("p_accepted")).alias("ratio"))


def judge_urls(
    pages: DataFrame, url: str = "url", rules: Sequence[tuple[str, str]] = RULES, order: int = 4, salts: int = 8
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``verdict`` is allow or block: that of the longest fitting rule, else block
    if ``score`` (mean log-likelihood ratio per character of host and path,
    rejected to accepted) is above the calibrated limit. Four fifths of the
    ruled spellings train the models, the others set the limit where the shares
    of wrongly judged URLs of both kinds add up to the least. A URL without host and
    path (NULL, or no ``://``) is allowed with a NULL score, as is everything
    while the rules have no examples of both kinds. Columns of the added names
    are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "score")
    host, path = url_parts(F.col(url))
    parted = pages.withColumns({"host": host, "path": path})
    rule, ruled = matching_rule(F.col("host"), F.col("path"), rules)
    parted = parted.withColumns({"rule": rule, "_ruled": ruled, "_spelt": F.concat("host", "path")})

    spellings = parted.select(F.col("_spelt").alias("spelt"), F.col("_ruled").alias("ruled")).where("spelt != ''")
    spellings = spellings.distinct().withColumn("fold", F.pmod(F.xxhash64("spelt"), F.lit(5)))
    learns = lambda kind: F.count_if((F.col("ruled") == kind) & (F.col("fold") > 0))
    grams = _grams(spellings, order)
    counts = staged(
        grams.groupBy("gram").agg(learns("allow").alias("accepted"), learns("block").alias("rejected")), "url-grams"
    )
    # The same few grams are in every URL: salted, each is spread over several tasks.
    salted = _ratios(counts, order).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    scores = staged(
        grams.withColumn("salt", F.pmod(F.hash("spelt"), F.lit(salts)))
        .join(salted, ["gram", "salt"])
        .groupBy("spelt", "ruled", "fold")
        .agg(F.avg("ratio").alias("score")),
        "url-scores",
    )
    # Scores lie within a few units of 0, so there are some hundred steps of 0.02.
    steps = (
        scores.where("fold = 0 and ruled is not null")
        .groupBy(F.floor(F.col("score") * 50).alias("step"))
        .agg(F.count_if(F.col("ruled") == "allow").alias("good"), F.count_if(F.col("ruled") == "block").alias("bad"))
        .orderBy("step")
        .collect()
    )
    good, bad = sum(r.good for r in steps), sum(r.bad for r in steps)
    limit, least, good_below, bad_below = float("inf"), 1.0, 0, 0
    for before, r in zip([steps[0], *steps], steps) if good and bad else []:
        wrong = (good - good_below) / good + bad_below / bad  # if everything from this step on is blocked
        if wrong < least:
            limit, least = (before.step + 1 + r.step) / 100, wrong  # midway between the two steps
        good_below, bad_below = good_below + r.good, bad_below + r.bad
    judged = F.when(F.col("score") >= limit, "block").otherwise("allow")
    return (
        parted.join(scores.select(F.col("spelt").alias("_spelt"), "score"), "_spelt", "left")
        .withColumn("verdict", F.coalesce("_ruled", judged))
        .drop("_ruled", "_spelt")
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    judged = judge_urls(table(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
