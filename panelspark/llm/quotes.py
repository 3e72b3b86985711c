"""Conversations rebuilt from quoted replies.

Mails and forum posts quote what they answer, line by line behind ``>``, often
only in part or between the lines of the answer. So the hashes of all quoted
passages, at every level of quoting, are looked up among those of the messages
themselves. Following the links upwards gives each message its conversation and
depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.text import let, staged

# Lines end at \n alone; a quoted one starts with ``>``, blanks before it allowed.
_QUOTED_LINE = r"(?md)^[^\S\n]*>.*\n?"


def _level(line: Column) -> Column:
    """How many ``>`` a line without blanks starts with."""
    return F.char_length(line) - F.char_length(F.ltrim(line, F.lit(">")))


def _level_passages(lines: Column, level: Column) -> Column:
    """Hashes of what ``lines`` hold at one level of quoting.

    ``whole`` ones are of all from this level on, as the message quoted had it;
    the others of its own lines: together, by paragraph and one by one.
    """
    whole = F.array_join(
        F.transform(F.filter(lines, lambda x: _level(x) >= level), lambda x: F.substr(x, level + 1)), ""
    )
    own = F.array_join(
        F.transform(lines, lambda x: F.when(_level(x) == level, F.substr(x, level + 1)).otherwise("")), "\n"
    )
    parts = let(own, lambda x: F.concat(F.array(x), F.split(x, "\n\n+"), F.split(x, "\n")))
    parts = F.array_distinct(F.transform(parts, lambda x: F.translate(x, "\n", "")))

    def hashed(texts: Column, is_whole: bool) -> Column:
        return F.transform(
            F.filter(texts, lambda x: x != ""),
            lambda x: F.struct(
                level.alias("level"), F.lit(is_whole).alias("whole"), F.xxhash64(x, F.lit(is_whole)).alias("hash")
            ),
        )

    return F.concat(hashed(F.array(whole), True), hashed(parts, False))


def _passages(text: Column) -> Column:
    """All passages of a text without case and blanks; level 0 quotes nothing."""
    lines = F.split(F.lower(F.regexp_replace(text, r"[^\S\n]+", "")), "\n")
    return let(
        lines,
        lambda x: F.flatten(
            F.transform(
                F.array_distinct(F.transform(x, _level)),
                lambda level: _level_passages(x, level),
            )
        ),
    )


def _own(text: Column) -> Column:
    """The lines that quote nothing."""
    return F.regexp_replace(text, _QUOTED_LINE, "")


def linked_conversations(messages: DataFrame) -> DataFrame:
    """Messages with their quotes removed, placed in the order of replies.

    ``messages`` has ``message_id`` (ascending in time) and ``text``; other
    columns are kept. Adds ``parent_id`` (the earlier message that this one
    quotes), ``conversation_id`` (the message at the top), ``depth`` (replies
    above this one) and ``own_text`` (the lines that quote nothing); columns of
    these names are replaced. Sorted by ``depth`` and ``message_id``, a
    conversation reads from start to end.

    The parent is the message of the shallowest quote that is known, in whole or
    by a paragraph or line, so a reply to a missing message goes below the one
    that this quoted. Of several passages the rarest decides, and one that many
    messages have counts only if no other is known. Messages of equal text are
    one original, the earliest. A message that quotes nothing known starts a
    conversation; so does one without text or id.
    Rows that repeat an id are one message and come out as often as they came.
    """
    added = ["parent_id", "conversation_id", "depth", "own_text"]
    passages = staged(
        messages.where("message_id is not null and text is not null")
        .select("message_id", F.explode(_passages(F.col("text"))).alias("passage"))
        .select("message_id", "passage.*"),
        "quote-passages",
    )
    # One row per hash, so that a phrase said by thousands links like any other.
    originals = (
        passages.where("level = 0")
        .groupBy("hash")
        .agg(
            F.min("message_id").alias("original"),
            F.count("*").alias("n"),
            (~F.first("whole") & (F.min("message_id") < F.max("message_id"))).alias("vague"),
        )
    )
    parents = (
        passages.where("level > 0")
        .join(originals, "hash")
        .where("original < message_id")
        .groupBy("message_id")
        .agg(F.min(F.struct("vague", "level", (~F.col("whole")).alias("part"), "n", "original")).alias("link"))
    )
    parents = staged(parents.select("message_id", F.col("link.original").alias("parent_id")), "quote-links")

    # Each round doubles how far up a message sees, until all see the top.
    tops = parents.select("message_id", F.col("parent_id").alias("top"), F.lit(1).alias("depth"))
    moving = not tops.isEmpty()
    while moving:
        higher = tops.select(F.col("message_id").alias("top"), F.col("top").alias("_top"), F.col("depth").alias("_depth"))
        seen = staged(tops.join(higher, "top", "left"), "quote-tops")
        moving = not seen.where("_top is not null").isEmpty()
        tops = seen.select(
            "message_id",
            F.coalesce("_top", "top").alias("top"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
        )
    placed = parents.join(tops, "message_id")
    rest = [c for c in messages.columns if c not in added]
    # Without the quotes a text is short: where only that is asked for, only that is shuffled.
    own = F.btrim(_own(F.col("text")), F.lit(" \n\r\t"))
    return (
        messages.select(*rest, own.alias("own_text"))
        .join(placed, "message_id", "left")
        .select(
            *rest,
            "parent_id",
            F.coalesce("top", "message_id").alias("conversation_id"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            "own_text",
        )
    )
