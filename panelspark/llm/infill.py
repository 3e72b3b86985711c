"""Fill-in-the-middle training texts.

A text is cut in three between its units: words with the blanks before them.
The middle moves to the end behind markers, so that a model that reads from left
to right learns to fill gaps. Units are never built as strings: eight bytes of
UTF-8 are looked at in one 64-bit word, each unit's last byte gets a mark there,
and a cut is found by counting marks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text import table

MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
_BLOCK = 1 << 15  # words marked at once: their temporary arrays stay in the processor's cache


def _all(byte: int) -> np.uint64:
    """A word with this value in each of its eight bytes."""
    return np.uint64(byte * 0x0101010101010101)


_TOP, _ONE = _all(0x80), _all(1)


def _blanks(words: np.ndarray) -> np.ndarray:
    """The top bit of each byte that is a space or one of the bytes 9 to 13."""
    low = words & ~_TOP  # with seven bits a byte, no sum below reaches the next one
    control = (low + _all(0x80 - 9)) & ~(low + _all(0x80 - 14))
    space = ~((low ^ _all(0x20)) + _all(0x7F))
    return (control | space) & ~words & _TOP


def unit_marks(data: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """UTF-8 bytes as 64-bit words, with the top bit of each unit's last byte set.

    ``stops`` has the end of each text in ``data``. A unit ends before a blank
    that follows another character, and at the end of its text.
    """
    words = np.zeros(len(data) // 8 + 2, dtype="<u8")
    words.view(np.uint8)[: len(data)] = data
    marks = np.zeros(len(words) - 1, dtype="<u8")
    for k in range(0, len(marks), _BLOCK):
        blank = _blanks(words[k : k + _BLOCK + 1])
        following = (blank[:-1] >> np.uint64(8)) | (blank[1:] << np.uint64(56))
        marks[k : k + _BLOCK] = following & ~blank[:-1]
    marks.view(np.uint8)[stops[stops > 0] - 1] = 0x80
    return marks


class UnitIndex:
    """Counts units and finds their ends in marked words."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.total = np.cumsum(np.bitwise_count(marks), dtype=np.int64)

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many units end before each byte position."""
        word, shift = at >> 3, (at & 7).astype(np.uint64) * np.uint64(8)
        inside = self.marks[word]
        later = np.bitwise_count(inside >> shift).astype(np.int64)
        return self.total[word] - later

    def end(self, number: np.ndarray) -> np.ndarray:
        """Byte position after the unit of each number, counted from 1."""
        word = np.searchsorted(self.total, number)
        inside = self.marks[word]
        rest = number - self.total[word] + np.bitwise_count(inside)
        upto = (inside >> np.uint64(7)) * _ONE  # each byte: the marks up to and including it
        short = ~((upto | _TOP) - rest.astype(np.uint64) * _ONE) & _TOP
        return word * 8 + np.bitwise_count(short) + 1


def _cuts(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Units of each text, and the byte lengths of its prefix and of prefix and middle."""
    _, offsets, data = text.buffers()
    kind = np.int64 if pa.types.is_large_binary(text.type) else np.int32
    at = np.frombuffer(offsets, kind)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.empty(0, np.uint8)
    at -= at[0]
    units = UnitIndex(unit_marks(raw, at[1:]))
    before = units.before(at)
    n = np.diff(before)
    picks = np.sort([first.to_numpy() % (n + 1), second.to_numpy() % (n + 1)], axis=0)
    cut = [np.where(k > 0, units.end(np.maximum(before[:-1] + k, 1)) - at[:-1], 0) if len(raw) else k for k in picks]
    return pa.StructArray.from_arrays([pa.array(n), pa.array(cut[0]), pa.array(cut[1])], ["n", "first", "second"])


def fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    seed: str = "42",
    percent: int = 50,
    suffix_first: int = 80,
    markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """Rearranges ``percent`` percent of the texts for learning to fill gaps.

    Where a text is cut depends on ``seed`` and the document's id only, so every
    run gives the same result. Of the rearranged texts, ``suffix_first`` percent
    have the form ``spm`` (suffix, prefix, middle), the others ``psm``. All other
    texts, and those that are empty or hold a marker, stay as they are (``plain``).

    Returns ``docs`` with ``infill_text``, ``form``, ``n_units``, and
    ``prefix_chars`` and ``middle_chars`` (NULL if plain), in place of columns of
    these names. A NULL text counts as empty, a NULL id as an empty one. Repeated
    rows give repeated results.
    """
    overlaps = any(a[k:] == b[: len(a) - k] for a in markers for b in markers for k in range(1, len(a)))
    if overlaps or any(a in b for a in markers for b in markers if a is not b):
        raise ValueError("markers that overlap cannot be told apart again")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    body = F.coalesce(F.col(text), F.lit(""))
    cuts = F.arrow_udf(_cuts, "n long, first long, second long")
    cut = docs.withColumn("_cut", cuts(body.cast("binary"), draw[0], draw[1]))

    plain = (body == "") | (draw[2] % 100 >= percent)
    for marker in markers:
        plain = plain | F.contains(body, F.lit(marker))
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")

    def part(start: Column, stop: Column | None = None) -> Column:
        length = F.octet_length(body) if stop is None else stop
        return F.substring(body.cast("binary"), (start + 1).cast("int"), (length - start).cast("int")).cast("string")

    first, second = F.col("_cut.first"), F.col("_cut.second")
    prefix, middle, suffix = part(F.lit(0), first), part(first, second), part(second)
    before_prefix, before_suffix, before_middle = map(F.lit, markers)
    moved = F.when(
        F.col("form") == "spm", F.concat(before_suffix, suffix, before_prefix, prefix, before_middle, middle)
    ).otherwise(F.concat(before_prefix, prefix, before_suffix, suffix, before_middle, middle))
    is_plain = F.col("form") == "plain"
    return (
        cut.withColumn("form", form)
        .withColumns(
            {
                "infill_text": F.when(is_plain, body).otherwise(moved),
                "n_units": F.col("_cut.n"),
                "prefix_chars": F.when(~is_plain, F.char_length(prefix).cast("long")),
                "middle_chars": F.when(~is_plain, F.char_length(middle).cast("long")),
            }
        )
        .drop("_cut")
    )


def original_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    before_prefix, before_suffix, before_middle = map(F.lit, markers)
    between = lambda start, stop: F.split_part(F.split_part(output, start, F.lit(2)), stop, F.lit(1))
    middle = F.split_part(output, before_middle, F.lit(2))
    from_psm = F.concat(between(before_prefix, before_suffix), middle, between(before_suffix, before_middle))
    from_spm = F.concat(between(before_prefix, before_middle), middle, between(before_suffix, before_prefix))
    return F.when(form == "plain", output).when(form == "psm", from_psm).otherwise(from_spm)


def infill_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents prepared for learning to fill gaps, with digests of the
    outputs and of the texts rebuilt from them."""
    made = fill_in_middle(table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("infill_text", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("infill_text"), F.col("form")), 256).alias("restored_sha256"),
    )
