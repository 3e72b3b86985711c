"""Splitting delivered CSV text into fields inside the JVM.

``from_csv`` parses RFC 4180 quoting (doubled quotes, quoted commas). The field
count is taken separately: with every quoted span removed, the remaining commas
are exactly the field separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_fields(line: Column, n: int) -> Column:
    """Parses a CSV line into a struct of ``n`` string fields ``f0..f{n-1}``."""
    schema = ", ".join(f"f{i} STRING" for i in range(n))
    return F.from_csv(line, schema, _OPTIONS)


def with_fields(df, line: str, n: int):
    """Adds ``f0..f{n-1}``, the CSV fields of column ``line``, parsing each line once.

    Reading several fields of one ``from_csv`` result lets the optimizer
    rewrite it into one pruned parse per field; expanding the parsed struct
    with ``inline`` evaluates the parser once per row.
    """
    return df.select("*", F.inline(F.array(csv_fields(F.col(line), n))))


def field_count(line: Column) -> Column:
    """Number of CSV fields in a line, quoted commas not counted."""
    return F.size(F.split(F.regexp_replace(line, '"[^"]*"', ""), ",", -1))


def blank_to_null(c: Column) -> Column:
    """Trims spaces; an empty result becomes NULL."""
    t = F.trim(c)
    return F.when(t != "", t)


def digits_only(c: Column) -> Column:
    return c.rlike("^[0-9]+$")


def strip_line_end(line: Column) -> Column:
    """Drops one trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, "\r$", ""), "^\ufeff", "")
