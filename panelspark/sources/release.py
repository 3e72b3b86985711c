"""Revision files delivered as CSV lines: parsing, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.audit import first_failed_rule
from panelspark.sources.text import blank_to_null, digits_only, field_count, strip_line_end, with_fields
from panelspark.spec import COUNTS, LEGACY, REVISED

# The header of a revision file: the field names in file order.
RELEASE_HEADER = (
    "year",
    "state_abbr",
    "area_code",
    "area_name",
    "population",
    "violent_crime",
    "homicide",
    "rape_legacy",
    "rape_revised",
    "robbery",
    "aggravated_assault",
    "property_crime",
    "burglary",
    "larceny",
    "motor_vehicle_theft",
    "caveats",
)

# Numeric fields: population and the ten counts.
NUMBERS = ("population", COUNTS[0], COUNTS[1], LEGACY, REVISED, *COUNTS[2:])

RELEASE_COLUMNS = (
    "file_name",
    "line_no",
    "released_at",
    "year",
    "state_abbr",
    "area_code",
    "area_name",
    *NUMBERS,
    "caveats",
)


def classify_release_lines(lines: DataFrame, dedupe: bool = True) -> DataFrame:
    """Parses every line of every file once; blank and header lines are dropped.

    Output: ``file_name, line_no, released_at, line``, the typed fields, and
    ``reason`` (NULL for a valid line, else the first check it fails:
    field_count, bad_year, missing_area_code, bad_number). A line delivered
    twice under the same file and number counts once; ``dedupe=False`` leaves
    the copies in (a stream, where copies cannot change a merge result and
    de-duplicating would keep every line ever seen in state).
    """
    n = len(RELEASE_HEADER)
    rows = lines.dropDuplicates(["file_name", "line_no"]) if dedupe else lines
    staged = rows.select("file_name", "line_no", "released_at", "line", F.inline(F.array(F.struct(strip_line_end(F.col("line")).alias("_text")))))
    staged = with_fields(staged.filter(F.trim("_text") != ""), "_text", n).withColumn("_n", field_count(F.col("_text")))
    header = F.array(*[F.lower(F.trim(F.col(f"f{i}"))) for i in range(n)])
    staged = staged.filter(~((F.col("_n") == n) & (header == F.array(*[F.lit(h) for h in RELEASE_HEADER]))))
    fields = {name: blank_to_null(F.col(f"f{i}")) for i, name in enumerate(RELEASE_HEADER)}
    bad_number = F.lit(False)
    for c in NUMBERS:
        bad_number = bad_number | (fields[c].isNotNull() & ~digits_only(fields[c]))
    year_ok = digits_only(fields["year"]) & fields["year"].try_cast("int").between(1979, 2020)
    reason = first_failed_rule(
        [
            ("field_count", F.col("_n") != n),
            ("bad_year", ~F.coalesce(year_ok, F.lit(False))),
            ("missing_area_code", fields["area_code"].isNull()),
            ("bad_number", bad_number),
        ]
    )
    typed = [
        fields["year"].try_cast("int").alias("year"),
        fields["state_abbr"].alias("state_abbr"),
        fields["area_code"].alias("area_code"),
        fields["area_name"].alias("area_name"),
        *[fields[c].try_cast("bigint").alias(c) for c in NUMBERS],
        fields["caveats"].alias("caveats"),
    ]
    return staged.select("file_name", "line_no", "released_at", "line", *typed, reason.alias("reason"))


def valid_release_rows(classified: DataFrame) -> DataFrame:
    """The valid lines as typed estimate rows."""
    return classified.filter(F.col("reason").isNull()).select(*RELEASE_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """The invalid lines with their reason."""
    return classified.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
