"""Export payloads: base64-encoded CSV files fetched from a file store.

A body is a JSON object with a ``data`` field, a quoted base64 string, or bare
base64 broken into lines. Decoding is strict; anything that is not valid
padded base64 of UTF-8 text with the expected header is a bad payload and
yields one row holding only its id. All steps are Spark functions on one row,
so a payload never leaves its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.sources.text import field_count, with_fields

# The header line of an exported panel file.
EXPORT_HEADER = (
    "year",
    "area_name",
    "population",
    "violent_crime",
    "homicide",
    "robbery",
    "aggravated_assault",
    "property_crime",
    "burglary",
    "larceny",
    "motor_vehicle_theft",
    "rape_final",
)

_TYPES = {"year": "int", "area_name": "string", "rape_final": "double"}

_BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def payload_text(body) -> F.Column:
    """The decoded CSV text of a body, or NULL when it cannot be decoded."""
    b = F.regexp_replace(body, r"^\s+|\s+$", "")
    quoted = b.startswith('"') & b.endswith('"') & (F.length(b) >= 2)
    inner = F.when(b.startswith("{"), F.get_json_object(b, "$.data")).when(
        quoted, b.substr(F.lit(2), F.length(b) - 2)
    ).otherwise(b)
    compact = F.regexp_replace(inner, r"\s", "")
    raw = F.when((compact != "") & compact.rlike(_BASE64), F.unbase64(compact))
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode_payloads(payloads: DataFrame, id_col: str = "payload_id", body: str = "body") -> DataFrame:
    """One typed row per data line of each payload; one id-only row per bad payload."""
    n = len(EXPORT_HEADER)
    text = payload_text(F.col(body))
    lines = F.filter(
        F.transform(F.split(text, "\n"), lambda s: F.regexp_replace(s, "\r$", "")),
        lambda s: s != "",
    )
    staged = payloads.select(F.col(id_col).alias("payload_id"), lines.alias("_lines"))
    good = F.element_at(F.col("_lines"), 1) == F.lit(",".join(EXPORT_HEADER))
    data = F.when(good & (F.size("_lines") > 1), F.slice(F.col("_lines"), 2, F.size("_lines") - 1))
    # A payload with a header alone is good and has no rows.
    staged = staged.filter(~F.coalesce(good & (F.size("_lines") == 1), F.lit(False)))
    exploded = staged.select("payload_id", F.posexplode_outer(data).alias("_pos", "_line"))
    withp = with_fields(exploded, "_line", n)
    keep = F.col("_line").isNull() | (field_count(F.col("_line")) == n)
    cols = []
    for i, name in enumerate(EXPORT_HEADER):
        raw = F.col(f"f{i}")
        t = _TYPES.get(name, "bigint")
        cols.append((F.when(raw != "", raw) if t == "string" else raw.try_cast(t)).alias(name))
    return withp.filter(keep).select("payload_id", (F.col("_pos") + 1).cast("int").alias("row_no"), *cols)
