"""Jobs without expected-result SQL, checked against plain-Python versions of their
rules on the small table sets."""

import base64
import binascii
import csv
import json
import math
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root

HEADER16 = (
    "year,state_abbr,area_code,area_name,population,violent_crime,homicide,rape_legacy,rape_revised,"
    "robbery,aggravated_assault,property_crime,burglary,larceny,motor_vehicle_theft,caveats"
).split(",")
NUMS = ["population", "violent_crime", "homicide", "rape_legacy", "rape_revised", "robbery", "aggravated_assault",
        "property_crime", "burglary", "larceny", "motor_vehicle_theft"]
EXPORT = "year,area_name,population,violent_crime,homicide,robbery,aggravated_assault,property_crime,burglary,larceny,motor_vehicle_theft,rape_final"


def table(name, tables):
    return duckdb.sql(f"SELECT * FROM read_parquet('{data_root()}/{tables}/{name}.parquet')").fetchall()


def classify(line):
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("﻿"):
        line = line[1:]
    if line.strip() == "":
        return None
    raw = next(csv.reader([line]))
    if len(raw) == 16 and [f.strip(" ").lower() for f in raw] == HEADER16:
        return None
    if len(raw) != 16:
        return ("field_count", None)
    f = {}
    for name, v in zip(HEADER16, raw):
        v = v.strip(" ")
        f[name] = v if v != "" else None
    y = f["year"]
    if y is None or not re.fullmatch(r"[0-9]+", y) or not 1979 <= int(y) <= 2020:
        return ("bad_year", None)
    if f["area_code"] is None:
        return ("missing_area_code", None)
    if any(f[c] is not None and not re.fullmatch(r"[0-9]+", f[c]) for c in NUMS):
        return ("bad_number", None)
    return (None, f)


def expected_release(tables):
    seen = {}
    for file_name, released_at, line_no, line in table("release_lines", tables):
        seen[(file_name, line_no)] = (released_at, line)
    valid, bad = {}, {}
    for (file_name, line_no), (released_at, line) in seen.items():
        c = classify(line)
        if c is None:
            continue
        reason, f = c
        if reason:
            bad[(file_name, line_no)] = reason
        else:
            valid[(file_name, line_no)] = (released_at, f)
    return valid, bad


def decode_body(body):
    if body is None:
        return None
    b = body.strip()
    if b.startswith("{"):
        try:
            data = json.loads(b).get("data")
        except (ValueError, AttributeError):
            return None
        if not isinstance(data, str):
            return None
    elif len(b) >= 2 and b.startswith('"') and b.endswith('"'):
        data = b[1:-1]
    else:
        data = b
    data = re.sub(r"\s", "", data)
    if data == "" or len(data) % 4 or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", data):
        return None
    try:
        text = base64.b64decode(data, validate=True).decode("utf-8")
    except (binascii.Error, UnicodeDecodeError):
        return None
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
    lines = [ln for ln in lines if ln != ""]
    if not lines or lines[0] != EXPORT:
        return None
    return lines[1:]


def _num(v, kind):
    try:
        return kind(v.strip()) if kind is int else float(v)
    except ValueError:
        return None


def test_ingest_jobs_at_the_same_time_and_results_kept(spark):
    """Two runs write side by side; a result from before stays readable."""
    from concurrent.futures import ThreadPoolExecutor

    from panelspark.plans import ingest

    data = f"{data_root()}/sf0.001"
    before = ingest.ingest_release_lines(spark, data)
    rows = before.count()
    with ThreadPoolExecutor(4) as pool:
        merged = [pool.submit(lambda: ingest.apply_release_upsert(spark, data).count()) for _ in range(2)]
        valid = [pool.submit(lambda: ingest.ingest_release_lines(spark, data).count()) for _ in range(2)]
        assert {v.result() for v in valid} == {rows}
        assert len({m.result() for m in merged}) == 1
    assert before.count() == rows


def test_failed_write_leaves_the_version_before(spark, scratch):
    from pyspark.sql import functions as F

    from panelspark.session import latest, materialize

    path = f"{scratch}/versions"
    materialize(spark.range(5), path)
    with pytest.raises(Exception):
        materialize(spark.range(9).select(F.raise_error(F.lit("stop")).alias("id")), path)
    assert latest(spark, path).count() == 5
