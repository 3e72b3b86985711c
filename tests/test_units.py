"""Operators on a hand-checked nine-row panel and on edge cases."""

import base64
import json
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelspark.operators import clean as C
from panelspark.operators import scale as S
from panelspark.operators import splice as SP
from panelspark.operators import trend as TR
from panelspark.operators.rank import top_k
from panelspark.operators.reshape import pivot_periods, to_long
from panelspark.sources.payloads import EXPORT_HEADER, decode_payloads
from panelspark.spec import PanelSpec

SPEC = PanelSpec(period="period", entity="entity_code", exposure="exposure", measures=("m_a", "m_b"), entity_name="entity")

UNIT_ROWS = [
    (1, "A", "Alpha", 1000, 10, 50, 10, None, None),
    (2, "A", "Alpha", 1000, 20, 40, 20, 30, None),
    (3, "A", "Alpha", 1000, 30, 30, None, 36, "new rule, first year"),
    (1, "B", "Beta", 200, 10, 4, 5, None, None),
    (2, "B", "Beta", 250, 10, 6, 4, 6, None),
    (3, "B", "Beta", 400, 8, 8, 1, 0, None),
    (1, "C", "Gamma", 100, 1, 300, 3, None, None),
    (2, "C", "Gamma", 100, None, 2, 3, None, None),
    (1, None, None, 1300, 21, 354, 18, None, None),
]
UNIT_SCHEMA = (
    "period int, entity_code string, entity string, exposure int, m_a int, m_b int, "
    "legacy int, revised int, notes string"
)


@pytest.fixture(scope="module")
def unit(spark):
    raw = spark.createDataFrame(UNIT_ROWS, UNIT_SCHEMA)
    labelled = C.label_totals(raw, ("entity_code", "entity"))
    return C.drop_incomplete(labelled, ("period", "exposure", "m_a", "m_b"), ignore=("notes",))


def by_key(df, *cols):
    return {tuple(r[c] for c in cols[:-1]): r[cols[-1]] for r in df.collect()}


def test_cleaning_drops_incomplete_and_labels_total(unit):
    assert unit.count() == 8
    assert unit.filter("entity_code = 'TOTAL' AND entity = 'TOTAL'").count() == 1
    assert "notes" not in unit.columns


def test_overlap_factor(unit):
    f = by_key(SP.factor_overlap(unit, "entity_code", "legacy", "revised"), "entity_code", "factor")
    assert f == {("A",): pytest.approx(1.5), ("B",): pytest.approx(1.2)}


def test_all_periods_factor(unit):
    f = by_key(SP.factor_all_periods(unit, "entity_code", "legacy", "revised"), "entity_code", "factor")
    assert f[("A",)] == pytest.approx(2.2)
    assert f[("B",)] == pytest.approx(0.6)
    assert f[("C",)] == 0.0 and f[("TOTAL",)] == 0.0


def test_splice_overlap_keeps_true_zero(unit):
    spliced = SP.splice_measure(SP.with_overlap_factor(unit, "entity_code", "legacy", "revised"), "legacy", "revised", "factor", "bulk")
    got = by_key(spliced, "entity_code", "period", "bulk")
    assert [got[("A", p)] for p in (1, 2, 3)] == pytest.approx([15, 30, 36])
    assert [got[("B", p)] for p in (1, 2, 3)] == pytest.approx([6, 6, 0])
    assert got[("C", 1)] is None and got[("TOTAL", 1)] is None
    assert "legacy" not in spliced.columns and "revised" not in spliced.columns


def test_splice_as_coded(unit):
    filled = C.fill_measures(unit, ["legacy", "revised"], 0)
    spliced = SP.splice_measure(
        SP.with_all_periods_factor(filled, "entity_code", "legacy", "revised"), "legacy", "revised", "factor", "bulk", zero_is_missing=True
    )
    got = by_key(spliced, "entity_code", "period", "bulk")
    assert [got[("A", p)] for p in (1, 2, 3)] == pytest.approx([22, 30, 36])
    assert [got[("B", p)] for p in (1, 2, 3)] == pytest.approx([3, 6, 0.6])
    assert got[("C", 1)] == 0.0


def test_per_capita_and_max_norm(unit):
    p1 = unit.filter("period = 1 AND entity_code != 'TOTAL'")
    rates = S.per_capita(p1, SPEC)
    assert by_key(rates, "entity_code", "m_a") == {("A",): 0.01, ("B",): 0.05, ("C",): 0.01}
    assert by_key(rates, "entity_code", "m_b") == {("A",): 0.05, ("B",): 0.02, ("C",): 3.0}
    mn = S.max_norm(p1, ("exposure", "m_a", "m_b"), keep=("entity_code",))
    assert by_key(mn, "entity_code", "m_b") == {("A",): 0.05, ("B",): 0.02, ("C",): 1.0}


def test_zscore_period_one(unit):
    p = C.entity_rows(unit, SPEC)
    z = S.zscore(p, ("m_a",), group=("period",), keep=("entity_code",)).filter("period = 1")
    got = by_key(z, "entity_code", "m_a")
    assert got[("A",)] == pytest.approx(0.577350, abs=1e-6)
    assert got[("B",)] == pytest.approx(0.577350, abs=1e-6)
    assert got[("C",)] == pytest.approx(-1.154701, abs=1e-6)


def test_top_k_tie_break(unit):
    p1 = C.entity_rows(unit, SPEC).filter("period = 1")
    by_count = top_k(to_long(p1, ("period", "entity_code"), ("m_a",)), ("period", "measure"), "value", ("entity_code",), k=1)
    assert [r.entity_code for r in by_count.collect()] == ["A"]
    by_rate = top_k(
        to_long(S.per_capita(p1, SPEC), ("period", "entity_code"), ("m_a",)), ("period", "measure"), "value", ("entity_code",), k=1
    )
    assert [r.entity_code for r in by_rate.collect()] == ["B"]


def test_max_norm_edge_rows(spark):
    df = spark.createDataFrame([(1, 0, 0, 0), (2, 2, -8, 4)], "k int, a int, b int, c int")
    got = {r.k: (r.a, r.b, r.c) for r in S.max_norm(df, ("a", "b", "c"), keep=("k",)).collect()}
    assert got == {1: (0.0, 0.0, 0.0), 2: (0.25, -1.0, 0.5)}


def test_zero_exposure_gives_null_rate(spark):
    df = spark.createDataFrame([(1, "A", 0, 5, 1)], "period int, entity_code string, exposure int, m_a int, m_b int")
    r = S.per_capita(df, SPEC).first()
    assert r.m_a is None and r.m_b is None


def test_zscore_constant_and_single(spark):
    df = spark.createDataFrame([(1, "A", 5), (1, "B", 5), (2, "C", 9)], "period int, entity_code string, m int")
    got = by_key(S.zscore(df, ("m",), group=("period",), keep=("entity_code",)), "entity_code", "m")
    assert got == {("A",): 0.0, ("B",): 0.0, ("C",): 0.0}


def _series_long(spark, values, periods):
    rows = [(e, m, p, None if v is None else float(v)) for (e, m), vs in values.items() for p, v in zip(periods, vs)]
    return spark.createDataFrame(rows, "entity string, measure string, period int, value double")


def _b64(text):
    return base64.b64encode(text.encode()).decode()


def test_decode_payload_forms(spark):
    header = ",".join(EXPORT_HEADER)
    csv = header + '\r\n2001,"Alpha, Town of",100,1,0,1,0,5,2,3,0,1.5\r\n2002,"""Old"" Beta",n/a,2,0,1,1,6,2,4,0,\r\n'
    # Made-up fetch bodies: the three good encodings and several bad ones.
    bodies = [
        (1, json.dumps({"bytes_read": 10, "data": _b64(csv)})),
        (2, '"' + _b64(csv) + '"\n'),
        (3, "\n".join(_b64(csv)[i : i + 76] for i in range(0, len(_b64(csv)), 76))),
        (4, _b64(csv)[:-3]),
        (5, '{"error_code": "RESOURCE_DOES_NOT_EXIST"}'),
        (6, "<html><body>502</body></html>"),
        (7, ""),
        (8, None),
        (9, _b64("wrong,header\n1,2\n")),
    ]
    df = spark.createDataFrame(bodies, "payload_id bigint, body string")
    out = decode_payloads(df).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r.payload_id, []).append(r)
    for pid in (1, 2, 3):
        rows = sorted(by_id[pid], key=lambda r: r.row_no)
        assert [r.row_no for r in rows] == [1, 2]
        assert rows[0].area_name == "Alpha, Town of" and rows[0].rape_final == 1.5 and rows[0].year == 2001
        assert rows[1].area_name == '"Old" Beta' and rows[1].population is None and rows[1].rape_final is None
    for pid in (4, 5, 6, 7, 8, 9):
        assert len(by_id[pid]) == 1 and by_id[pid][0].row_no is None and by_id[pid][0].year is None


def test_pivot_undoes_unpivot(spark):
    df = spark.createDataFrame([("A", 1, 1.0), ("A", 2, None), ("B", 1, 3.0)], "e string, year int, value double")
    wide = pivot_periods(df, ("e",), "year", (1, 2))
    long = to_long(wide, ("e",), ("y1", "y2"), measure="col").filter(F.col("value").isNotNull())
    assert sorted(map(tuple, long.collect())) == [("A", "y1", 1.0), ("B", "y1", 3.0)]


def test_gaps_between_first_and_last(spark):
    df = spark.createDataFrame([("A", 1), ("A", 4), ("A", 2), ("B", 7)], "e string, year int")
    assert sorted(map(tuple, TR.period_gaps(df, "e", "year").collect())) == [("A", 3)]


def test_no_nan_leaks(spark):
    df = spark.createDataFrame([(1, "A", 0, 0)], "period int, entity_code string, exposure int, m_a int")
    r = S.per_capita(df, SPEC.with_measures(("m_a",))).first()
    assert r.m_a is None or not math.isnan(r.m_a)


def test_spread_rank_equals_window_with_a_hot_tie(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from panelspark.operators import rank as R

    rows = [(i % 2, 0 if i % 3 else i % 50, i) for i in range(3000)] + [(0, None, 9999)]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    window = Window.partitionBy("g").orderBy(F.desc("v"))
    expected = df.where("v is not null").withColumn("rank", F.rank().over(window)).collect()
    got = R.spread_rank(df, ("g",), "v", ("id",)).select("g", "v", "id", "rank").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_header_only_payload_has_no_rows(spark):
    import base64

    from panelspark.sources.payloads import EXPORT_HEADER, decode_payloads

    body = lambda text: base64.b64encode(text.encode()).decode()
    header = ",".join(EXPORT_HEADER) + "\n"
    df = spark.createDataFrame([(1, body(header)), (2, "{}"), (3, body(header + "2000,A,1,1,1,1,1,1,1,1,1,1.5\n"))], "payload_id long, body string")
    assert [(r.payload_id, r.row_no) for r in decode_payloads(df).orderBy("payload_id").collect()] == [(2, None), (3, 1)]


def test_top_entities_and_top_lists(unit):
    from panelspark.operators import rank as R

    top = R.top_entities(unit, SPEC, 1, "m_a", k=3)
    assert [r.entity_code for r in top.collect()] == ["A", "B", "C"]
    by_count = R.top_by_count(unit, SPEC, (1,), ("m_a",), k=1).collect()
    by_rate = R.top_by_rate(unit, SPEC, (1,), ("m_a",), k=1).collect()
    assert [r.entity_code for r in by_count] == ["A"] and [r.entity_code for r in by_rate] == ["B"]
    moved = {r.entity_code: r.status for r in R.top_turnover(unit, SPEC, 1, 3, ("m_a",), k=1, by="rate").collect()}
    assert moved == {"B": "left", "A": "entered"}


def test_rank_by_zscore_shares_ties(unit):
    from panelspark.operators.rank import rank_by_zscore

    got = {r.entity_code: r.rank for r in rank_by_zscore(unit, SPEC, ("m_a",), periods=(1,)).collect()}
    assert got == {"A": 1, "B": 1, "C": 3}


def test_align_panels_on_keys(unit):
    rates = S.per_capita(unit, SPEC)
    aligned = SP.align_panels(unit.select("period", "entity_code", "m_a"), rates.select("period", "entity_code", "m_a"), ("period", "entity_code"))
    assert aligned.count() == 8 and {"m_a", "m_a_right"} <= set(aligned.columns)


def test_pivot_series_and_label(spark, unit):
    from panelspark.operators.reshape import pivot_series, series_key

    long = series_key(to_long(C.entity_rows(unit, SPEC), ("period", "entity_code"), ("m_a",)), "entity_code")
    wide = {r.period: r for r in pivot_series(long, "period", "series", ("A_m_a", "B_m_a", "C_m_a")).collect()}
    assert wide[1].A_m_a == 10.0 and wide[2].C_m_a is None and wide[3].B_m_a == 8.0


def test_normalize_panel_methods(unit):
    assert S.normalize_panel(unit, SPEC).columns == S.per_capita(unit, SPEC).columns
    mn = S.normalize_panel(unit, SPEC, method="max_norm").filter("period = 1 AND entity_code = 'C'").first()
    assert mn.m_b == 1.0


def test_feature_vectors_round_trip(spark):
    df = spark.createDataFrame([(1, 0.5, 2.0, 3.0), (2, 1.0, None, 4.0)], "k int, a double, b double, c double")
    packed = S.assemble_features(df, ("a", "b", "c"), keep=("k",))
    vec = S.to_ml_vector(packed)
    assert dict(vec.dtypes)["features"] == "vector"
    back = {r.k: (r.a, r.b, r.c) for r in S.expand_features(vec.filter("k = 1"), "features", ("a", "b", "c"), keep=("k",)).collect()}
    assert back == {1: (0.5, 2.0, 3.0)}
    assert vec.filter("k = 2").first().features is None
    arrays = {r.k: (r.a, r.b, r.c) for r in S.expand_features(packed, "features", ("a", "b", "c"), keep=("k",)).collect()}
    assert arrays == {1: (0.5, 2.0, 3.0), 2: (1.0, None, 4.0)}


def test_zscore_matches_ml_standard_scaler(spark):
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from panelspark.plans.panel import areas, prepared
    from panelspark.spec import MEASURES
    from tests.conftest import data_root

    panel = areas(prepared(spark, f"{data_root()}/sf0.001")).filter("year = 2020").dropna()
    ours = {r.area_code: [r[m] for m in MEASURES] for r in S.zscore(panel, MEASURES, group=("year",), keep=("area_code",)).collect()}
    vec = VectorAssembler(inputCols=list(MEASURES), outputCol="v").transform(panel)
    model = StandardScaler(inputCol="v", outputCol="z", withMean=True, withStd=True).fit(vec)
    for r in model.transform(vec).select("area_code", vector_to_array("z").alias("z")).collect():
        assert ours[r.area_code] == pytest.approx(list(r.z), abs=1e-9)


def test_exact_percentiles_of_large_groups_with_ties(spark):
    from panelspark.operators.rank import exact_percentiles

    rng = np.random.default_rng(5)
    groups = {0: rng.random(3000), 1: np.r_[np.zeros(2000), rng.integers(0, 9, 1001)].astype(float), 2: np.array([4.0])}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs] + [(0, None)], "g int, v double")
    qs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    for accuracy in (100, 10_000):
        got = exact_percentiles(df, ("g",), "v", qs, accuracy)
        assert "rangepartitioning" not in got._jdf.queryExecution().toString()
        for r in got.collect():
            assert r.n == len(groups[r.g])
            assert [r.p50, r.p90, r.p99] == pytest.approx(list(np.quantile(groups[r.g], list(qs.values()))), abs=1e-12)


def test_spread_rank_moves_rows_once_and_follows_ties_across_partitions(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from panelspark.operators import rank as R

    nan = float("nan")
    values = [0.0] * 900 + [nan] * 5 + [float(i // 3) for i in range(300)]
    rows = [(g, v, i) for g in (None, "a", "b") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, v double, id int").repartition(5)
    for descending in (True, False):
        window = Window.partitionBy("g").orderBy(F.desc("v") if descending else F.asc("v"))
        expected = df.withColumn("rank", F.rank().over(window)).select("g", "id", "rank").collect()
        got = R.spread_rank(df, ("g",), "v", ("id",), descending=descending)
        assert "hashpartitioning(g" not in got._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
        assert sorted(map(str, got.select("g", "id", "rank").collect())) == sorted(map(str, expected))


def test_blank_beaten_keeps_all_that_can_be_in_the_top(spark):
    from panelspark.operators import rank as R

    rows = [(i % 3 or None, i, float(i * 7919 % 5003), None if i % 5 else 1.0) for i in range(30_000)]
    df = spark.createDataFrame(rows, "g int, id int, v double, w double").coalesce(1)
    kept = R.blank_beaten(df, ("g",), ("v", "w"), k=4)
    assert kept.count() == len(rows) and kept.where("w = 1").count() == len(rows) // 5  # ties stay
    assert kept.where("v is not null").count() < len(rows) // 2
    top = lambda d: sorted(map(str, R.top_k(d, ("g",), "v", ("id",), k=4).select("g", "id", "v", "rank").collect()))
    assert top(kept) == top(df)


def test_pivot_of_few_values_holds_no_single_cells(spark):
    from panelspark.operators.reshape import pivot_values

    rows = [(1, "a", 1.0), (1, "b", None), (1, "b", 2.0), (2, "x", 3.0), (None, "a", 4.0), (3, None, 5.0)]
    df = spark.createDataFrame(rows, "k int, c string, v double")
    wide = pivot_values(df, ("k",), "c", ["a", "b"], "v")
    assert sorted(map(str, wide.collect())) == sorted(map(str, df.groupBy("k").pivot("c", ["a", "b"]).agg({"v": "max"}).collect()))
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    assert "pivotfirst" not in plan and plan.count("Aggregate") == 1
