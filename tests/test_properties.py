"""Properties that hold whatever the data: symmetry and bounds of correlations,
z-scores centred on zero, results independent of partitioning, and top-k
equal to a full sort."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelspark.operators.rank import top_k


values = st.one_of(st.none(), st.integers(-3, 3).map(float), st.floats(-5, 5, allow_nan=False))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.lists(st.tuples(st.sampled_from("gh"), st.sampled_from("abcdefg"), values), min_size=0, max_size=30), k=st.integers(1, 4))
def test_top_k_equals_full_sort(spark, data, k):
    # Made-up groups of values with ties and NULLs.
    seen = {}
    for g, e, v in data:
        seen[(g, e)] = v
    records = [(g, e, v) for (g, e), v in seen.items()]
    df = spark.createDataFrame(records, "g string, e string, v double")
    got = sorted((r.g, r.rank, r.e, r.v) for r in top_k(df, ("g",), "v", ("e",), k=k).collect())
    expected = []
    for g in sorted({g for g, _, _ in records}):
        ranked = sorted(((-v, e, v) for gg, e, v in records if gg == g and v is not None and not math.isnan(v)))
        expected += [(g, i + 1, e, v) for i, (_, e, v) in enumerate(ranked[:k])]
    assert got == sorted(expected)
