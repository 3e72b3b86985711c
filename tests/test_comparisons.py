"""Jobs that compare areas, years and versions, against brute force and rows worked out by hand."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark.operators.audit import changed_values
from panelspark.operators.cluster import similar_groups
from panelspark.operators.gaps import interpolate_gaps
from panelspark.operators.match import nearest_candidate
from panelspark.operators.turning import turning_points
from tests.helpers import assert_same_rows, rows


def split_errors(x, y, least):
    """Error of two separate lines for every split, by direct fits."""
    def error(a, b):
        return float(((b - np.polyval(np.polyfit(a, b, 1), a)) ** 2).sum())

    return {k: error(x[:k], y[:k]) + error(x[k:], y[k:]) for k in range(least, len(x) - least + 1)}


def test_turning_points_are_the_best_split(spark):
    rng = np.random.default_rng(3)
    series = {"noise": rng.normal(size=30), "tent": np.r_[np.arange(12.0), 11 - np.arange(1.0, 14)] + rng.normal(size=25) / 9}
    series |= {"large": 1e6 + rng.normal(size=42), "flat": np.full(11, 0.1), "short": rng.normal(size=9), "least": rng.normal(size=10)}
    data = [(k, 1979 + 2 * i, float(v)) for k, values in series.items() for i, v in enumerate(values)]
    df = spark.createDataFrame([*data, ("flat", 1900, None), ("none", 1990, None)], "area string, year int, value double")
    got = {r.area: r for r in turning_points(df.repartition(5), ["area"]).collect()}
    assert set(got) == {"noise", "tent", "large", "flat", "least"}
    assert tuple(got.pop("flat"))[1:] == (11, None, None, None, None)
    for k, r in got.items():
        x, y = 1979.0 + 2 * np.arange(len(series[k])), series[k]
        errors = split_errors(x - x.mean(), y - y.mean(), 5)
        best = min(errors, key=errors.get)
        assert (r.n_years, r.turning_year) == (len(y), 1979 + 2 * (best - 1))
        assert r.slope_before == pytest.approx(np.polyfit(x[:best] - x[0], y[:best], 1)[0], rel=1e-6)
        assert r.slope_after == pytest.approx(np.polyfit(x[best:] - x[0], y[best:], 1)[0], rel=1e-6)
        single = float(((y - np.polyval(np.polyfit(x - x[0], y, 1), x - x[0])) ** 2).sum())
        assert r.error_ratio == pytest.approx(errors[best] / single, rel=1e-6)


def test_equally_good_splits_give_the_earliest(spark):
    # Mirrored around its middle, so splits come in pairs of equal error.
    y = [0.0, 1.0, 0.0, 1.0, 0.0, 5.0, 5.0, 0.0, 1.0, 0.0, 1.0, 0.0]
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(y)], "area string, year int, value double")
    errors = split_errors(np.arange(12.0), np.array(y), 5)
    assert errors[5] == pytest.approx(errors[7]) and errors[5] < errors[6]
    assert turning_points(df, ["area"]).first().turning_year == 4


def test_gaps_lie_on_the_line_between_their_neighbours(spark):
    data = [("a", 2000, "X", 10, 1.0), ("a", 2004, "Y", 30, None), ("a", 2005, "Y", 31, 2.0), ("a", 2007, "Z", 31, 4.0), ("b", 1990, None, 5, 5.0)]
    df = spark.createDataFrame(data, "area string, year int, state string, n long, x double")
    got = interpolate_gaps(df, "area", ["n", "x"], carry=["state"])
    assert got.columns == ["year", "area", "state", "imputed", "n", "x"]
    assert rows(got.collect()) == rows(
        [
            (2000, "a", "X", False, 10.0, 1.0), (2001, "a", "X", True, 15.0, None), (2002, "a", "X", True, 20.0, None),
            (2003, "a", "X", True, 25.0, None), (2004, "a", "Y", False, 30.0, None), (2005, "a", "Y", False, 31.0, 2.0),
            (2006, "a", "Y", True, 31.0, 3.0), (2007, "a", "Z", False, 31.0, 4.0), (1990, "b", None, False, 5.0, 5.0),
        ]
    )


def test_nearest_candidate_equals_comparing_all(spark):
    rng = np.random.default_rng(5)
    offers = pd.DataFrame({"name": rng.choice(["x", "y", "z"], 300, p=[0.8, 0.1, 0.1]), "size": rng.integers(0, 120, 300), "code": [f"c{i:03d}" for i in range(300)]})
    asks = pd.DataFrame({"id": range(200), "name": rng.choice(["x", "y", "w"], 200), "size": rng.integers(-5, 130, 200)})
    asks["name"] = asks["name"].astype(object).where(asks["id"] % 20 != 3, None)
    want = []
    for id_, name, size in asks.itertuples(index=False):
        found = offers[offers["name"] == name]
        best = min(zip((found["size"] - size).abs(), found["code"], found["size"]), default=(0, None, None))
        want.append((id_, name, size, len(found), best[1], best[2]))
    left = spark.createDataFrame([*asks.astype(object).itertuples(index=False, name=None), (900, "x", None), (901, "x", None)], "id long, name string, size long")
    right = spark.createDataFrame(offers[["code", "size", "name"]].astype(object).to_numpy().tolist(), "code string, size long, name string")
    got = nearest_candidate(left, right, ["name"], "size", "code")
    assert got.columns == ["id", "name", "size", "n_candidates", "code", "nearest_size"]
    assert_same_rows(rows(got.collect()), rows([*want, (900, "x", None, 0, None, None), (901, "x", None, 0, None, None)]))


def test_changed_values(spark):
    schema = "k int, a long, b double"
    old = spark.createDataFrame([(1, 5, 1.0), (2, None, None), (3, 7, 2.0), (4, 1, 1.0)], schema)
    new = spark.createDataFrame([(1, 6, 1.0 + 1e-12), (2, None, 3.0), (4, 1, 1.0 + 1e-8), (5, None, 0.0)], schema)
    got = changed_values(old, new, ["k"], exact=["a"], close=["b"])
    want = [(1, "a", 5.0, 6.0), (2, "b", None, 3.0), (3, "a", 7.0, None), (3, "b", 2.0, None), (4, "b", 1.0, 1.0 + 1e-8), (5, "b", None, 0.0)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def error_of(points, groups):
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in np.unique(groups))


def lowest_error(points, k, tries=200):
    """The best of many independent solutions."""
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(tries):
        centres = points[rng.integers(len(points))][None]
        while len(centres) < k:
            far = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.concatenate([centres, points[rng.choice(len(points), p=far / far.sum())][None]])
        for _ in range(40):
            groups = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[groups == g].mean(axis=0) if (groups == g).any() else centres[g] for g in range(k)])
        best = min(best, error_of(points, groups))
    return best


def test_groups_of_few_or_equal_points(spark):
    schema = "id long, x array<double>"
    run = lambda data, k: [r.group for r in similar_groups(spark.createDataFrame(data, schema), "id", "x", k).orderBy("id").collect()]
    assert run([], 3) == []
    assert run([(i, [1.0, 2.0]) for i in range(5)], 3) == [1] * 5 or len(set(run([(i, [1.0, 2.0]) for i in range(5)], 3))) == 1
    apart = run([(i, [float(i % 4), 0.0]) for i in range(40)], 4)
    assert len(set(apart)) == 4 and all(apart[i] == apart[i % 4] for i in range(40))
