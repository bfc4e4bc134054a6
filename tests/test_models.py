"""Tree models and the exact stump on small hand-built rows."""

from __future__ import annotations

import random

import pytest

from weekcast.operators.models import fit_forest, fit_tree, importances, predict, stump


def _step(spark, xs):
    return spark.createDataFrame([(i, float(x), 2.0 if x < 20 else 8.0) for i, x in enumerate(xs)],
                                 "id long, x double, y double")


def test_tree_finds_the_step(spark):
    df = _step(spark, range(40))
    model = fit_tree(df, ["x"], "y", max_depth=5, max_bins=64)
    preds = {r["id"]: r["demand"] for r in predict(model, df, ["x"], "id").collect()}
    assert {round(p, 9) for p in preds.values()} == {2.0, 8.0}
    imp = importances(spark, model, ["x"]).collect()
    assert imp[0]["importance"] == pytest.approx(1.0)


def test_no_split_when_leaves_would_be_too_small(spark):
    df = _step(spark, range(11, 30))
    model = fit_tree(df, ["x"], "y", max_depth=5, max_bins=64, min_rows=10)
    preds = {round(r["demand"], 9) for r in predict(model, df, ["x"], "id").collect()}
    assert preds == {round(98 / 19, 9)}
    assert importances(spark, model, ["x"]).collect()[0]["importance"] == 0.0


def test_default_tree_is_deep_and_keeps_ten_lines_per_leaf(spark):
    rng = random.Random(5)
    # Each doubling of x has its own level, so the tree grows on one side only.
    rows = [(i, float(2 ** (i // 12)), float(3 ** (i // 12) + rng.random())) for i in range(240)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    model = fit_tree(df, ["x"], "y")
    leaves = predict(model, df, ["x"], "id").groupBy("demand").count().collect()
    assert model.depth > 8 and min(leaf["count"] for leaf in leaves) >= 10
    assert model.getMaxDepth() == 30 and model.getMaxBins() == 256


def test_forest_predictions_within_label_range(spark):
    rng = random.Random(3)
    rows = [(i, float(rng.randint(0, 9)), float(rng.randint(0, 50))) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    model = fit_forest(df, ["x"], "y", trees=5, max_depth=4)
    for r in predict(model, df, ["x"], "id").collect():
        assert 0.0 <= r["demand"] <= 50.0


def _brute_stump(points, min_rows=10):
    xs = sorted({x for x, _ in points})
    best = None
    for t in xs[:-1]:
        lo = [y for x, y in points if x <= t]
        hi = [y for x, y in points if x > t]
        if len(lo) < min_rows or len(hi) < min_rows:
            continue
        sse = sum((y - sum(lo) / len(lo)) ** 2 for y in lo) + sum((y - sum(hi) / len(hi)) ** 2 for y in hi)
        if best is None or sse < best[0] - 1e-9:
            best = (sse, t, sum(lo) / len(lo), sum(hi) / len(hi), len(lo), len(hi))
    return best


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_stump_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    points = [(float(rng.choice([1, 2, 3, 5, 8, 13])), float(rng.randint(0, 30))) for _ in range(120)]
    df = spark.createDataFrame(points, "x double, y double")
    got = {r["leaf"]: r for r in stump(df, "x", "y").collect()}
    want = _brute_stump(points)
    assert got["low"]["max_x"] == want[1]
    assert got["low"]["prediction"] == pytest.approx(want[2])
    assert got["high"]["prediction"] == pytest.approx(want[3])
    assert (got["low"]["lines"], got["high"]["lines"]) == (want[4], want[5])


def test_stump_without_admissible_split(spark):
    df = spark.createDataFrame([(1.0, 2.0)] * 5 + [(2.0, 3.0)] * 5, "x double, y double")
    rows = stump(df, "x", "y").collect()
    assert len(rows) == 1 and rows[0]["leaf"] == "all" and rows[0]["lines"] == 10
