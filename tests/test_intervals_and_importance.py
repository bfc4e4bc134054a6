"""Demand ranges from forest leaves, and shuffled features, against plain computations."""

from __future__ import annotations

import random

import pytest
from weekcast.operators.models import fit_forest
from weekcast.plans import forecasts

FEATURES = ["x", "noise", "flat"]


@pytest.fixture(scope="module")
def lines(spark):
    draw = random.Random(8)
    rows = [(place, float(x := draw.randrange(20)), draw.random(), 1.0, 3 * x + draw.randrange(9)) for place in range(600)]
    return spark.createDataFrame(rows, "id long, x double, noise double, flat double, y long").cache()


@pytest.fixture(scope="module")
def forest(lines):
    return fit_forest(lines, FEATURES, "y", trees=7, max_depth=4)


def test_jobs_keep_their_laws(spark, small_dir):
    found = forecasts.demand_intervals(spark, small_dir).toPandas()
    demands = {row.demand for row in spark.read.parquet(f"{small_dir}/demand_history.parquet").select("demand").distinct().collect()}
    assert len(found) == found.id.nunique() == spark.read.parquet(f"{small_dir}/demand_requests.parquet").count()
    for name, wider in zip(("p5", "p25", "p50", "p75"), ("p25", "p50", "p75", "p95")):
        assert (found[name] <= found[wider]).all() and set(found[name]) <= demands
    judged = forecasts.permutation_importances(spark, small_dir).toPandas()
    assert len(judged) == 5 and judged.rmse.nunique() == judged.lines.nunique() == 1
