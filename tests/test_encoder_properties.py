"""Generated rows: the encoder equals a brute-force NumPy computation, whatever the partitioning."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from weekcast.operators.encoding import QuantileTargetEncoder

LEVELS = {"p5": 5, "p25": 25, "median": 50, "p75": 75, "p95": 95}
STATS = ("median", "p5", "p25", "p75", "p95", "demand_range")
SUFFIX = {"median": "median", "p5": "5pct", "p25": "25pct", "p75": "75pct", "p95": "95pct", "demand_range": "range"}

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
train_rows = st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(min_value=0, max_value=40))),
                      min_size=1, max_size=60).filter(lambda rows: any(d is not None for _, d in rows))
score_keys = st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=9)), min_size=0, max_size=15)


def _stat(values, s):
    if s == "demand_range":
        return float(max(values) - min(values))
    return float(np.percentile(values, LEVELS[s], method="linear"))


def _expected(rows, key):
    known = [d for _, d in rows if d is not None]
    group = [d for k, d in rows if d is not None and k is not None and k == key]
    values = group if (key is not None and group) else known
    return {f"k_{SUFFIX[s]}": _stat(values, s) for s in STATS}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=train_rows, score=score_keys, parts=st.integers(min_value=1, max_value=4))
def test_encoder_matches_brute_force(spark, rows, score, parts):
    train = spark.createDataFrame(rows, "k long, demand long").repartition(parts)
    model = QuantileTargetEncoder(("k",), "demand", STATS).fit(train)
    scored = spark.createDataFrame(list(enumerate(score)), "rid long, k long").repartition(parts)
    got = {r["rid"]: r.asDict() for r in model.transform(scored).collect()}
    assert sorted(got) == list(range(len(score)))
    for rid, key in enumerate(score):
        want = _expected(rows, key)
        for col, value in want.items():
            assert got[rid][col] == pytest.approx(value, abs=1e-9), (col, key)
        qs = [got[rid][f"k_{SUFFIX[s]}"] for s in ("p5", "p25", "median", "p75", "p95")]
        assert qs == sorted(qs)
