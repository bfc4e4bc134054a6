"""Approximate statistics stay within their stated errors against exact brute-force values."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from weekcast.plans import statistics

LEVELS = {"p5": 0.05, "p25": 0.25, "median": 0.5, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _training(data_dir: str) -> pd.DataFrame:
    return duckdb.sql(
        f"SELECT * FROM '{data_dir}/demand_history.parquet' WHERE demand IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY line_id) = 1").df()


def _rank_ok(values: list[int], estimate: float, q: float, slack: float) -> bool:
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= slack * n + 1


def test_key_cardinality_estimates(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        exact = statistics.key_cardinality(spark, d).first().asDict()
        approx = statistics.approx_key_cardinality(spark, d).first().asDict()
        for k, v in exact.items():
            if v < 100:
                assert approx[k] == v
            else:
                assert abs(approx[k] - v) <= 0.05 * v


def test_global_percentiles_rank_error(spark, odd_dir):
    values = sorted(int(v) for v in _training(odd_dir)["demand"])
    row = statistics.approx_global_percentiles(spark, odd_dir).first().asDict()
    for name, est in row.items():
        assert _rank_ok(values, est, LEVELS[name], 0.001)
    assert list(row.values()) == sorted(row.values())


def test_category_quantiles_rank_error(spark, odd_dir):
    lines = _training(odd_dir)
    got = statistics.approx_category_quantiles(spark, odd_dir).toPandas()
    groups = {}
    for k in ("depot_id", "channel_id", "route_id", "client_id", "product_id"):
        for value, part in lines[lines[k].notna()].groupby(k):
            groups[(k, int(value))] = sorted(int(v) for v in part["demand"])
    assert len(got) == len(groups)
    for r in got.itertuples():
        values = groups[(r.key_name, int(r.key_value))]
        ests = [r.p5, r.p25, r.median, r.p75, r.p95]
        assert ests == sorted(ests)
        for name, est in zip(("p5", "p25", "median", "p75", "p95"), ests):
            assert _rank_ok(values, est, LEVELS[name], 0.01)
