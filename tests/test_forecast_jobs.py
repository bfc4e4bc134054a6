"""Forecast jobs obey their laws on the small tables; the stump equals a brute-force search."""

from __future__ import annotations

import math

import duckdb
import pytest

from weekcast.plans import forecasts
from weekcast.sources.tables import read_requests


def _training_range(data_dir):
    return duckdb.sql(f"SELECT min(demand), max(demand) FROM '{data_dir}/demand_history.parquet'").fetchall()[0]


@pytest.mark.parametrize("job", ["tree_forecast", "forest_forecast", "quantile_tree_forecast",
                                 "capped_tree_forecast"])
def test_learned_forecast_laws(spark, small_dir, scratch, job):
    out = getattr(forecasts, job)(spark, small_dir, output=f"{scratch}/{job}").toPandas()
    ids = sorted(r["request_id"] for r in read_requests(spark, small_dir).select("request_id").collect())
    assert sorted(out["id"]) == ids
    lo, hi = _training_range(small_dir)
    assert out["demand"].between(lo, hi).all()
    # Rerunning into the same folder replaces the output.
    again = getattr(forecasts, job)(spark, small_dir, output=f"{scratch}/{job}")
    assert again.count() == len(ids)


def test_cap_keeps_the_first_requests(spark, small_dir, scratch):
    capped = forecasts.capped_tree_forecast(spark, small_dir, cap=100, output=f"{scratch}/capped")
    ids = sorted(r["request_id"] for r in read_requests(spark, small_dir).select("request_id").collect())
    assert sorted(r["id"] for r in capped.collect()) == ids[:100]


def test_boosted_forecast_is_repeatable(spark, small_dir, scratch):
    a = forecasts.boosted_tree_forecast(spark, small_dir, output=f"{scratch}/a").toPandas().sort_values("id")
    b = forecasts.boosted_tree_forecast(spark, small_dir, output=f"{scratch}/b").toPandas().sort_values("id")
    assert a["demand"].map(math.isfinite).all()
    assert list(a["demand"]) == list(b["demand"])


def test_importances(spark, small_dir):
    for job, n in (("tree_feature_importances", 20), ("quantile_tree_importances", 25), ("forest_feature_importances", 5)):
        rows = getattr(forecasts, job)(spark, small_dir).collect()
        assert len(rows) == n and all(r["importance"] >= 0 for r in rows)
        assert sum(r["importance"] for r in rows) == pytest.approx(1.0)


def test_channel_stump_equals_brute_force(spark, small_dir):
    pts = duckdb.sql(f"""
        WITH t AS (SELECT * FROM '{small_dir}/demand_history.parquet' WHERE demand IS NOT NULL
                   QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY line_id) = 1),
             s AS (SELECT channel_id, median(demand) AS m FROM t WHERE channel_id IS NOT NULL GROUP BY 1)
        SELECT coalesce(s.m, (SELECT median(demand) FROM t))::DOUBLE AS x, demand::DOUBLE AS y
        FROM t LEFT JOIN s ON t.channel_id = s.channel_id""").fetchall()
    xs = sorted({x for x, _ in pts})
    best = None
    for t in xs[:-1]:
        lo = [y for x, y in pts if x <= t]
        hi = [y for x, y in pts if x > t]
        if len(lo) < 10 or len(hi) < 10:
            continue
        ml, mh = sum(lo) / len(lo), sum(hi) / len(hi)
        sse = sum((y - ml) ** 2 for y in lo) + sum((y - mh) ** 2 for y in hi)
        if best is None or sse < best[0] - 1e-6 * max(1.0, best[0]):
            best = (sse, t, len(lo), ml, len(hi), mh)
    got = {r["leaf"]: r for r in forecasts.channel_median_stump(spark, small_dir).collect()}
    assert got["low"]["max_x"] == best[1]
    assert (got["low"]["lines"], got["high"]["lines"]) == (best[2], best[4])
    assert got["low"]["prediction"] == pytest.approx(best[3]) and got["high"]["prediction"] == pytest.approx(best[5])


def test_supply_plan_adds_up_the_forecasts(spark, small_dir):
    plan = forecasts.depot_supply_plan(spark, small_dir).toPandas()
    requests = spark.read.parquet(f"{small_dir}/demand_requests.parquet").toPandas()
    forecast = forecasts.forest_forecast(spark, small_dir).toPandas().merge(requests, left_on="id", right_on="request_id")
    for level, groups in (("product", ["week", "depot_id", "product_id"]), ("depot", ["week", "depot_id"]), ("week", ["week"])):
        found = plan[plan.level == level].sort_values(groups)
        wanted = forecast.groupby(groups, dropna=False).demand.agg(["size", "sum"]).reset_index().sort_values(groups)
        assert [*found.requests] == [*wanted["size"]]
        assert [*found.demand] == pytest.approx([*wanted["sum"]])
