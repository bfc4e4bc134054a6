"""Every job with a SQL statement of its result equals DuckDB on the small and the odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows, duckdb_frame
from weekcast.plans import encodings, extracts, forecasts, profiles, quality, statistics

CASES = [
    (statistics, "category_median_demand"),
    (statistics, "category_demand_quartiles"),
    (statistics, "category_demand_range"),
    (statistics, "category_summary"),
    (statistics, "global_median_demand"),
    (statistics, "global_demand_percentiles"),
    (statistics, "global_demand_range"),
    (statistics, "client_median_demand"),
    (statistics, "key_cardinality"),
    (statistics, "hot_key_shares"),
    (statistics, "changed_keys_by_week"),
    (encodings, "as_of_features"),
    (encodings, "nested_fallback_features"),
    (encodings, "median_encode_history"),
    (encodings, "median_encode_requests"),
    (encodings, "quartile_range_encode_history"),
    (encodings, "quartile_range_encode_requests"),
    (encodings, "quantile_encode_history"),
    (encodings, "quantile_features"),
    (encodings, "legacy_quantile_fallback"),
    (encodings, "capped_quantile_features"),
    (encodings, "jittered_training_features"),
    (encodings, "preview_features"),
    (encodings, "preview_training_quantiles"),
    (encodings, "request_fallback_flags"),
    (encodings, "unseen_key_counts"),
    (encodings, "holdout_unseen_key_counts"),
    (profiles, "sales_profile"),
    (profiles, "median_sales_by_week"),
    (profiles, "median_returns_by_week"),
    (profiles, "median_sales_by_channel"),
    (profiles, "median_returns_by_channel"),
    (profiles, "median_demand_by_channel"),
    (profiles, "median_demand_by_week_and_channel"),
    (profiles, "weekly_load_lateness"),
    (profiles, "late_line_effect"),
    (profiles, "return_rate_profile"),
    (quality, "history_load"),
    (quality, "history_validation"),
    (quality, "request_validation"),
    (quality, "first_rows"),
    (quality, "dense_request_ids"),
    (quality, "dense_line_ids"),
    (extracts, "extract_ingest"),
    (extracts, "extract_quarantine"),
    (extracts, "extract_file_summary"),
    (forecasts, "product_median_forecast"),
    (forecasts, "forecast_file_export"),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_equals_reference_sql(spark, small_dir, odd_dir, folder, module, name):
    data_dir = small_dir if folder == "small" else odd_dir
    actual = getattr(module, name)(spark, data_dir).toPandas()
    expected = duckdb_frame(data_dir, getattr(module, f"{name.upper()}_SQL"))
    assert_same_rows(actual, expected)


def test_holdout_baselines_equal_reference_sql(spark, small_dir):
    got = forecasts.model_holdout_rmse(spark, small_dir).toPandas().set_index("model")
    want = duckdb_frame(small_dir, forecasts.HOLDOUT_BASELINE_RMSE_SQL).set_index("model")
    for m in ("training_mean", "product_median"):
        assert got.loc[m, "lines"] == want.loc[m, "lines"]
        assert abs(got.loc[m, "rmse"] - want.loc[m, "rmse"]) <= 1e-9 * max(1.0, want.loc[m, "rmse"])
    assert set(got.index) == {"training_mean", "product_median", "tree", "forest"}
    assert (got["lines"] == got["lines"].iloc[0]).all()
    assert (got["rmse"] >= 0).all()
