"""Quantiles merged from weekly summaries hold their error bound, and older weeks are not read again."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.functions.quantiles import QUANTILE_LEVELS
from weekcast.operators.weekly_summaries import quantiles_to_date, save_weekly_summaries
from weekcast.plans import statistics
from weekcast.schemas import KEYS
from weekcast.sources.history import training_lines
from weekcast.sources.tables import read_history


def assert_within_bound(row, values):
    values = np.sort(values)
    assert row.lines == len(values)
    for name, level in QUANTILE_LEVELS.items():
        estimate, rank, slack = row[name], np.ceil(level * len(values)), 0.01 * len(values) + 1
        first, last = np.searchsorted(values, estimate) + 1, np.searchsorted(values, estimate, "right")
        assert first <= last, f"{estimate} is none of the values"
        assert first - slack <= rank <= last + slack


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_estimates_hold_their_bound(spark, small_dir, odd_dir, folder):
    data_dir = small_dir if folder == "small" else odd_dir
    lines = training_lines(read_history(spark, data_dir)).toPandas()
    found = {(row.key_name, row.key_value, row.week): row for row in statistics.merged_weekly_quantiles(spark, data_dir).collect()}
    expected = {("all", None, week) for week in lines.week}
    for key in KEYS:
        expected |= {(key, value, week) for value, week in lines[[key, "week"]].dropna().itertuples(index=False)}
    assert found.keys() == expected
    for (name, value, week), row in found.items():
        if name in ("all", "channel_id", "depot_id"):
            own = lines if name == "all" else lines[lines[name] == value]
            assert_within_bound(row, own[own.week <= week].demand.to_numpy())


def test_a_new_week_needs_only_its_own_lines(spark, scratch):
    draws = np.random.default_rng(2).lognormal(3, 2, 30_000).astype(int)
    lines = spark.createDataFrame([(place % 3, 1, int(draw)) for place, draw in enumerate(draws)], "week int, shop long, demand long")
    for week in range(3):
        save_weekly_summaries(lines.where(F.col("week") == week), scratch, ["shop"], "demand")
    rows = {(row.key_name, row.week): row for row in quantiles_to_date(spark, scratch).collect()}
    assert len(rows) == 6
    for (_, week), row in rows.items():
        assert_within_bound(row, draws[np.arange(30_000) % 3 <= week])
