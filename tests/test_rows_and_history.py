"""Dense ids, bounded reads, history loading and checks on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from weekcast.operators.checks import history_checks, request_checks
from weekcast.plans.quality import history_load, history_load_bucketed
from weekcast.schemas import HISTORY_SCHEMA
from weekcast.sources.history import ConflictingCopies, load_history, save_bucketed_history
from weekcast.sources.tables import read_history

T0 = dt.datetime(2026, 1, 26, 6, 0, tzinfo=dt.timezone.utc)


def _line(line_id, week=3, sold=5, ret=1, demand=4, amount=10.0, loaded=T0):
    return (line_id, week, 1, 1, 1, 1, 1, sold, amount, ret, 0.0, demand, loaded)


def test_load_keeps_copies_once_and_nan(spark):
    rows = [_line(1), _line(1), _line(2, amount=float("nan")), _line(2, amount=float("nan")), _line(3, sold=None)]
    out = {r["line_id"]: r for r in load_history(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()}
    assert sorted(out) == [1, 2, 3]
    assert math.isnan(out[2]["sold_amount"]) and out[3]["sold_units"] is None


@pytest.mark.parametrize("other", [dict(demand=5), dict(sold=None), dict(amount=float("nan"))])
def test_load_fails_on_conflicting_copies(spark, other):
    rows = [_line(1), _line(1, **other)]
    with pytest.raises(Exception, match="two different contents"):
        load_history(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()


def test_history_checks(spark):
    late = T0 + dt.timedelta(days=30)
    rows = [_line(1), _line(1), _line(2, demand=9), _line(3, amount=float("nan"), loaded=late), _line(4, demand=None)]
    got = {r["check_name"]: r["value"] for r in history_checks(spark.createDataFrame(rows, HISTORY_SCHEMA)).collect()}
    assert got["lines"] == 5 and got["distinct_lines"] == 4 and got["repeated_copies"] == 1
    assert got["demand_rule_broken"] == 1 and got["nan_sold_amount"] == 1 and got["null_demand"] == 1
    assert got["late_lines"] == 1 and got["null_week"] == 0


def test_request_checks_fail_on_repeated_ids(spark):
    rows = [(1, 10, 1, 1, 1, 1, 1), (1, 10, 1, 1, 1, 1, 2)]
    df = spark.createDataFrame(rows, "request_id long, week int, depot_id long, channel_id long, route_id long, "
                                     "client_id long, product_id long")
    with pytest.raises(Exception, match="request_id repeats"):
        request_checks(df).collect()


def test_request_checks_count_repeated_key_sets(spark):
    rows = [(1, 10, None, 1, 1, 1, 1), (2, 10, None, 1, 1, 1, 1), (3, 11, 1, 1, 1, 1, 1)]
    df = spark.createDataFrame(rows, "request_id long, week int, depot_id long, channel_id long, route_id long, "
                                     "client_id long, product_id long")
    got = {r["check_name"]: r["value"] for r in request_checks(df).collect()}
    assert got["repeated_key_requests"] == 1 and got["null_depot_id"] == 2 and got["week_10"] == 2


def test_clean_write_keeps_earlier_load_on_conflict(spark, scratch):
    from weekcast.sources.history import ConflictingCopies, write_clean_history

    path = f"{scratch}/clean"
    write_clean_history(spark.createDataFrame([_line(1), _line(1), _line(2)], HISTORY_SCHEMA), path)
    with pytest.raises(ConflictingCopies):
        write_clean_history(spark.createDataFrame([_line(1), _line(1, demand=7)], HISTORY_SCHEMA), path)
    assert sorted(r["line_id"] for r in spark.read.parquet(path).collect()) == [1, 2]


def test_bucketed_history_is_grouped_without_a_shuffle(spark, small_dir):
    want = history_load(spark, small_dir).toPandas()
    for buckets in (3, 4):
        found = history_load_bucketed(spark, small_dir, table="bucketed_lines", buckets=buckets)
        assert_same_rows(found.toPandas(), want)
    plan = found.groupBy("line_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    changed = read_history(spark, small_dir).withColumn("demand", F.col("demand") + 1)
    with pytest.raises(ConflictingCopies):
        save_bucketed_history(changed.union(read_history(spark, small_dir)), "bucketed_lines", "unused")
    assert spark.table("bucketed_lines").count() == len(want)
