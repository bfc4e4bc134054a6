"""Quantile target encoding on hand-checkable rows."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from weekcast.operators.encoding import (
    FIVE_QUANTILE_STATS,
    LEGACY_QUANTILE_FALLBACK,
    QUARTILE_RANGE_STATS,
    QuantileTargetEncoder,
)

TRAIN = [(10, 1), (10, 2), (10, 4), (10, 10), (20, 7), (30, 0), (30, 5), (30, 6), (30, 9)]
SCHEMA = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("demand", T.LongType())])
STATS = ("p5", "p25", "median", "p75", "p95", "demand_range")

# product -> (P5, P25, median, P75, P95, range); 99 is unseen and takes the global values.
EXPECTED = {
    10: (1.15, 1.75, 3.0, 5.5, 9.1, 9.0),
    20: (7.0, 7.0, 7.0, 7.0, 7.0, 0.0),
    30: (0.75, 3.75, 5.5, 6.75, 8.55, 9.0),
    99: (0.4, 2.0, 5.0, 7.0, 9.6, 10.0),
}


def _score(spark, ids):
    return spark.createDataFrame([(i, p) for i, p in enumerate(ids)], "rid long, product_id long")


def _encoder(stats=STATS, fallback=None, **kw):
    return QuantileTargetEncoder(("product_id",), "demand", stats, fallback, **kw)


def test_statistics_and_default_fallback(spark):
    model = _encoder().fit(spark.createDataFrame(TRAIN, SCHEMA))
    rows = model.transform(_score(spark, [10, 20, 30, 99])).collect()
    cols = ["product_id_5pct", "product_id_25pct", "product_id_median", "product_id_75pct", "product_id_95pct",
            "product_id_range"]
    for r in rows:
        assert tuple(r[c] for c in cols) == pytest.approx(EXPECTED[r["product_id"]], abs=1e-12)


def test_legacy_fallback_gives_global_p5(spark):
    model = _encoder(FIVE_QUANTILE_STATS, LEGACY_QUANTILE_FALLBACK).fit(spark.createDataFrame(TRAIN, SCHEMA))
    r = model.transform(_score(spark, [99])).first()
    assert r["product_id_median"] == pytest.approx(5.0)
    for c in ("product_id_5pct", "product_id_25pct", "product_id_75pct", "product_id_95pct"):
        assert r[c] == pytest.approx(0.4)


def test_null_keys_and_null_targets(spark):
    train = spark.createDataFrame(TRAIN + [(40, None), (None, 3)], SCHEMA)
    model = _encoder(("median",)).fit(train)
    # The null-key line counts in the global group: median of 0,1,2,3,4,5,6,7,9,10 is 4.5.
    rows = {r["rid"]: r["product_id_median"] for r in model.transform(_score(spark, [40, None, 10])).collect()}
    assert rows[0] == pytest.approx(4.5) and rows[1] == pytest.approx(4.5) and rows[2] == pytest.approx(3.0)


def test_duplicates_and_empty_scoring(spark):
    model = _encoder(QUARTILE_RANGE_STATS).fit(spark.createDataFrame(TRAIN, SCHEMA))
    assert model.transform(_score(spark, [10, 10, 10])).count() == 3
    empty = model.transform(_score(spark, []).limit(0))
    assert empty.count() == 0 and "product_id_range" in empty.columns


def test_empty_training_is_an_error(spark):
    model = _encoder().fit(spark.createDataFrame([], SCHEMA))
    with pytest.raises(ValueError):
        model.transform(_score(spark, [10])).collect()


def test_string_keys_match_integer_keys(spark):
    train = spark.createDataFrame([(str(p), d) for p, d in TRAIN], "product_id string, demand long")
    model = _encoder(("median",)).fit(train)
    got = {r["product_id"]: r["product_id_median"] for r in model.transform(
        spark.createDataFrame([("10",), ("30",), ("99",)], "product_id string")).collect()}
    assert got == {"10": 3.0, "30": 5.5, "99": 5.0}


def test_salted_lookup_equals_broadcast_lookup(spark):
    # One hot product holds most rows; forcing the shuffle path salts it and the null keys.
    rows = [(10, i % 13) for i in range(300)] + TRAIN + [(None, 4)] * 20
    train = spark.createDataFrame(rows, SCHEMA)
    score = _score(spark, [10] * 50 + [20, 30, 99] + [None] * 10)
    small = _encoder(STATS).fit(train).transform(score)
    salted = _encoder(STATS, broadcast_rows=0, hot_share=0.1, salts=7).fit(train).transform(score)
    assert sorted(small.collect()) == sorted(salted.collect())


def test_large_key_sets_are_joined_first(spark):
    rows = [(i, i % 2, i) for i in range(20)]
    train = spark.createDataFrame(rows, "client_id long, channel_id long, demand long")
    keys = ("channel_id", "client_id")
    encoded = QuantileTargetEncoder(keys, "demand", ("median",), broadcast_rows=5).fit(train).transform(train)
    assert encoded.columns == [*train.columns, "channel_id_median", "client_id_median"]
    plan = encoded._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert "broadcast" in joins[0] and "broadcast" not in joins[-1]  # the innermost join comes last
