"""Streaming jobs end in the same state as their batch counterparts, whatever the batches."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from weekcast.operators.encoding import MEDIAN_STATS, QuantileTargetEncoder
from weekcast.operators.stats import category_summary
from weekcast.plans.encodings import quantile_features
from weekcast.sources.extracts import accepted_rows, classify_lines
from weekcast.sources.history import training_lines
from weekcast.sources.tables import read_extract_lines, read_history, read_requests
from weekcast.streaming import extracts
from weekcast.streaming.extracts import run_extract_stream
from weekcast.streaming.scoring import encode_batch, run_scoring_stream


def _land(df, path, files):
    df.repartition(files).write.parquet(path)
    return path


def test_extract_stream_reads_each_file_once(spark, small_dir, scratch):
    lines = read_extract_lines(spark, small_dir)
    one_file = lines.where(F.col("file_name") == lines.first()["file_name"])
    src = f"{scratch}/landing"
    lines.repartition(3, "file_name").write.parquet(src)
    one_file.write.mode("append").parquet(src)
    run_extract_stream(spark, src, f"{scratch}/ok", f"{scratch}/bad", f"{scratch}/files", f"{scratch}/cp",
                       files_per_batch=1)
    got = spark.read.parquet(f"{scratch}/ok").drop("batch_id")
    assert_same_rows(got.toPandas(), accepted_rows(classify_lines(lines)).toPandas())


def test_scoring_stream_scores_each_request_once(spark, small_dir, scratch):
    model = QuantileTargetEncoder(("product_id",), "demand", MEDIAN_STATS).fit(
        training_lines(read_history(spark, small_dir)))
    requests = read_requests(spark, small_dir)
    src = _land(requests, f"{scratch}/landing", 4)
    run_scoring_stream(spark, model, src, f"{scratch}/out", f"{scratch}/cp", files_per_batch=1)
    got = spark.read.parquet(f"{scratch}/out")
    want = model.transform(requests.select("request_id", "product_id")).select(
        "request_id", "product_id", "product_id_median")
    assert_same_rows(got.toPandas(), want.toPandas())


def _land_in_load_order(history, path, files):
    for part in range(files):
        order = F.ntile(files).over(Window.orderBy("loaded_at"))
        history.withColumn("_part", order).where(F.col("_part") == part + 1).drop("_part").coalesce(1).write.mode("append").parquet(path)
    return path


def test_extract_stream_resumes_after_a_stop(spark, small_dir, scratch, monkeypatch):
    lines = read_extract_lines(spark, small_dir)
    lines.repartition(3, "file_name").write.parquet(f"{scratch}/landing")
    paths = [f"{scratch}/{name}" for name in ("landing", "ok", "bad", "files", "cp")]
    _stop_once(monkeypatch, extracts, "ingest_batch", lambda: run_extract_stream(spark, *paths))
    run_extract_stream(spark, *paths)
    assert_same_rows(spark.read.parquet(paths[1]).drop("batch_id").toPandas(), accepted_rows(classify_lines(lines)).toPandas())


def _stop_once(monkeypatch, module, step, run):
    """Run a stream that fails after it has written its second batch, before the batch counts as done."""
    original = getattr(module, step)

    def write_and_stop(*args):
        original(*args)
        if args[-1] == 1:
            raise RuntimeError("stopped between a batch's write and its commit")

    with monkeypatch.context() as patch:
        patch.setattr(module, step, write_and_stop)
        with pytest.raises(StreamingQueryException):
            run()
