"""The weekly run, forecasts from CSV files, and forecasts judged by observed demand."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from weekcast.plans.encodings import median_encode_requests, quartile_range_encode_requests
from weekcast.plans.extracts import extract_ingest
from weekcast.plans.forecasts import csv_forest_forecast
from weekcast.plans.refresh import extract_forecast_refresh
from weekcast.sources.csv import read_forecast_csv
from weekcast.sources.tables import read_extract_lines, read_history, read_requests

BASELINE_ACCURACY_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM demand_history WHERE demand IS NOT NULL),
     outcomes AS (SELECT DISTINCT ON (request_id) request_id, demand FROM demand_outcomes WHERE demand IS NOT NULL),
     products AS (SELECT product_id, median(demand) AS middle FROM lines GROUP BY product_id)
SELECT week, count(*) AS requests, count(o.demand) AS observed,
       sqrt(avg(((SELECT avg(demand) FROM lines) - o.demand) ^ 2)) AS training_mean_rmse,
       sqrt(avg((coalesce(middle, (SELECT median(demand) FROM lines)) - o.demand) ^ 2)) AS product_median_rmse
FROM demand_requests LEFT JOIN outcomes o USING (request_id) LEFT JOIN products USING (product_id) GROUP BY week"""


def test_refresh_adds_extract_lines_once(spark, small_dir, scratch):
    for _ in range(2):
        found = extract_forecast_refresh(spark, small_dir, output=scratch)
        lines = read_history(spark, small_dir).select("line_id").distinct().count()
        assert spark.read.parquet(f"{scratch}/training").count() == lines + extract_ingest(spark, small_dir).count()
    assert_same_rows(read_forecast_csv(spark, f"{scratch}/forecast").toPandas(), found.select("id", "demand").toPandas())
    assert spark.read.parquet(f"{scratch}/quarantine").count() > 0


def test_refresh_without_extract_lines_keeps_the_statistics(spark, small_dir, scratch):
    read_history(spark, small_dir).write.parquet(f"{scratch}/demand_history.parquet")
    read_requests(spark, small_dir).write.parquet(f"{scratch}/demand_requests.parquet")
    read_extract_lines(spark, small_dir).limit(0).write.parquet(f"{scratch}/extract_lines.parquet")
    found = extract_forecast_refresh(spark, scratch, output=f"{scratch}/out").drop("demand")
    assert_same_rows(found.withColumnRenamed("id", "request_id").toPandas(),
                     quartile_range_encode_requests(spark, small_dir).toPandas())


def test_forest_from_csv_files_in_any_column_order(spark, small_dir, scratch):
    for name, table in (("history", read_history(spark, small_dir)), ("requests", read_requests(spark, small_dir))):
        table.select(*sorted(table.columns)).repartition(3).write.option("header", True).csv(f"{scratch}/{name}")
    found = csv_forest_forecast(spark, f"{scratch}/history", f"{scratch}/requests", output=f"{scratch}/out")
    assert_same_rows(found.drop("demand").withColumnRenamed("id", "request_id").toPandas(),
                     median_encode_requests(spark, small_dir).toPandas())
    with pytest.raises(ValueError, match="lacks"):
        csv_forest_forecast(spark, f"{scratch}/requests", f"{scratch}/requests")
