"""Declared-schema reads and forecast CSV folders."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from tests.oracle import assert_same_rows
from weekcast.__main__ import available_jobs
from weekcast.plans.statistics import category_summary
from weekcast.schemas import HISTORY_SCHEMA
from weekcast.sources.csv import read_csv_table, read_forecast_csv, write_forecast_csv
from weekcast.sources.tables import SchemaMismatch, check_schema, read_history


def test_history_reads_with_declared_schema(spark, small_dir):
    assert read_history(spark, small_dir).schema.simpleString() == HISTORY_SCHEMA.simpleString()


def test_schema_mismatch_is_an_error():
    swapped = T.StructType([HISTORY_SCHEMA.fields[1], HISTORY_SCHEMA.fields[0]] + HISTORY_SCHEMA.fields[2:])
    with pytest.raises(SchemaMismatch):
        check_schema(swapped, HISTORY_SCHEMA, "history")


def test_forecast_csv_round_trip_and_replace(spark, scratch):
    rows = [(1, 0.1), (2, 1.0 / 3.0), (3, 12345.678901234567), (2, 0.0)]
    df = spark.createDataFrame(rows, "id long, demand double")
    write_forecast_csv(df, f"{scratch}/f")
    write_forecast_csv(df, f"{scratch}/f")
    back = sorted(tuple(r) for r in read_forecast_csv(spark, f"{scratch}/f").collect())
    assert back == sorted(rows)


def test_csv_columns_bind_by_name(spark, scratch):
    spark.createDataFrame([(1.5, 7)], "demand double, id long").write.option("header", True).csv(f"{scratch}/c")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("demand", T.DoubleType())])
    assert read_csv_table(spark, f"{scratch}/c", schema).collect() == [(7, 1.5)]
    with pytest.raises(ValueError, match="lacks week"):
        read_csv_table(spark, f"{scratch}/c", T.StructType(schema.fields + HISTORY_SCHEMA.fields[1:2]))
    with pytest.raises(Exception, match="header"):  # another file with another order
        spark.createDataFrame([(7, 1.5)], "id long, demand double").write.mode("append").option("header", True).csv(f"{scratch}/c")
        read_csv_table(spark, f"{scratch}/c", schema).collect()


def test_forecast_with_columns_out_of_order_fails(spark, scratch):
    spark.createDataFrame([(1.5, 7)], "demand double, id long").write.option("header", True).csv(f"{scratch}/c")
    with pytest.raises(Exception):
        read_forecast_csv(spark, f"{scratch}/c").collect()


def test_csv_tables_give_the_same_statistics(spark, small_dir, scratch):
    read_history(spark, small_dir).write.option("header", True).csv(f"{scratch}/demand_history.csv")
    assert_same_rows(category_summary(spark, scratch).toPandas(), category_summary(spark, small_dir).toPandas())


def test_command_line_lists_every_job():
    jobs = available_jobs()
    for name in ("category_summary", "quantile_features", "tree_forecast", "extract_ingest", "sales_profile"):
        assert name in jobs
