"""Declared layouts of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The five categorical keys of a delivery line, in feature order.
KEYS: tuple[str, ...] = ("depot_id", "channel_id", "route_id", "client_id", "product_id")

# The forecasting target.
TARGET = "demand"

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("depot_id", T.LongType()),
        T.StructField("channel_id", T.LongType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("sold_units", T.LongType()),
        T.StructField("sold_amount", T.DoubleType()),
        T.StructField("returned_units", T.LongType()),
        T.StructField("returned_amount", T.DoubleType()),
        T.StructField("demand", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("depot_id", T.LongType()),
        T.StructField("channel_id", T.LongType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
    ]
)

EXTRACT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("demand", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("demand", T.DoubleType()),
    ]
)

# A forecast with quantiles of the demand it rests on.
INTERVAL_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        *[T.StructField(name, T.DoubleType()) for name in ("demand", "p5", "p25", "p50", "p75", "p95")],
    ]
)

# Expected header of a delivery extract file, fields in file order.
EXTRACT_FIELDS: tuple[str, ...] = (
    "week",
    "depot_id",
    "channel_id",
    "route_id",
    "client_id",
    "product_id",
    "sold_units",
    "sold_amount",
    "returned_units",
    "returned_amount",
    "demand",
)
EXTRACT_HEADER = ",".join(EXTRACT_FIELDS)

# Typed row of an accepted extract line.
EXTRACT_ROW_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("depot_id", T.LongType()),
        T.StructField("channel_id", T.LongType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("sold_units", T.LongType()),
        T.StructField("sold_amount", T.DoubleType()),
        T.StructField("returned_units", T.LongType()),
        T.StructField("returned_amount", T.DoubleType()),
        T.StructField("demand", T.LongType()),
    ]
)
