"""Comma-separated tables with a header line, and forecast folders with the header ``id,demand``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from weekcast.schemas import FORECAST_SCHEMA


def write_forecast_csv(forecast: DataFrame, path: str) -> None:
    """Write (id, demand) as a CSV folder, replacing any earlier output at ``path``.

    The job's output is committed only when every task succeeds, so a rerun
    after a stop replaces the folder whole. Doubles are written in their
    shortest exact form and read back to the same values.
    """
    (forecast.select(forecast["id"].cast("long").alias("id"), forecast["demand"].cast("double").alias("demand"))
     .write.mode("overwrite").option("header", True).csv(path))


def read_forecast_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a forecast folder back; a header that does not match ``id,demand`` is an error."""
    return (spark.read.schema(FORECAST_SCHEMA).option("header", True).option("enforceSchema", False)
            .option("mode", "FAILFAST").csv(path))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header; columns bind by name, in any order.

    Columns that ``schema`` lacks are left out. A missing column is an error, and so is a file whose
    header differs from the other files'.
    """
    header = spark.read.option("header", True).csv(path).columns
    if missing := set(schema.fieldNames()).difference(header):
        raise ValueError(f"{path}: the header lacks {', '.join(sorted(missing))}")
    stored = T.StructType([schema[name] if name in schema.fieldNames() else T.StructField(name, T.StringType())
                           for name in header])
    return (spark.read.schema(stored).option("header", True).option("enforceSchema", False)
            .option("mode", "FAILFAST").csv(path).select(*schema.fieldNames()))
