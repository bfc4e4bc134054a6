"""Declared-schema reads of the input tables, from Parquet or comma-separated files.

A table is read with the schema the jobs expect. Before the read, the schema
stored in the Parquet footers is compared with the declared one (names, order
and types), and a mismatch is an error rather than silently nulled or swapped
columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from weekcast.schemas import EXTRACT_LINE_SCHEMA, HISTORY_SCHEMA, OUTCOME_SCHEMA, REQUEST_SCHEMA
from weekcast.sources.csv import read_csv_table


class SchemaMismatch(ValueError):
    """The stored schema of a table differs from the declared one."""


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` unless ``found`` has the declared names, order and types."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{what}: stored schema {_shape(found)} does not match declared {_shape(declared)}"
        )


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, failing on a mismatch."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_either(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` from ``<name>.parquet`` or, where that is missing, from ``<name>.csv`` with a header."""
    try:
        return read_declared(spark, table_path(data_dir, name), schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_csv_table(spark, f"{data_dir.rstrip('/')}/{name}.csv", schema)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery history (``demand_history``) with its declared schema."""
    return read_either(spark, data_dir, "demand_history", HISTORY_SCHEMA)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast requests (``demand_requests``) with their declared schema."""
    return read_either(spark, data_dir, "demand_requests", REQUEST_SCHEMA)


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand observed for the requests (``demand_outcomes``) with its declared schema."""
    return read_either(spark, data_dir, "demand_outcomes", OUTCOME_SCHEMA)


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw extract text lines (``extract_lines``) with their declared schema."""
    return read_declared(spark, table_path(data_dir, "extract_lines"), EXTRACT_LINE_SCHEMA)
