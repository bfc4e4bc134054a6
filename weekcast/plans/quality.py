"""Loading and checking the input tables, and positional row identity.

``history_load`` builds the clean training table (one row per line id, copies
collapsed, conflicting copies an error); the validation jobs count what the
forecast jobs will meet; the row-id jobs give the positional ids that
forecast files carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekcast.operators.checks import history_checks, request_checks
from weekcast.operators.row_ids import dense_ids, first_rows as take_first
from weekcast.plans._sql import DISTINCT_LINES
from weekcast.plans.profiles import _WEEK_START_SQL
from weekcast.schemas import HISTORY_SCHEMA, KEYS
from weekcast.session import job_dir
from weekcast.sources.history import distinct_lines, save_bucketed_history, write_clean_history
from weekcast.sources.tables import read_history, read_requests

_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]


def history_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the clean training table and return it.

    The history is read with its declared schema; lines sharing a line id
    collapse to one, and two different contents under one id fail the job
    before anything is written, leaving an earlier load in place. The table
    replaces any earlier load.
    """
    path = output or job_dir(spark, "history_load", fresh=True)
    write_clean_history(read_history(spark, data_dir), path)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def history_load_bucketed(spark: SparkSession, data_dir: str, table: str = "clean_history",
                          buckets: int | None = None) -> DataFrame:
    """Save the clean training table bucketed by line id in the catalog and return it.

    It holds the rows of ``history_load``. Later jobs that look for repeated lines need not
    redistribute it.
    """
    save_bucketed_history(read_history(spark, data_dir), table, job_dir(spark, table, fresh=True), buckets)
    return spark.table(table)


HISTORY_LOAD_SQL = f"WITH {DISTINCT_LINES}\nSELECT {', '.join(_COLUMNS)} FROM lines"


def history_validation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Counts of repeated lines, nulls per column, NaN amounts, demand-rule breaks and late lines.

    The counts are written as a table for the load record and read back.
    """
    path = output or job_dir(spark, "history_validation", fresh=True)
    history_checks(read_history(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _history_validation_sql() -> str:
    others = _COLUMNS[1:]
    checks = ["SELECT 'lines' AS check_name, count(*)::BIGINT AS value FROM demand_history",
              "SELECT 'distinct_lines', count(*) FROM lines",
              "SELECT 'repeated_copies', (SELECT count(*) FROM demand_history) - (SELECT count(*) FROM lines)"]
    checks += [f"SELECT 'null_{c}', count(*) FILTER (WHERE {c} IS NULL) FROM lines" for c in others]
    checks += ["SELECT 'nan_sold_amount', count(*) FILTER (WHERE isnan(sold_amount)) FROM lines",
               "SELECT 'nan_returned_amount', count(*) FILTER (WHERE isnan(returned_amount)) FROM lines",
               "SELECT 'demand_rule_broken', count(*) FILTER (WHERE sold_units IS NOT NULL AND returned_units IS "
               "NOT NULL AND demand IS NOT NULL AND demand <> greatest(sold_units - returned_units, 0)) FROM lines",
               f"SELECT 'late_lines', count(*) FILTER (WHERE loaded_at >= {_WEEK_START_SQL} + INTERVAL 14 DAY) "
               "FROM lines"]
    return f"WITH {DISTINCT_LINES}\n" + "\nUNION ALL\n".join(checks)


HISTORY_VALIDATION_SQL = _history_validation_sql()


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of requests, distinct ids, null keys, repeated key sets and requests per week.

    The requests are read with their declared schema; a repeated request id
    fails the job.
    """
    return request_checks(read_requests(spark, data_dir))


def _request_validation_sql() -> str:
    keys = ", ".join(KEYS)
    any_null = " OR ".join(f"{k} IS NULL" for k in KEYS)
    checks = ["SELECT 'requests' AS check_name, count(*)::BIGINT AS value FROM demand_requests",
              "SELECT 'distinct_request_ids', count(DISTINCT request_id) FROM demand_requests"]
    checks += [f"SELECT 'null_{k}', count(*) FILTER (WHERE {k} IS NULL) FROM demand_requests" for k in KEYS]
    checks += [f"SELECT 'any_null_key', count(*) FILTER (WHERE {any_null}) FROM demand_requests",
               "SELECT 'repeated_key_requests', coalesce(sum(n - 1), 0) FROM "
               f"(SELECT count(*) AS n FROM demand_requests GROUP BY week, {keys})",
               "SELECT 'week_' || week, count(*) FROM demand_requests GROUP BY week"]
    return "\nUNION ALL\n".join(checks)


REQUEST_VALIDATION_SQL = _request_validation_sql()


def first_rows(spark: SparkSession, data_dir: str, n: int = 70_000) -> DataFrame:
    """The ``n`` distinct delivery lines with the smallest line ids, every column unchanged."""
    return take_first(distinct_lines(read_history(spark, data_dir)), "line_id", n)


FIRST_ROWS_SQL = f"WITH {DISTINCT_LINES}\nSELECT {', '.join(_COLUMNS)} FROM lines ORDER BY line_id LIMIT 70000"


def dense_request_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with ``id``, its position 0..n-1 in request id order."""
    return dense_ids(read_requests(spark, data_dir).select("request_id"), "request_id", "id")


DENSE_REQUEST_IDS_SQL = (
    "SELECT request_id, (row_number() OVER (ORDER BY request_id) - 1)::BIGINT AS id FROM demand_requests")


def dense_line_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line id with ``id``, its position 0..n-1 in line id order."""
    ids = read_history(spark, data_dir).select("line_id").distinct()
    return dense_ids(ids.checkpoint() if spark.sparkContext.getCheckpointDir() else ids, "line_id", "id")


DENSE_LINE_IDS_SQL = (
    "SELECT line_id, (row_number() OVER (ORDER BY line_id) - 1)::BIGINT AS id "
    "FROM (SELECT DISTINCT line_id FROM demand_history)")
