"""Profiles of the delivery history: weekly and per-channel medians and load lateness.

Each line id counts once. Medians are exact; a null group value (a null
channel) forms its own group, and a group without values has a null median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.functions.calendar import loaded_late
from weekcast.operators.checks import weekly_lateness
from weekcast.operators.profile import grouped_median, median_series
from weekcast.operators.stats import value_histogram
from weekcast.plans._sql import DISTINCT_LINES
from weekcast.schemas import KEYS
from weekcast.session import job_dir
from weekcast.sources.history import distinct_lines
from weekcast.sources.tables import read_history

# The five chart series of the sales profile: (dimension, measure).
PROFILE_SERIES: tuple[tuple[str, str], ...] = (
    ("week", "sold_units"),
    ("week", "returned_units"),
    ("channel_id", "sold_units"),
    ("channel_id", "returned_units"),
    ("channel_id", "demand"),
)

# Week start 2026-01-05 in DuckDB, for the lateness rules.
_WEEK_START_SQL = "(TIMESTAMPTZ '2026-01-05 00:00:00+00' + to_days(7 * (week - 1)))"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct delivery lines of the history in ``data_dir``."""
    return distinct_lines(read_history(spark, data_dir))


def profile_table(history: DataFrame) -> DataFrame:
    """The sales profile of a history: (dimension, label, measure, median) for the five series."""
    return median_series(distinct_lines(history), PROFILE_SERIES)


def sales_profile(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Median sold and returned units per week and sold, returned and demand per channel.

    The history is read with its declared schema (a mismatch fails); the
    profile is written as one table and read back.
    """
    path = output or job_dir(spark, "sales_profile", fresh=True)
    profile_table(read_history(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


SALES_PROFILE_SQL = f"WITH {DISTINCT_LINES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{dim}' AS dimension, {dim}::BIGINT AS label, '{m}' AS measure, median({m})::DOUBLE AS median "
    f"FROM lines GROUP BY {dim}"
    for dim, m in PROFILE_SERIES
)


def median_sales_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median units sold per week."""
    return grouped_median(_lines(spark, data_dir), ["week"], "sold_units", "median_sales")


MEDIAN_SALES_BY_WEEK_SQL = (
    f"WITH {DISTINCT_LINES}\nSELECT week, median(sold_units)::DOUBLE AS median_sales FROM lines GROUP BY week")


def median_returns_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median units returned per week."""
    return grouped_median(_lines(spark, data_dir), ["week"], "returned_units", "median_return")


MEDIAN_RETURNS_BY_WEEK_SQL = (
    f"WITH {DISTINCT_LINES}\nSELECT week, median(returned_units)::DOUBLE AS median_return FROM lines GROUP BY week")


def median_sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median units sold per channel (a null channel is its own group)."""
    return grouped_median(_lines(spark, data_dir), ["channel_id"], "sold_units", "median_sales")


MEDIAN_SALES_BY_CHANNEL_SQL = (
    f"WITH {DISTINCT_LINES}\nSELECT channel_id, median(sold_units)::DOUBLE AS median_sales "
    "FROM lines GROUP BY channel_id")


def median_returns_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median units returned per channel."""
    return grouped_median(_lines(spark, data_dir), ["channel_id"], "returned_units", "median_return")


MEDIAN_RETURNS_BY_CHANNEL_SQL = (
    f"WITH {DISTINCT_LINES}\nSELECT channel_id, median(returned_units)::DOUBLE AS median_return "
    "FROM lines GROUP BY channel_id")


def median_demand_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median recorded demand per channel."""
    return grouped_median(_lines(spark, data_dir), ["channel_id"], "demand", "median_demand")


MEDIAN_DEMAND_BY_CHANNEL_SQL = (
    f"WITH {DISTINCT_LINES}\nSELECT channel_id, median(demand)::DOUBLE AS median_demand "
    "FROM lines GROUP BY channel_id")


def median_demand_by_week_and_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and median demand per (week, channel), to see if the channel effect holds every week."""
    return grouped_median(_lines(spark, data_dir), ["week", "channel_id"], "demand", "median_demand",
                          with_lines=True)


MEDIAN_DEMAND_BY_WEEK_AND_CHANNEL_SQL = (
    f"WITH {DISTINCT_LINES}\nSELECT week, channel_id, count(*) AS lines, median(demand)::DOUBLE AS median_demand "
    "FROM lines GROUP BY week, channel_id")


def weekly_load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week: lines, lines loaded a week or more after the week ended, first and last load time."""
    return weekly_lateness(_lines(spark, data_dir), late_after_days=14)


WEEKLY_LOAD_LATENESS_SQL = (
    f"WITH {DISTINCT_LINES}\nSELECT week, count(*) AS lines, "
    f"count(*) FILTER (WHERE loaded_at >= {_WEEK_START_SQL} + INTERVAL 14 DAY) AS late_lines, "
    "min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at FROM lines GROUP BY week")

LATE_MEASURES = ("sold_units", "returned_units", "demand")


def late_line_effect(spark: SparkSession, data_dir: str, late_after_days: int = 14) -> DataFrame:
    """Per week and measure: late lines and the median with and without them.

    A line is late when loaded ``late_after_days`` or more after its week
    started. One histogram per (week, measure, late, value) feeds both medians.
    """
    df = _lines(spark, data_dir).withColumn("_late", loaded_late("loaded_at", "week", late_after_days))
    rows = df.select("week", "_late", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("value")) for m in LATE_MEASURES
    ])).alias("_m")).select("week", "_late", "_m.measure", "_m.value")
    hist = value_histogram(rows, ["week", "measure", "_late"])
    return hist.groupBy("week", "measure").agg(
        F.sum(F.when(F.col("_late"), F.col("n")).otherwise(0)).cast("long").alias("late_lines"),
        F.percentile(F.col("value"), 0.5, F.col("n")).alias("median_all"),
        F.percentile(F.when(~F.col("_late"), F.col("value")), 0.5, F.col("n")).alias("median_on_time"),
    )


LATE_LINE_EFFECT_SQL = f"WITH {DISTINCT_LINES}, flagged AS (SELECT *, loaded_at >= {_WEEK_START_SQL} + INTERVAL 14 DAY AS late FROM lines)\n" + "\nUNION ALL\n".join(
    f"SELECT week, '{m}' AS measure, count(*) FILTER (WHERE late) AS late_lines, "
    f"median({m})::DOUBLE AS median_all, median({m}) FILTER (WHERE NOT late)::DOUBLE AS median_on_time "
    f"FROM flagged GROUP BY week"
    for m in LATE_MEASURES
)


def return_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and sent back per week and per value of each key, and the share sent back, which medians hide."""
    history = read_history(spark, data_dir).where(F.col("sold_units").isNotNull() & F.col("returned_units").isNotNull())
    lines = distinct_lines(history.select("line_id", "week", *KEYS, "sold_units", "returned_units"))
    groups = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).cast("long").alias("label")) for name in ("week", *KEYS)]))
    totals = lines.select(groups.alias("_group"), "sold_units", "returned_units").groupBy("_group.dimension", "_group.label").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("returned_units") > 0).alias("returning_lines"),
        F.sum("sold_units").alias("sold_units"), F.sum("returned_units").alias("returned_units"))
    return totals.withColumn("return_rate", F.try_divide("returned_units", "sold_units"))


RETURN_RATE_PROFILE_SQL = (
    f"WITH {DISTINCT_LINES}, known AS (SELECT * FROM lines WHERE sold_units IS NOT NULL AND returned_units IS NOT NULL)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS dimension, {name}::BIGINT AS label, count(*) AS lines, count(*) FILTER (returned_units > 0) AS returning_lines, "
        "sum(sold_units)::BIGINT AS sold_units, sum(returned_units)::BIGINT AS returned_units, "
        f"sum(returned_units) / nullif(sum(sold_units), 0)::DOUBLE AS return_rate FROM known GROUP BY {name}" for name in ("week", *KEYS)))
