"""Statistics of training demand: per key value, per client and global.

These tables are what the encoders apply and what a forecaster inspects to
see how demand spreads within each depot, channel, route, client and product.
Training lines are the distinct line ids with a known demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.changes import changed_keys
from weekcast.operators.stats import SUMMARY_STATS, category_summary as summarize_categories
from weekcast.operators.stats import global_stats, grouped_stats, key_value_rows
from weekcast.operators.weekly_summaries import quantiles_to_date, save_weekly_summaries
from weekcast.plans._sql import STAT_SQL, TRAINING_LINES, per_key_union
from weekcast.schemas import KEYS, TARGET
from weekcast.session import job_dir
from weekcast.sources.history import training_lines
from weekcast.sources.tables import read_history


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct training lines of the history in ``data_dir``."""
    return training_lines(read_history(spark, data_dir))


def _no_demand_error(what: str):
    return F.raise_error(F.lit(f"{what}: no training line has a demand"))


def category_median_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median demand per value of each key: (key_name, key_value, median_demand)."""
    s = summarize_categories(_training(spark, data_dir), KEYS, TARGET, ["median"], include_global=False)
    return s.select("key_name", "key_value", F.col("median").alias("median_demand"))


CATEGORY_MEDIAN_DEMAND_SQL = (
    f"WITH {TRAINING_LINES}\n" + per_key_union(f"{STAT_SQL['median']}::DOUBLE AS median_demand")
)


def category_demand_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and third quartile of demand per value of each key."""
    s = summarize_categories(_training(spark, data_dir), KEYS, TARGET, ["p25", "p75"], include_global=False)
    return s.select("key_name", "key_value", "p25", "p75")


CATEGORY_DEMAND_QUARTILES_SQL = f"WITH {TRAINING_LINES}\n" + per_key_union(
    f"{STAT_SQL['p25']}::DOUBLE AS p25, {STAT_SQL['p75']}::DOUBLE AS p75")


def category_demand_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand range (max - min) per value of each key."""
    s = summarize_categories(_training(spark, data_dir), KEYS, TARGET, ["demand_range"], include_global=False)
    return s.select("key_name", "key_value", "demand_range")


CATEGORY_DEMAND_RANGE_SQL = f"WITH {TRAINING_LINES}\n" + per_key_union(
    f"{STAT_SQL['demand_range']}::DOUBLE AS demand_range")


def category_summary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Count, five quantiles and range of demand per key value, plus the global row 'all'.

    The table is written (replacing an earlier one) so scoring can reuse it
    without refitting; the result is read back from the written table.
    """
    s = summarize_categories(_training(spark, data_dir), KEYS, TARGET, SUMMARY_STATS, include_global=True)
    path = output or job_dir(spark, "category_summary", fresh=True)
    s.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_SUMMARY_COLS = "count(*) AS lines, " + ", ".join(f"{STAT_SQL[s]}::DOUBLE AS {s}" for s in SUMMARY_STATS)
CATEGORY_SUMMARY_SQL = (
    f"WITH {TRAINING_LINES}\n" + per_key_union(_SUMMARY_COLS)
    + f"\nUNION ALL\nSELECT 'all' AS key_name, NULL::BIGINT AS key_value, {_SUMMARY_COLS} FROM training"
)


def global_median_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training line count and median demand over all training lines; fails with none."""
    g = global_stats(_training(spark, data_dir), TARGET, ["median"])
    return g.select("lines", F.when(F.col("lines") > 0, F.col("median")).otherwise(
        _no_demand_error("global median").cast("double")).alias("median_demand"))


GLOBAL_MEDIAN_DEMAND_SQL = (
    f"WITH {TRAINING_LINES}\nSELECT count(*) AS lines, median(demand)::DOUBLE AS median_demand FROM training"
)


def global_demand_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global P5, P25, median, P75 and P95 of training demand; fails with no training line."""
    g = global_stats(_training(spark, data_dir), TARGET, ["p5", "p25", "median", "p75", "p95"])
    ok = F.col("lines") > 0
    names = {"p5": "p5", "p25": "p25", "median": "p50", "p75": "p75", "p95": "p95"}
    return g.select(*[F.when(ok, F.col(s)).otherwise(_no_demand_error("global percentiles").cast("double"))
                      .alias(a) for s, a in names.items()])


GLOBAL_DEMAND_PERCENTILES_SQL = (
    f"WITH {TRAINING_LINES}\nSELECT {STAT_SQL['p5']}::DOUBLE AS p5, {STAT_SQL['p25']}::DOUBLE AS p25, "
    f"{STAT_SQL['median']}::DOUBLE AS p50, {STAT_SQL['p75']}::DOUBLE AS p75, "
    f"{STAT_SQL['p95']}::DOUBLE AS p95 FROM training"
)


def global_demand_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest training demand and their difference; fails with no training line."""
    g = _training(spark, data_dir).agg(F.count(F.lit(1)).alias("_n"), F.min(TARGET).alias("min_demand"),
                                      F.max(TARGET).alias("max_demand"))
    ok = F.col("_n") > 0
    return g.select(
        F.when(ok, F.col("min_demand")).otherwise(_no_demand_error("global range").cast("long")).alias("min_demand"),
        F.col("max_demand"),
        (F.col("max_demand") - F.col("min_demand")).cast("double").alias("demand_range"),
    )


GLOBAL_DEMAND_RANGE_SQL = (
    f"WITH {TRAINING_LINES}\nSELECT min(demand) AS min_demand, max(demand) AS max_demand, "
    "(max(demand) - min(demand))::DOUBLE AS demand_range FROM training"
)


def client_median_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training line count and median demand per client (null clients form no row)."""
    lines = _training(spark, data_dir).where(F.col("client_id").isNotNull())
    s = grouped_stats(lines, ["client_id"], TARGET, ["median"])
    return s.select("client_id", "lines", F.col("median").alias("median_demand"))


CLIENT_MEDIAN_DEMAND_SQL = (
    f"WITH {TRAINING_LINES}\nSELECT client_id, count(*) AS lines, median(demand)::DOUBLE AS median_demand "
    "FROM training WHERE client_id IS NOT NULL GROUP BY client_id"
)

# Output names of the key cardinality columns, in key order.
CARDINALITY_NAMES = {"depot_id": "depots", "channel_id": "channels", "route_id": "routes",
                     "client_id": "clients", "product_id": "products"}


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null depots, channels, routes, clients and products over all lines."""
    h = read_history(spark, data_dir)
    return h.agg(*[F.count_distinct(k).alias(n) for k, n in CARDINALITY_NAMES.items()])


KEY_CARDINALITY_SQL = "SELECT " + ", ".join(
    f"count(DISTINCT {k}) AS {n}" for k, n in CARDINALITY_NAMES.items()) + " FROM demand_history"


def changed_keys_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and week, how many values appear, appear for the first time, or vanish: how fast statistics go stale."""
    return changed_keys(read_history(spark, data_dir).select("week", *KEYS), KEYS)


def _changed_keys_sql() -> str:
    seen = " UNION ".join(f"SELECT '{key}' AS key_name, {key} AS key_value, week FROM demand_history WHERE {key} IS NOT NULL" for key in KEYS)
    return (f"WITH seen AS ({seen}), weeks AS (SELECT week, lag(week) OVER (ORDER BY week) AS before FROM "
            "(SELECT DISTINCT week FROM demand_history)), names AS (SELECT unnest(['" + "', '".join(KEYS) + "']) AS key_name)\n"
            "SELECT key_name, week, (SELECT count(*) FROM seen s WHERE s.key_name = n.key_name AND s.week = w.week) AS present, "
            "(SELECT count(*) FROM (SELECT key_value FROM seen s WHERE s.key_name = n.key_name AND s.week = w.week EXCEPT "
            "SELECT key_value FROM seen s WHERE s.key_name = n.key_name AND s.week = w.before)) AS appeared, "
            "(SELECT count(*) FROM (SELECT key_value FROM seen s WHERE s.key_name = n.key_name AND s.week = w.week EXCEPT "
            "SELECT key_value FROM seen s WHERE s.key_name = n.key_name AND s.week < w.week)) AS first_seen, "
            "(SELECT count(*) FROM (SELECT key_value FROM seen s WHERE s.key_name = n.key_name AND s.week = w.before EXCEPT "
            "SELECT key_value FROM seen s WHERE s.key_name = n.key_name AND s.week = w.week)) AS vanished\nFROM names n CROSS JOIN weeks w")


CHANGED_KEYS_BY_WEEK_SQL = _changed_keys_sql()


def approx_key_cardinality(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct key values, from mergeable HyperLogLog sketches.

    With ``lg_config_k`` = 14 the relative standard error is about 0.8%; small
    sets are counted by coupon lists inside the sketch and come out exact.
    """
    h = read_history(spark, data_dir)
    sketches = h.agg(*[F.hll_sketch_agg(k, lg_config_k).alias(n) for k, n in CARDINALITY_NAMES.items()])
    return sketches.select(*[F.hll_sketch_estimate(n).cast("long").alias(n) for n in CARDINALITY_NAMES.values()])


def approx_category_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate P5, P25, median, P75 and P95 of demand per key value.

    ``percentile_approx`` keeps a bounded summary per group, so memory does not
    grow with a group's rows; each estimate is a demand value of the group with
    rank error at most n/``accuracy``.
    """
    rows = key_value_rows(_training(spark, data_dir), KEYS, TARGET, include_global=False)
    levels = [0.05, 0.25, 0.5, 0.75, 0.95]
    q = rows.groupBy("key_name", "key_value").agg(F.percentile_approx("value", levels, accuracy).alias("_q"))
    return q.select("key_name", "key_value",
                    *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p5", "p25", "median", "p75", "p95"])])


def approx_global_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate global P5, P25, median, P75 and P95 of demand (rank error at most n/``accuracy``)."""
    levels = [0.05, 0.25, 0.5, 0.75, 0.95]
    q = _training(spark, data_dir).agg(F.percentile_approx(TARGET, levels, accuracy).alias("_q"))
    return q.select(*[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p5", "p25", "p50", "p75", "p95"])])


def hot_key_shares(spark: SparkSession, data_dir: str, min_share: float = 0.001) -> DataFrame:
    """Per key, the values holding at least ``min_share`` of all training lines.

    These are the values that dominate per-key statistics and that the
    lookups spread over several partitions (a catch-all client, a main
    channel, best-selling products). Columns: key_name, key_value, lines and
    share of all training lines.
    """
    s = summarize_categories(_training(spark, data_dir), KEYS, TARGET, [], include_global=True)
    total = s.where(F.col("key_name") == "all").select(F.col("lines").alias("_total"))
    keyed = s.where(F.col("key_name") != "all")
    total_lines = total.first()
    if total_lines is None or not total_lines["_total"]:
        raise ValueError("no training line has a demand")
    n = int(total_lines["_total"])
    return keyed.select("key_name", "key_value", "lines", (F.col("lines") / F.lit(float(n))).alias("share")).where(
        F.col("share") >= F.lit(float(min_share)))


HOT_KEY_SHARES_SQL = (
    f"WITH {TRAINING_LINES}, per_key AS (\n" + per_key_union("count(*) AS lines") + ")\n"
    "SELECT key_name, key_value, lines, lines / (SELECT count(*) FROM training)::DOUBLE AS share FROM per_key "
    "WHERE lines / (SELECT count(*) FROM training)::DOUBLE >= 0.001"
)


def merged_weekly_quantiles(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Per key value and week, demand quantiles up to that week, merged from saved weekly summaries.

    The history's weeks are summarized first. With ``summaries``, a folder that other runs share, weeks
    that are not in the history keep the summaries they have there.
    """
    path = summaries or job_dir(spark, "merged_weekly_quantiles", fresh=True)
    save_weekly_summaries(_training(spark, data_dir), path, KEYS, TARGET)
    return quantiles_to_date(spark, path)
