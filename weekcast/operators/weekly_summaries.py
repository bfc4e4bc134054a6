"""Quantiles kept current from saved weekly summaries, without reading older lines again.

A summary is a KLL sketch of a week's target values. Sketches merge, so the quantiles up to any week
come from the summaries alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.functions.quantiles import QUANTILE_LEVELS
from weekcast.operators.stats import key_value_rows

# Groups of up to this many lines are kept whole. In larger ones an estimate's rank is off by 0.3 % of
# the lines at most, with 99 % confidence.
SKETCH_SIZE = 2_000


def save_weekly_summaries(lines: DataFrame, path: str, keys: Sequence[str], target: str, week: str = "week",
                          sketch_size: int = SKETCH_SIZE) -> None:
    """Write one summary per key value and week of ``lines``, and per week over all lines with key name 'all'.

    Each week has a folder of its own below ``path``. The weeks that ``lines`` hold are replaced, the
    others stay as they are.
    """
    measured = lines.where(F.col(target).isNotNull()).select(*keys, F.struct(F.col(week).alias("week"), F.col(target).alias("value")).alias("_m"))
    (key_value_rows(measured, keys, "_m").groupBy("key_name", "key_value", "value.week").agg(
        F.count(F.lit(1)).alias("lines"), F.kll_sketch_agg_bigint("value.value", sketch_size).alias("sketch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week").parquet(path))


def quantiles_to_date(spark: SparkSession, path: str, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """(key_name, key_value, week, lines, p5, p25, median, p75, p95) for each saved summary, its own and all earlier weeks' lines together."""
    to_date = Window.partitionBy("key_name", "key_value").orderBy("week")
    merged = spark.read.parquet(path).select(
        "key_name", "key_value", "week", F.sum("lines").over(to_date).alias("lines"),
        F.kll_merge_agg_bigint("sketch", sketch_size).over(to_date).alias("sketch"))
    return merged.select("key_name", "key_value", "week", "lines", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(level)).cast("double").alias(name) for name, level in QUANTILE_LEVELS.items()])
