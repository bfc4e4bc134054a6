"""Statistics as they stood before each week, so that features never hold later demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.operators.encoding import QuantileTargetEncoderModel, feature_name, feature_names, materialize
from weekcast.operators.stats import GLOBAL_GROUP, key_value_rows, summarize_histogram


def statistics_before(lines: DataFrame, keys: Sequence[str], target: str, week: str, stats: Sequence[str]) -> DataFrame:
    """(key_name, key_value, week, lines, ``stats``): over the lines of earlier weeks with the key value.

    There is a row for each later week in which a key value occurs again, and with key name 'all' one for
    each week but the first. Lines are counted once, per key value, week and target; each week then adds
    up the counts of the weeks before it.
    """
    groups = ["key_name", "key_value"]
    measured = lines.where(F.col(target).isNotNull()).select(*keys, F.struct(F.col(week).alias("week"), F.col(target).alias("value")).alias("_m"))
    weekly = key_value_rows(measured, keys, "_m").groupBy(*groups, "value.week", "value.value").agg(F.count(F.lit(1)).alias("n"))
    weeks = weekly.withColumn("weeks", F.collect_set("week").over(Window.partitionBy(*groups)))
    later = F.filter("weeks", lambda one: one > F.col("week"))
    before = weeks.select(*groups, F.explode(later).alias("as_of"), "value", "n").groupBy(*groups, "as_of", "value").agg(F.sum("n").alias("n"))
    return summarize_histogram(before, [*groups, "as_of"], stats).withColumnRenamed("as_of", "week")


def encode_as_of(lines: DataFrame, keys: Sequence[str], target: str, stats: Sequence[str], week: str = "week") -> DataFrame:
    """``lines`` with KEY_<stat> per key, over the lines of earlier weeks with the line's key value.

    A null key, or one without earlier lines, takes the statistic over all earlier lines. Features of the
    first week are null.
    """
    found = materialize(statistics_before(lines, keys, target, week, stats))
    # The lookups take one key: week and key value together.
    by_week = found.where(F.col("key_name") != GLOBAL_GROUP).withColumn("key_value", F.concat_ws(":", "week", "key_value")).drop("week")
    whole = lines.agg(F.lit(GLOBAL_GROUP).alias("key_name"), F.lit(None).cast("string").alias("key_value"),
                      F.count(target).alias("lines"), *[F.lit(None).cast("double").alias(stat) for stat in stats])
    model = QuantileTargetEncoderModel(by_week.unionByName(whole), keys, stats, {stat: stat for stat in stats})
    asked = lines.select(F.struct("*").alias("_line"), F.col(week).alias("_week"), *[
        F.when(F.col(key).isNotNull(), F.concat_ws(":", week, key)).alias(key) for key in keys])
    # One row per week.
    general = F.broadcast(found.where(F.col("key_name") == GLOBAL_GROUP).select(
        F.col("week").alias("_as_of"), *[F.col(stat).alias(f"_all_{stat}") for stat in stats]))
    encoded = model.encode(asked, fill=False).join(general, F.col("_week") == F.col("_as_of"), "left")
    return encoded.withColumns({feature_name(key, stat): F.coalesce(feature_name(key, stat), f"_all_{stat}")
                                for key in keys for stat in stats}).select("_line.*", *feature_names(keys, stats))
