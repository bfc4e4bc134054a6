"""Which key values appear and vanish from week to week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.operators.stats import key_value_rows


def changed_keys(lines: DataFrame, keys: Sequence[str], week: str = "week") -> DataFrame:
    """(key_name, week, present, appeared, first_seen, vanished): distinct values of each key per week.

    ``appeared`` counts values absent from the week before, ``first_seen`` those absent from all earlier
    weeks, ``vanished`` those of the week before that are gone. Weeks without lines are skipped, nulls
    are no value. Lines shrink to one row per value and week before they are shuffled.
    """
    # One row per week.
    weeks = lines.select(F.col(week).alias("week")).distinct().withColumn("place", F.row_number().over(Window.orderBy("week")))
    seen = key_value_rows(lines, keys, week, include_global=False).distinct().join(
        F.broadcast(weeks), F.col("value") == F.col("week"))
    by_week = Window.partitionBy("key_name", "key_value").orderBy("place")
    before, after = F.lag("place").over(by_week), F.lead("place").over(by_week)
    marked = seen.select("key_name", "place", before.isNull().alias("first"),
                         F.coalesce(before != F.col("place") - 1, F.lit(True)).alias("new"),
                         F.coalesce(after != F.col("place") + 1, F.lit(True)).alias("last"))
    here = F.struct("place", F.lit(1).alias("present"), F.col("new").cast("int").alias("appeared"),
                    F.col("first").cast("int").alias("first_seen"), F.lit(0).alias("vanished"))
    gone = F.struct((F.col("place") + 1).alias("place"), *[F.lit(0).alias(name) for name in ("present", "appeared", "first_seen")],
                    F.lit(1).alias("vanished"))
    counts = ("present", "appeared", "first_seen", "vanished")
    counted = marked.select("key_name", F.explode(F.when(F.col("last"), F.array(here, gone)).otherwise(F.array(here))).alias("one")).groupBy(
        "key_name", "one.place").agg(*[F.sum(f"one.{name}").alias(name) for name in counts])
    every = weeks.select("*", F.explode(F.array(*map(F.lit, keys))).alias("key_name"))
    return every.join(counted, ["key_name", "place"], "left").select(
        "key_name", "week", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts])
