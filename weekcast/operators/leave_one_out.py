"""Medians over the other rows of a group, so that a row's own target stays out of its features.

Without one row, a group's two middle values are each one of two neighbours in the sorted order of
the whole group; the row's own value tells which. So four values per group encode every row, and
they come from value histograms: no group is ever sorted row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.operators.encoding import QuantileTargetEncoderModel, feature_name, feature_names, materialize
from weekcast.operators.stats import GLOBAL_GROUP, key_value_rows, value_histogram

#: The lower and the upper middle value of the other rows, each with its next value in the whole group.
MIDDLE_VALUES = ("low", "after_low", "high", "after_high")


def middle_values(rows: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    """``MIDDLE_VALUES`` per key value held by at least two rows, and over all rows."""
    groups = ["key_name", "key_value"]
    group = Window.partitionBy(*groups)
    counted = value_histogram(key_value_rows(rows, keys, target), groups).select(
        *groups, "value", F.sum("n").over(group.orderBy("value")).alias("up_to"), F.sum("n").over(group).alias("lines"))
    low, high = F.floor((F.col("lines") - 2) / 2), F.floor((F.col("lines") - 1) / 2)
    found = [F.min(F.when((F.col("lines") > 1) & (F.col("up_to") > rank), F.col("value"))).cast("double").alias(name)
             for name, rank in zip(MIDDLE_VALUES, (low, low + 1, high, high + 1))]
    return counted.where((F.col("lines") > 1) | (F.col("key_name") == GLOBAL_GROUP)).groupBy(*groups, "lines").agg(*found)


def leave_one_out_medians(rows: DataFrame, keys: Sequence[str], target: str) -> DataFrame:
    """``rows`` with KEY_median per key: the median ``target`` of the other rows with the row's key value.

    A null key, or one that no other row has, takes the median of all other rows; a single row has
    none and gets null. ``target`` must not be null.
    """
    model = QuantileTargetEncoderModel(materialize(middle_values(rows, keys, target)), keys, MIDDLE_VALUES,
                                       {name: name for name in MIDDLE_VALUES})

    def middle(key: str, name: str) -> Column:
        at, after = F.col(feature_name(key, name)), F.col(feature_name(key, f"after_{name}"))
        return F.when(F.col(target) > at, at).otherwise(after)

    return model.transform(rows).withColumns(
        {f"{key}_median": (middle(key, "low") + middle(key, "high")) / 2 for key in keys}
    ).drop(*feature_names(keys, MIDDLE_VALUES))
