"""Exact grouped statistics of a measure.

Every statistic is computed in two aggregations. The first counts rows per
(group, value): a code-generated hash aggregate with map-side combine, so a
hot group (a key holding a third of all rows) shrinks to one row per distinct
value before anything is shuffled. The second turns each group's histogram
into exact quantiles with ``percentile(value, levels, count)``, plus the
count, minimum and maximum. Many keys are handled in one pass by exploding
each row into one (key_name, key_value) pair per key, plus an optional global
pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.functions.quantiles import QUANTILE_LEVELS

# Name of the global group in a category summary.
GLOBAL_GROUP = "all"

# Statistics a summary can hold, in output order.
SUMMARY_STATS: tuple[str, ...] = ("p5", "p25", "median", "p75", "p95", "demand_range")


def common_key_type(df: DataFrame, keys: Sequence[str]) -> T.DataType:
    """One type all keys can be cast to: bigint for integral keys, else string."""
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if all(isinstance(df.schema[k].dataType, integral) for k in keys):
        return T.LongType()
    return T.StringType()


def key_value_rows(lines: DataFrame, keys: Sequence[str], value: str,
                   include_global: bool = True) -> DataFrame:
    """Long form (key_name, key_value, value): one row per line and non-null key.

    With ``include_global`` every line also yields the pair (``'all'``, null).
    """
    kt = common_key_type(lines, keys)
    pairs = [F.struct(F.lit(k).alias("key_name"), F.col(k).cast(kt).alias("key_value")) for k in keys]
    if include_global:
        pairs.append(F.struct(F.lit(GLOBAL_GROUP).alias("key_name"), F.lit(None).cast(kt).alias("key_value")))
    exploded = lines.select(F.col(value).alias("value"), F.explode(F.array(*pairs)).alias("_g"))
    return exploded.select(
        F.col("_g.key_name").alias("key_name"), F.col("_g.key_value").alias("key_value"), "value"
    ).where(F.col("key_value").isNotNull() | (F.col("key_name") == GLOBAL_GROUP))


def value_histogram(rows: DataFrame, groups: Sequence[str], value: str = "value") -> DataFrame:
    """Count rows per group and value: (groups..., value, n)."""
    return rows.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n"))


def summarize_histogram(hist: DataFrame, groups: Sequence[str], stats: Sequence[str],
                        value: str = "value", count: str = "n") -> DataFrame:
    """Exact statistics per group from a value histogram.

    ``stats`` may hold quantile names (``p5``, ``p25``, ``median``, ``p75``,
    ``p95``), ``demand_range`` (max - min), ``min`` and ``max``. The result also
    has ``lines``, the number of non-null values. All statistics are doubles.
    """
    levels = [QUANTILE_LEVELS[s] for s in stats if s in QUANTILE_LEVELS]
    aggs = [F.sum(F.when(F.col(value).isNotNull(), F.col(count))).cast("long").alias("lines")]
    if levels:
        aggs.append(F.percentile(F.col(value), levels, F.col(count)).alias("_q"))
    aggs += [F.min(value).alias("_min"), F.max(value).alias("_max")]
    agg = hist.groupBy(*groups).agg(*aggs)
    out = [F.col(g) for g in groups] + [F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines")]
    qi = 0
    for s in stats:
        if s in QUANTILE_LEVELS:
            out.append(F.col("_q")[qi].cast("double").alias(s))
            qi += 1
        elif s == "demand_range":
            out.append((F.col("_max") - F.col("_min")).cast("double").alias(s))
        elif s == "min":
            out.append(F.col("_min").alias("min"))
        elif s == "max":
            out.append(F.col("_max").alias("max"))
        else:
            raise ValueError(f"unknown statistic {s!r}")
    return agg.select(*out)


def category_summary(lines: DataFrame, keys: Sequence[str], value: str,
                     stats: Sequence[str] = SUMMARY_STATS, include_global: bool = True) -> DataFrame:
    """Statistics of ``value`` per value of each key, each key grouped on its own.

    Columns: key_name, key_value, lines, then ``stats``. Null key values form no
    group. With ``include_global`` one more row (``'all'``, null) covers every
    line and serves as the fallback for unseen keys.
    """
    rows = key_value_rows(lines.where(F.col(value).isNotNull()), keys, value, include_global)
    return summarize_histogram(value_histogram(rows, ["key_name", "key_value"]), ["key_name", "key_value"], stats)


def grouped_stats(df: DataFrame, groups: Sequence[str], value: str,
                  stats: Sequence[str] = ("median",)) -> DataFrame:
    """Statistics of ``value`` per group; nulls in ``value`` are ignored, null groups kept."""
    hist = value_histogram(df.select(*groups, F.col(value).alias("value")), groups)
    return summarize_histogram(hist, groups, stats)


def global_stats(lines: DataFrame, value: str, stats: Sequence[str] = SUMMARY_STATS) -> DataFrame:
    """One row of statistics of ``value`` over all rows (nulls ignored)."""
    hist = lines.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    return summarize_histogram(hist, [], stats)
