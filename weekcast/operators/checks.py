"""Data checks before training and scoring, as (check_name, value) count tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.calendar import loaded_late
from weekcast.schemas import KEYS


def _long_table(row: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn a one-row frame of counts into (check_name, value) rows."""
    return row.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("value"))
                            for n in names])).alias("_c")
    ).select("_c.*")


def history_checks(history: DataFrame, key: str = "line_id", late_after_days: int = 14) -> DataFrame:
    """Counts of repeated lines, nulls per column, NaN amounts, demand-rule breaks and late lines.

    One shuffle: lines are folded per line id (copies are identical, so any
    copy's values stand for the line), then one global aggregate.
    """
    others = [c for c in history.columns if c != key]
    per_line = history.groupBy(key).agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.count(c).alias(f"_nn_{c}") for c in others],
        *[F.min(c).alias(c) for c in others],
    )
    sold, ret, dem = F.col("sold_units"), F.col("returned_units"), F.col("demand")
    rule_broken = (sold.isNotNull() & ret.isNotNull() & dem.isNotNull()
                   & (dem != F.greatest(sold - ret, F.lit(0))))
    aggs = [F.sum("_copies").alias("lines"), F.count(F.lit(1)).alias("distinct_lines")]
    aggs += [F.count_if(F.col(f"_nn_{c}") == 0).alias(f"null_{c}") for c in others]
    aggs += [F.count_if(F.isnan("sold_amount")).alias("nan_sold_amount"),
             F.count_if(F.isnan("returned_amount")).alias("nan_returned_amount"),
             F.count_if(rule_broken).alias("demand_rule_broken"),
             F.count_if(loaded_late("loaded_at", "week", late_after_days)).alias("late_lines")]
    row = per_line.agg(*aggs).withColumn("repeated_copies", F.col("lines") - F.col("distinct_lines"))
    names = (["lines", "distinct_lines", "repeated_copies"] + [f"null_{c}" for c in others]
             + ["nan_sold_amount", "nan_returned_amount", "demand_rule_broken", "late_lines"])
    return _long_table(row, names)


def request_checks(requests: DataFrame, keys: Sequence[str] = KEYS, id_col: str = "request_id",
                   week: str = "week") -> DataFrame:
    """Counts of requests, distinct ids, null keys, repeated key sets and requests per week.

    Evaluating the result fails when a request id repeats.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    sets = requests.groupBy(week, *keys).agg(F.count(F.lit(1)).alias("_n"))
    ids = requests.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    base = requests.agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(F.col(k).isNull()).alias(f"null_{k}") for k in keys],
        F.count_if(any_null).alias("any_null_key"),
    )
    distinct = ids.agg(F.count(F.lit(1)).alias("distinct_request_ids"),
                       F.count_if(F.col("_n") > 1).alias("_repeated_ids"))
    repeated = sets.agg(F.sum(F.col("_n") - 1).alias("repeated_key_requests"))
    checked = distinct.select(
        F.when(F.col("_repeated_ids") == 0, F.col("distinct_request_ids")).otherwise(
            F.raise_error(F.lit("request_id repeats in the scoring table")).cast("long")
        ).alias("distinct_request_ids"))
    weeks = requests.groupBy(week).agg(F.count(F.lit(1)).alias("value")).select(
        F.concat(F.lit("week_"), F.col(week).cast("string")).alias("check_name"), F.col("value").cast("long"))
    head = _long_table(base, ["requests"])
    middle = _long_table(checked, ["distinct_request_ids"])
    nulls = _long_table(base, [f"null_{k}" for k in keys] + ["any_null_key"])
    rep = _long_table(repeated.fillna(0), ["repeated_key_requests"])
    return head.unionByName(middle).unionByName(nulls).unionByName(rep).unionByName(weeks)


def weekly_lateness(lines: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Per week: lines, late lines (loaded ``late_after_days`` after week start), first and last load."""
    return lines.groupBy("week").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(loaded_late("loaded_at", "week", late_after_days)).alias("late_lines"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def fallback_counts(flagged: DataFrame, keys: Sequence[str] = KEYS, prefix: str = "requests") -> DataFrame:
    """Per key: rows, rows with a null key, rows with an unseen key, and their sum.

    ``flagged`` carries the keys and a ``KEY_fallback`` flag per key (true when
    the key is null or unseen). Column names use ``prefix`` (``requests`` or ``lines``).
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for k in keys:
        aggs += [F.count_if(F.col(k).isNull()).alias(f"_null_{k}"),
                 F.count_if(F.col(k).isNotNull() & F.col(f"{k}_fallback")).alias(f"_unseen_{k}")]
    row = flagged.agg(*aggs)
    entries = [
        F.struct(
            F.lit(k).alias("key_name"),
            F.col("_rows").cast("long").alias(prefix),
            F.col(f"_null_{k}").cast("long").alias(f"null_{prefix}"),
            F.col(f"_unseen_{k}").cast("long").alias(f"unseen_{prefix}"),
            (F.col(f"_null_{k}") + F.col(f"_unseen_{k}")).cast("long").alias(f"fallback_{prefix}"),
        )
        for k in keys
    ]
    return row.select(F.explode(F.array(*entries)).alias("_k")).select("_k.*")
