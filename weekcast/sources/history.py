"""Cleaning the delivery history.

Whole lines may be delivered more than once under the same ``line_id``; every
statistic counts a line once. Copies are identical in every column, so a
filter on any column can run before the de-duplication and reach the Parquet
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.schemas import TARGET


def distinct_lines(history: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per line id (a hash aggregate on ``key`` with map-side combine)."""
    return history.dropDuplicates([key])


def training_lines(history: DataFrame, target: str = TARGET, key: str = "line_id") -> DataFrame:
    """Distinct lines whose target is known: the rows every statistic is fitted on."""
    return distinct_lines(history.where(F.col(target).isNotNull()), key)


def fold_copies(history: DataFrame, key: str = "line_id", partitions: int | None = None) -> DataFrame:
    """One row per line id with a boolean ``_consistent``: true when all copies agree.

    One shuffle brings the copies of a line together. Exact copies collapse in
    a distinct over all columns, and the distinct contents are then counted per
    line id; more than one means two copies disagree (nulls and NaN group as
    equal). The columns hold the line's values when consistent.
    """
    others = [c for c in history.columns if c != key]
    folded = history.repartition(*([partitions] if partitions else []), key).dropDuplicates().groupBy(key).agg(
        F.count(F.lit(1)).alias("_contents"), *[F.first(c).alias(c) for c in others])
    return folded.select(F.col(key), *others, (F.col("_contents") == 1).alias("_consistent"))


def load_history(history: DataFrame, key: str = "line_id") -> DataFrame:
    """The clean training table: one row per line id, contents unchanged.

    Lines that share a line id must be identical in every column (nulls and NaN
    compare equal). If any two differ, evaluating the result raises an error.
    """
    folded = fold_copies(history, key)
    failure = F.raise_error(
        F.concat(F.lit("line_id "), F.col(key).cast("string"), F.lit(" carries two different contents"))
    )
    others = [c for c in history.columns if c != key]
    return folded.select(
        F.col(key),
        *[F.when(F.col("_consistent"), F.col(c)).otherwise(failure.cast(history.schema[c].dataType)).alias(c)
          for c in others],
    )


class ConflictingCopies(ValueError):
    """Two deliveries of one line id differ in content."""


def checked_lines(history: DataFrame, key: str = "line_id", partitions: int | None = None) -> DataFrame:
    """One row per line id, computed once (checkpointed to the shared folder when one is set).

    A line id with two different contents raises ``ConflictingCopies``.
    """
    folded = fold_copies(history, key, partitions)
    if folded.sparkSession.sparkContext.getCheckpointDir():
        folded = folded.checkpoint(eager=True)
    else:
        folded = folded.persist()
    bad = folded.where(~F.col("_consistent")).select(key).limit(1).collect()
    if bad:
        raise ConflictingCopies(f"line_id {bad[0][0]} carries two different contents")
    return folded.drop("_consistent")


def write_clean_history(history: DataFrame, path: str, key: str = "line_id") -> None:
    """Write the clean training table to ``path``, replacing an earlier load.

    Conflicting copies fail before the write starts and leave whatever is at ``path`` untouched.
    """
    checked_lines(history, key).write.mode("overwrite").parquet(path)


def save_bucketed_history(history: DataFrame, table: str, path: str, buckets: int | None = None,
                          key: str = "line_id") -> None:
    """Save the clean training table in the catalog as ``table``, in ``buckets`` buckets by line id.

    Jobs that group or join the table by line id then read it without a shuffle. The files go to
    ``path``, a new folder for each load, and ``table`` then points there. Conflicting copies fail
    before that and leave the earlier load in place. There are as many buckets as shuffle partitions
    unless given; rows are already dealt to them, so each bucket is one file.
    """
    buckets = buckets or int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (checked_lines(history, key, buckets).write.bucketBy(buckets, key).sortBy(key).mode("overwrite")
     .option("path", path).saveAsTable(table))


def last_week_split(lines: DataFrame, week: str = "week") -> tuple[DataFrame, DataFrame, int]:
    """Split lines into (fit, holdout, holdout week): the last week present is held out."""
    last = lines.agg(F.max(week)).first()[0]
    if last is None:
        raise ValueError("no lines to split")
    return lines.where(F.col(week) < last), lines.where(F.col(week) == last), int(last)
