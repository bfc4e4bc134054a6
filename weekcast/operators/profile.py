"""Median profiles of measures by a dimension, as tables of chart series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.operators.stats import summarize_histogram, value_histogram


def grouped_median(df: DataFrame, by: Sequence[str], measure: str, alias: str,
                   with_lines: bool = False) -> DataFrame:
    """Exact median of ``measure`` per group (nulls ignored; null groups kept).

    A group whose values are all null gets a null median. With ``with_lines``
    the row count of each group is added as ``lines``.
    """
    hist = df.groupBy(*by, F.col(measure).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    aggs = [F.percentile(F.col("value"), 0.5, F.col("n")).alias(alias)]
    if with_lines:
        aggs.insert(0, F.sum("n").cast("long").alias("lines"))
    return hist.groupBy(*by).agg(*aggs)


def median_series(df: DataFrame, series: Sequence[tuple[str, str]]) -> DataFrame:
    """Medians of several (dimension, measure) series in one pass.

    Returns (dimension, label, measure, median): one row per series and
    dimension value present, labels cast to bigint. Each row is exploded once
    per series, counted per (series, label, value) with map-side combine, then
    reduced to medians.
    """
    entries = [
        F.struct(
            F.lit(dim).alias("dimension"),
            F.col(dim).cast("long").alias("label"),
            F.lit(measure).alias("measure"),
            F.col(measure).cast("long").alias("value"),
        )
        for dim, measure in series
    ]
    rows = df.select(F.explode(F.array(*entries)).alias("_s")).select("_s.*")
    hist = value_histogram(rows, ["dimension", "label", "measure"])
    out = summarize_histogram(hist, ["dimension", "label", "measure"], ["median"])
    return out.select("dimension", "label", "measure", "median")
