"""Estimates from ever narrower key combinations, each leaning on the wider one before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.operators.encoding import MEDIAN_STATS, QuantileTargetEncoder, feature_name


def _combinations(keys: Sequence[str]) -> dict[str, Column]:
    """The first key, the first two, and so on, each as one value; null if any of its keys is null."""
    known = [F.col(key).isNotNull() for key in keys]
    found = {}
    for size in range(1, len(keys) + 1):
        every = known[0]
        for one in known[1:size]:
            every = every & one
        found[f"_first_{size}"] = F.when(every, F.concat_ws(":", *[F.col(key).cast("string") for key in keys[:size]]))
    return found


def nested_estimates(lines: DataFrame, rows: DataFrame, keys: Sequence[str], target: str, prior_lines: float = 10.0) -> DataFrame:
    """``rows`` with an estimate per key and ``matched_keys``, the number of combinations that lines hold.

    KEY_estimate is the median ``target`` of the n lines that equal the row in this key and all before
    it, weighted by n, blended with the estimate before it, weighted by ``prior_lines``. The median over
    all lines comes first. Combinations without lines, and those with a null, keep the estimate before.
    """
    combined = _combinations(keys)
    model = QuantileTargetEncoder(tuple(combined), target, MEDIAN_STATS).fit(
        lines.select(*[value.alias(name) for name, value in combined.items()], target))
    found = model.encode(rows.withColumns(combined), fill=False, counts=True)
    estimate, matched = F.lit(model.fallbacks()["median"]), F.lit(0)
    for key, name in zip(keys, combined):
        count = F.coalesce(f"{name}_lines", F.lit(0))
        median = F.coalesce(feature_name(name, "median"), F.lit(0.0))
        found = found.withColumn(f"{key}_estimate", F.when(count == 0, estimate).otherwise(
            (count * median + prior_lines * estimate) / (count + prior_lines)))
        estimate, matched = F.col(f"{key}_estimate"), matched + (count > 0).cast("int")
    return found.select(*rows.columns, *[f"{key}_estimate" for key in keys], matched.alias("matched_keys"))
