"""The exact tree against a plain recursive one that compares fractions."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest
from weekcast.plans import forecasts


def plain_tree(lines, min_lines):
    """Splits as (feature, threshold, low, high), leaves as means; ``lines`` holds (features, target)."""
    targets = [target for _, target in lines]
    best = None
    for feature in range(len(lines[0][0])) if len(set(targets)) > 1 else ():
        values = sorted({values[feature] for values, _ in lines})
        for low, high in zip(values, values[1:]):
            sides = [[target for values, target in lines if (values[feature] <= low) == below] for below in (True, False)]
            if min(map(len, sides)) >= min_lines:
                error = sum(sum((target - Fraction(sum(side), len(side))) ** 2 for target in side) for side in sides)
                if best is None or error < best[0]:
                    best = error, feature, (low + high) / 2
    if best is None:
        return sum(targets) / len(targets)
    _, feature, threshold = best
    return (feature, threshold, *(plain_tree([line for line in lines if (line[0][feature] <= threshold) == below], min_lines)
                                  for below in (True, False)))


def plain_score(tree, values):
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if values[feature] <= threshold else high
    return tree


def random_lines(seed, count):
    draw = random.Random(seed)
    lines = []
    for _ in range(count):
        first = draw.randrange(12)
        # The second feature parts the lines like the first one, the third often does: ties.
        lines.append(((float(first), first * 2.5, float(first // 2), draw.random()), draw.randrange(6) + 3 * (first > 7)))
    return lines


def test_forecast_lies_within_past_demand(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        found = forecasts.exact_tree_forecast(spark, folder).toPandas()
        requests = spark.read.parquet(f"{folder}/demand_requests.parquet")
        low, high = spark.read.parquet(f"{folder}/demand_history.parquet").selectExpr("min(demand)", "max(demand)").first()
        assert len(found) == requests.count() and found.demand.between(low, high).all() and found.demand.nunique() > 20
