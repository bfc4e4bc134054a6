"""Names and levels of the quantile statistics.

Quantiles are exact and interpolated linearly at position (n-1)*q of the sorted
values. ``percentile`` with a frequency column lets a quantile be computed from
a value histogram (value, count) instead of raw rows, which is how the
operators keep hot groups cheap: the histogram of a group is bounded by its
number of distinct values, not its number of rows.
"""

from __future__ import annotations

# Statistic name -> quantile level, in the order features are produced.
QUANTILE_LEVELS: dict[str, float] = {
    "p5": 0.05,
    "p25": 0.25,
    "median": 0.5,
    "p75": 0.75,
    "p95": 0.95,
}

# Statistic name -> feature column suffix (KEY_<suffix>).
FEATURE_SUFFIX: dict[str, str] = {
    "median": "median",
    "p5": "5pct",
    "p25": "25pct",
    "p75": "75pct",
    "p95": "95pct",
    "demand_range": "range",
}
