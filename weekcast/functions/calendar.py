"""The sales calendar: week ``w`` starts on 2026-01-05 00:00 UTC plus 7*(w-1) days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2026-01-05 00:00:00 UTC, the start of week 1, in microseconds since the epoch.
WEEK_ONE_START_MICROS = 1_767_571_200 * 1_000_000
MICROS_PER_DAY = 86_400 * 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start_micros(week) -> Column:
    """Start of a week as microseconds since the epoch (UTC, session-zone free)."""
    return F.lit(WEEK_ONE_START_MICROS) + (_col(week).cast("long") - 1) * F.lit(7 * MICROS_PER_DAY)


def week_start(week) -> Column:
    """Start of a week as a timestamp."""
    return F.timestamp_micros(week_start_micros(week))


def loaded_late(loaded_at, week, days_after_start: int = 14) -> Column:
    """True when a line loaded at or after its week's start plus ``days_after_start`` days."""
    return F.unix_micros(_col(loaded_at)) >= week_start_micros(week) + F.lit(days_after_start * MICROS_PER_DAY)
