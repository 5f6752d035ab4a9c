"""Arithmetic on timezone-naive timetable timestamps.

``timestampdiff``, ``date_trunc`` and ``date_format`` convert through the session time zone and give
incorrect results around DST transitions, so these helpers avoid them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, substring_index, trunc


def moment(value: str | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a ``datetime`` or an ISO string such as ``2025-04-01 06:00``."""
    parsed = datetime.fromisoformat(value) if isinstance(value, str) else value
    if parsed.tzinfo:
        raise ValueError(f"timetable times have no time zone, but got {value!r}")
    return lit(parsed.isoformat()).cast("timestamp_ntz")


def exact_seconds(start: str, end: str) -> Column:
    """Return the seconds between two timestamp columns as a decimal, so sums don't depend on row order."""
    return expr(f"CAST({end} - {start} AS decimal(18, 6))")


def seconds_between(start: str, end: str) -> Column:
    return exact_seconds(start, end).cast("double")


def add_hours(time: Column, hours: Column | float) -> Column:
    """Add whole or fractional hours to a timestamp."""
    return time + expr("INTERVAL '1' HOUR") * hours


def month_start(time: Column) -> Column:
    """Return the first day of the month."""
    return trunc(time.cast("date"), "month")


def day_label(time: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD``."""
    return time.cast("date").cast("string")


def month_label(time: Column) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return substring_index(day_label(time), "-", 2)
