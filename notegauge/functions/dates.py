"""Date arithmetic. Timestamps are timezone-naive; no result depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    sequence,
    to_date,
    trunc,
    unix_date,
    weekday,
    when,
)


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return date_sub(day, weekday(day))


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def date_range(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive, or null if ``start > end``."""
    return when(start <= end, sequence(start, end))


def minutes_interval(minutes: int) -> Column:
    """Build a day-time interval for comparison with a timestamp difference."""
    return make_dt_interval(mins=lit(minutes))


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(ts).cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def time_bucket(ts: Column, bucket_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    epoch_days = unix_date(to_date(ts)).cast("long")
    return floor(((epoch_days * 24 + hour(ts)) * 60 + minute(ts)) / bucket_minutes)
