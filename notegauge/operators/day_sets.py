"""Compress the history into bitmaps of the days on which each key occurs.

Most notes do not change from one day to the next, so the history is highly redundant. Building the
bitmaps takes one hash aggregation, and downstream sorts, windows and joins see far fewer rows.

Each row covers a 60-day ``period``, identified by its first day; ``days`` has one bit per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftleft,
    unix_date,
)

_PERIOD_DAYS = 60


def _day_offset(day: Column) -> Column:
    return pmod(unix_date(day), lit(_PERIOD_DAYS))


def _explode_day_offsets() -> Column:
    return explode(sequence(lit(0), lit(_PERIOD_DAYS - 1)))


def period_start(day: Column) -> Column:
    """Return the first day of the period containing ``day``."""
    return date_sub(day, _day_offset(day))


def contains_day(bitmap: Column, day: Column) -> Column:
    """Check whether ``day`` is set in the ``bitmap`` of its period."""
    return getbit(bitmap, _day_offset(day)) == 1


def build_day_bitmaps(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate snapshot dates into one ``days`` bitmap per collection, ``keys`` and period."""
    day = col("snapshot_date")
    bit = call_function("shiftleft", lit(1).cast("long"), _day_offset(day))
    by_period = df.groupBy("collection_id", *keys, period_start(day).alias("period"))
    return by_period.agg(bit_or(bit).alias("days"))


def merge_day_bitmaps(bitmaps: DataFrame, *keys: str) -> DataFrame:
    """Roll up bitmaps to a smaller set of ``keys`` with a bitwise OR."""
    return bitmaps.groupBy("collection_id", *keys, "period").agg(
        bit_or("days").alias("days")
    )


def explode_day_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Explode each bitmap into one row per ``snapshot_date`` it contains."""
    return (
        bitmaps.withColumn("offset", _explode_day_offsets())
        .filter(getbit("days", col("offset")) == 1)
        .withColumn("snapshot_date", date_add("period", col("offset")))
        .drop("period", "days", "offset")
    )


def explode_day_intervals(bitmaps: DataFrame) -> DataFrame:
    """Explode each bitmap into intervals of consecutive days, ``first_day`` to ``last_day``."""
    bitmap, offset = col("days"), col("offset")
    interval_starts = bitmap.bitwiseAND(bitwise_not(shiftleft(bitmap, 1)))
    shifted = call_function("shiftright", bitmap, offset)
    # Count the trailing ones: adding one clears exactly those bits.
    length = bit_count(shifted.bitwiseAND(bitwise_not(shifted + 1)))
    return (
        bitmaps.withColumn("offset", _explode_day_offsets())
        .filter(getbit(interval_starts, offset) == 1)
        .withColumns(
            {
                "first_day": date_add("period", offset),
                "last_day": date_add("period", offset + length - 1),
            }
        )
        .drop("period", "days", "offset")
    )


def interval_days() -> Column:
    """Return the number of days in an interval, including both endpoints."""
    return datediff("last_day", "first_day") + 1
