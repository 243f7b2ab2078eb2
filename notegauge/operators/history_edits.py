"""Corrections to the stored history. Each takes the full history and returns an updated version."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    coalesce,
    col,
    transform,
    when,
)

from notegauge.functions.dates import week_start
from notegauge.functions.tags import clean_stored_tag
from notegauge.operators.calendar import SNAPSHOT_KEY, SnapshotSelection, latest_dates
from notegauge.operators.gains import is_within_lookback
from notegauge.settings import LOOKBACK_DAYS


def clean_tags(history: DataFrame) -> DataFrame:
    """Clean every stored tag once, preserving order, duplicates and nulls."""
    return history.withColumn("tags", transform("tags", clean_stored_tag))


def promote_tag_to_note_type(history: DataFrame, new_type: str) -> DataFrame:
    """Backfill ``new_type`` as the lowest-priority note type and remove it from the tags."""
    has_tag = array_contains("tags", new_type)
    return history.withColumns(
        {
            "note_type": coalesce("note_type", when(has_tag, new_type)),
            "tags": array_remove("tags", new_type),
        }
    )


def thin(
    history: DataFrame, dates: DataFrame, run_date: date, keep_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Downsample history older than ``keep_days`` days to the latest of each week's ``dates``."""
    is_recent = is_within_lookback(run_date, keep_days)
    latest_per_week = latest_dates(dates, week_start(col("snapshot_date"))).select(
        *SNAPSHOT_KEY
    )
    downsampled = SnapshotSelection(latest_per_week).rows_of(history.filter(~is_recent))
    return history.filter(is_recent).unionByName(downsampled)
