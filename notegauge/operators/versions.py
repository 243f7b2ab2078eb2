"""File version history: a base copy followed by save and delete change events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from notegauge.functions.dates import date_range, minutes_interval
from notegauge.operators.measure import parse_files, explode_metric_rows
from notegauge.operators.skew import top_n_per_group
from notegauge.settings import LATE_AFTER_MINUTES, NOTE_TYPES


def versions_from_files(files: DataFrame) -> DataFrame:
    """Convert file table rows to the version schema, with a null ``change_id``."""
    return files.select(
        "file_path",
        "collection_id",
        "modified_at",
        lit(None).cast("long").alias("change_id"),
        lit(False).alias("is_delete"),
        "body",
    )


def versions_from_changes(changes: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert change events to the version schema plus ``extra_cols``. Deletes get a null body."""
    return changes.select(
        "file_path",
        "collection_id",
        col("changed_at").alias("modified_at"),
        "change_id",
        "is_delete",
        when(~col("is_delete"), col("body")).alias("body"),
        *extra_cols,
    )


def precedence() -> Column:
    """Return the version sort key: timestamp, then change ID, with the base copy first on ties."""
    return struct("modified_at", "change_id")


def latest_versions(versions: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest version of each file, optionally per ``group_cols``."""
    sort_order = [desc("modified_at"), desc_nulls_last("change_id")]
    return top_n_per_group(versions, ["file_path", *group_cols], sort_order, 1).drop(
        "place"
    )


def superseding_versions(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the candidates (one per file) that have no stored version or are newer than it.

    This drops duplicate deliveries and stale, late-arriving changes.
    """
    stored_precedence = stored.select("file_path", precedence().alias("held"))
    return (
        candidates.join(stored_precedence, "file_path", "left")
        .filter(col("held").isNull() | (precedence() > col("held")))
        .drop("held")
    )


def snapshots_between(
    files: DataFrame,
    changes: DataFrame,
    start_date: date,
    end_date: date,
    note_types: Sequence[str] = NOTE_TYPES,
) -> DataFrame:
    """Build metric rows for each date in a range, using the file state as of the start of the day.

    Each version is parsed once and then exploded over the dates it was valid. Only one version per
    file and day enters the window, regardless of how often the file was saved.
    """
    start, end = lit(start_date), lit(end_date)
    versions = (
        versions_from_files(files)
        .unionByName(versions_from_changes(changes))
        .filter(col("modified_at") < end.cast("timestamp_ntz"))
        .withColumn("stands_from", greatest(to_date("modified_at") + 1, start))
    )
    next_start = lead("stands_from").over(
        Window.partitionBy("file_path").orderBy("stands_from")
    )
    effective = (
        latest_versions(parse_files(versions), "stands_from")
        .withColumn("stands_until", coalesce(next_start - 1, end))
        .filter(col("word_count").isNotNull())
    )
    dates = date_range(col("stands_from"), col("stands_until"))
    return explode_metric_rows(effective, note_types).withColumn(
        "snapshot_date", explode(dates)
    )


def sync_health(
    changes: DataFrame, late_after_minutes: int = LATE_AFTER_MINUTES
) -> DataFrame:
    """Count duplicate, late and future-dated (clock skew) change events per collection.

    The maximum delay indicates how long a day's live metrics may still change.
    """
    delay = col("received_at") - col("changed_at")
    delivery_counts = changes.groupBy(
        "change_id", "collection_id", delay.alias("delay")
    ).count()
    return delivery_counts.groupBy("collection_id").agg(
        count("*").alias("changes"),
        F.sum(col("count") - 1).alias("repeated_deliveries"),
        count_if(col("delay") > minutes_interval(late_after_minutes)).alias(
            "late_changes"
        ),
        count_if(col("delay") < minutes_interval(0)).alias("clock_ahead_changes"),
        F.max("delay").cast("long").alias("longest_delay_seconds"),
    )
