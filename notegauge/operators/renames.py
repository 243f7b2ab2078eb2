"""Detect renamed notes, which the history records as one file name removed and another added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from notegauge.operators import day_sets
from notegauge.operators.calendar import (
    CONTENT_COLUMNS,
    NOTE_KEY,
    SNAPSHOT_KEY,
    window_by_date,
)
from notegauge.operators.skew import join_salted, join_splittable
from notegauge.sources.scratch import materialize


def _detect_presence_changes(versions: DataFrame) -> DataFrame:
    """Find file names that 'appeared' or 'vanished' (``move``) between consecutive snapshots.

    ``step_date`` is the later of the two dates; ``snapshot_date`` is the one containing the name.
    """
    day = col("snapshot_date")
    calendar = day_sets.explode_day_bitmaps(
        day_sets.merge_day_bitmaps(versions)
    ).withColumns(
        {
            "previous_date": lag(day).over(window_by_date()),
            "next_date": lead(day).over(window_by_date()),
        }
    )
    note_window = Window.partitionBy(*NOTE_KEY).orderBy("first_day")

    def build_boundary(
        change_type: str, date_col: str, nearest_seen_col: str
    ) -> Column:
        return struct(
            lit(change_type).alias("move"),
            col(date_col).alias("snapshot_date"),
            col(nearest_seen_col).alias("nearest_sighting"),
        )

    boundary_pair = array(
        build_boundary("appeared", "first_day", "before"),
        build_boundary("vanished", "last_day", "after"),
    )
    boundaries = (
        day_sets.explode_day_intervals(day_sets.merge_day_bitmaps(versions, "filename"))
        .withColumn("before", lag("last_day").over(note_window))
        .withColumn("after", lead("first_day").over(note_window))
        .select(*NOTE_KEY, inline(boundary_pair))
    )
    is_added = col("move") == "appeared"
    adjacent_date = when(is_added, col("previous_date")).otherwise(col("next_date"))
    return (
        join_salted(boundaries, calendar, SNAPSHOT_KEY, spread_by="filename")
        .filter(
            adjacent_date.isNotNull()
            & ~adjacent_date.eqNullSafe(col("nearest_sighting"))
        )
        .select(*NOTE_KEY, "move", day, greatest(day, adjacent_date).alias("step_date"))
    )


def detect_renames(history: DataFrame) -> DataFrame:
    """Match file names removed and added in the same snapshot that have the same content.

    Content is word count, type and tags. Only unambiguous matches are kept; comparing the min and
    max name on each side checks this without generating candidate pairs.
    """
    day = col("snapshot_date")
    versions = materialize(
        day_sets.build_day_bitmaps(history, "filename", *CONTENT_COLUMNS)
    )
    changes = _detect_presence_changes(versions).withColumn(
        "period", day_sets.period_start(day)
    )

    def unique_filename(change_type: str) -> Column:
        filename = when(col("move") == change_type, col("filename"))
        return when(F.min(filename) == F.max(filename), F.min(filename))

    return (
        join_splittable(versions, changes, [*NOTE_KEY, "period"])
        .filter(day_sets.contains_day(col("days"), day))
        .groupBy(
            "collection_id", col("step_date").alias("snapshot_date"), *CONTENT_COLUMNS
        )
        .agg(
            unique_filename("vanished").alias("old_filename"),
            unique_filename("appeared").alias("new_filename"),
        )
        .dropna(subset=["old_filename", "new_filename"])
        .groupBy(*SNAPSHOT_KEY, "old_filename", "new_filename")
        .agg(F.max("word_count").alias("word_count"))
    )
