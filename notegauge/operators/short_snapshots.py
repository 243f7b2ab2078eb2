"""Backfill notes missing from a short (incomplete) snapshot after a failed folder copy.

A short snapshot understates daily reading hours and distorts weekly gains. A note is treated as
missing rather than deleted if the nearest complete snapshots before and after both contain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from notegauge.operators.calendar import (
    CONTENT_COLUMNS,
    SNAPSHOT_KEY,
    SnapshotSelection,
    window_by_date,
)
from notegauge.operators.skew import join_splittable
from notegauge.operators.timeline import classify_snapshot_sizes


def find_short_snapshots_with_neighbours(history: DataFrame) -> DataFrame:
    """Return each short snapshot with its size and the nearest non-short dates before and after."""
    is_short = col("verdict").eqNullSafe("short")
    complete_date = when(~is_short, col("snapshot_date"))
    following_window = window_by_date().rowsBetween(1, Window.unboundedFollowing)
    neighbour_dates = {
        "source_date": F.max(complete_date).over(window_by_date()),
        "next_date": F.min(complete_date).over(following_window),
    }
    return (
        classify_snapshot_sizes(history)
        .withColumns(neighbour_dates)
        .filter(is_short)
        .withColumnsRenamed(
            {"total_pages": "pages_before", "total_words": "words_before"}
        )
        .select(*SNAPSHOT_KEY, *neighbour_dates, "pages_before", "words_before")
    )


def recover_missing_rows(history: DataFrame, short_snapshots: DataFrame) -> DataFrame:
    """Return backfill rows for ``short_snapshots``, copying missing notes from the source date."""
    short_date = col("snapshot_date").alias("short_date")
    dates_by_role = short_snapshots.select("*", short_date).unpivot(
        ["collection_id", "short_date"],
        ["source_date", "snapshot_date", "next_date"],
        "role",
        "day",
    )
    selected_snapshots = dates_by_role.dropna().withColumnRenamed(
        "day", "snapshot_date"
    )
    snapshot_rows = SnapshotSelection(selected_snapshots).rows_of(history)
    note_keys = ["collection_id", "short_date", "filename"]
    missing_notes = (
        snapshot_rows.groupBy(note_keys)
        .agg(sort_array(collect_set("role")).alias("roles"))
        .filter(col("roles") == lit(["next_date", "source_date"]))
    )
    source_rows = (
        snapshot_rows.filter(col("role") == "source_date")
        .select(*note_keys, *CONTENT_COLUMNS)
        .distinct()
    )
    restored_rows = join_splittable(source_rows, missing_notes, note_keys, "left_semi")
    return restored_rows.withColumnRenamed("short_date", "snapshot_date")


def summarize_repair(repaired_rows: DataFrame, restored_rows: DataFrame) -> DataFrame:
    """Summarize page and word counts before and after the repair.

    ``repaired_rows`` must already be joined with ``find_short_snapshots_with_neighbours``.
    """
    snapshot_cols = [*SNAPSHOT_KEY, "source_date", "next_date"]
    repaired_totals = repaired_rows.groupBy(
        *snapshot_cols, "pages_before", "words_before"
    ).agg(count("*").alias("pages_after"), F.sum("word_count").alias("words_after"))
    restored_counts = restored_rows.groupBy(*SNAPSHOT_KEY).agg(
        count_distinct("filename").alias("notes")
    )
    return repaired_totals.join(restored_counts, list(SNAPSHOT_KEY), "left").select(
        *snapshot_cols,
        zeroifnull("notes").alias("restored_notes"),
        "pages_before",
        "pages_after",
        "words_before",
        "words_after",
    )
