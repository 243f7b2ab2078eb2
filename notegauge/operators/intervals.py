"""Compact the history into one row per note version and validity interval (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    row_number,
    sequence,
)

from notegauge.operators import day_sets
from notegauge.operators.calendar import (
    CONTENT_COLUMNS,
    NOTE_KEY,
    SNAPSHOT_KEY,
    window_by_date,
)
from notegauge.operators.skew import join_salted


def to_intervals(history: DataFrame, snapshot_dates: DataFrame) -> DataFrame:
    """Collapse daily rows into note versions with validity intervals over ``snapshot_dates``.

    The encoding is lossless: ``from_intervals`` restores the history, including duplicate rows.
    """
    version_cols = ["filename", *CONTENT_COLUMNS, "copies"]
    # Partial aggregation barely reduces the row count. Co-locating all days of a version lets the
    # count and the bitmap aggregation share one shuffle, and the repeated values compress well.
    partitioned = history.repartition(*NOTE_KEY, *CONTENT_COLUMNS)
    daily_counts = partitioned.groupBy(*SNAPSHOT_KEY, *version_cols[:-1]).agg(
        count("*").alias("copies")
    )
    numbered_dates = snapshot_dates.select(
        "collection_id",
        col("snapshot_date").alias("first_day"),
        row_number().over(window_by_date()).alias("date_no"),
    )
    day_intervals = day_sets.explode_day_intervals(
        day_sets.build_day_bitmaps(daily_counts, *version_cols)
    )
    version_window = Window.partitionBy("collection_id", *version_cols).orderBy(
        "first_day"
    )
    # Gaps and islands: the count of earlier snapshots missing the version is constant per island.
    island_id = (
        col("date_no")
        + day_sets.interval_days()
        - F.sum(day_sets.interval_days()).over(version_window)
    )
    return (
        join_salted(
            day_intervals,
            numbered_dates,
            ["collection_id", "first_day"],
            spread_by="filename",
        )
        .withColumn("missed", island_id)
        .groupBy("collection_id", *version_cols, "missed")
        .agg(
            F.min("first_day").alias("valid_from"), F.max("last_day").alias("valid_to")
        )
        .select(*NOTE_KEY, *CONTENT_COLUMNS, "valid_from", "valid_to", "copies")
    )


def from_intervals(intervals: DataFrame, snapshot_dates: DataFrame) -> DataFrame:
    """Expand ``intervals`` into history rows for the given ``snapshot_dates``.

    Each version yields ``copies`` rows per snapshot date in its inclusive interval, so a version
    with no copies or a reversed interval yields none. Duplicate dates are ignored.
    """
    calendars = snapshot_dates.groupBy("collection_id").agg(
        collect_set("snapshot_date").alias("stored")
    )
    valid_dates = F.filter(
        "stored", lambda day: day.between(col("valid_from"), col("valid_to"))
    )
    return (
        join_salted(
            intervals.filter(col("copies") > 0),
            calendars,
            ["collection_id"],
            "filename",
        )
        .withColumn("snapshot_date", explode(valid_dates))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(*SNAPSHOT_KEY, "filename", *CONTENT_COLUMNS)
    )
