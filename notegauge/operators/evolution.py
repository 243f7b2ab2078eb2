"""Track changes to individual notes between snapshots.

Notes are keyed by collection and file name. History rows are compressed into day bitmaps before any
window runs, so neither a large collection nor a common name produces a large window partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    lag,
    lit,
    lower,
    max_by,
    min_by,
    row_number,
    sequence,
    some,
    unix_date,
    when,
)

from notegauge.functions.display import type_label
from notegauge.functions.tags import type_array
from notegauge.operators import day_sets
from notegauge.operators.calendar import (
    NOTE_KEY,
    SNAPSHOT_KEY,
    SnapshotSelection,
    window_by_date,
    latest_dates,
)
from notegauge.operators.skew import join_salted
from notegauge.settings import NOTE_TYPES


def _note_intervals(history: DataFrame, value: Column) -> DataFrame:
    """Return each note's intervals of consecutive days with the same ``value``.

    If a day has several values, the maximum is used. ``seen_before`` and ``value_before`` hold the
    last day and the value of the note's previous interval.
    """
    higher_values_window = (
        Window.partitionBy(*NOTE_KEY, "period")
        .orderBy(desc("value"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    superseded_days = coalesce(bit_or("days").over(higher_values_window), lit(0))
    bitmaps = (
        day_sets.build_day_bitmaps(history, "filename", value.alias("value"))
        .repartition(*NOTE_KEY)
        .withColumn("days", col("days").bitwiseAND(bitwise_not(superseded_days)))
    )
    note_window = Window.partitionBy(*NOTE_KEY).orderBy("first_day")
    return day_sets.explode_day_intervals(bitmaps).withColumns(
        {
            "seen_before": lag("last_day").over(note_window),
            "value_before": lag("value").over(note_window),
        }
    )


def _note_sizes_with_previous(history: DataFrame) -> DataFrame:
    """Return each note's ``words`` per date, with its previous date and word count."""
    elapsed = col("elapsed")
    day = date_add("first_day", elapsed)
    return (
        _note_intervals(history, col("word_count").cast("long"))
        .withColumn("elapsed", explode(sequence(lit(0), day_sets.interval_days() - 1)))
        .select(
            "collection_id",
            day.alias("snapshot_date"),
            col("value").alias("words"),
            when(elapsed > 0, day - 1)
            .otherwise(col("seen_before"))
            .alias("seen_before"),
            when(elapsed > 0, col("value"))
            .otherwise(col("value_before"))
            .alias("before"),
        )
    )


def _clamp_non_negative(amount: Column) -> Column:
    return greatest(amount, lit(0))


def _snapshot_diffs(history: DataFrame) -> DataFrame:
    """Compare each snapshot with the collection's previous snapshot, dated ``previous_date``.

    Each note is compared with its own previous record, then aggregated by that record's date. The
    groups whose date matches the collection's previous snapshot cover the retained notes. Added and
    removed notes are derived by subtraction, which avoids a note-level join.
    """
    words = col("words")
    previous_words = col("before")
    by_last_seen = (
        _note_sizes_with_previous(history)
        .groupBy(*SNAPSHOT_KEY, "seen_before")
        .agg(
            count("*").alias("notes"),
            F.sum(words).alias("words"),
            count_if(words > previous_words).alias("grown"),
            count_if(words < previous_words).alias("shrunk"),
            F.sum(_clamp_non_negative(words - previous_words)).alias("growth"),
            F.sum(_clamp_non_negative(words)).alias("above_zero"),
            F.sum(_clamp_non_negative(-previous_words)).alias("below_zero_before"),
        )
    )
    prior_dates_window = (
        Window.partitionBy("collection_id")
        .orderBy(unix_date("snapshot_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_retained = col("seen_before") == col("previous_date")

    def sum_retained(column: str) -> Column:
        return F.sum(when(is_retained, col(column)).otherwise(0))

    # A missing note has 0 words, so removing a note with a negative word count is an increase.
    removed_negative = lag("below_zero").over(window_by_date()) - col(
        "stayed_below_zero"
    )
    snapshots = (
        by_last_seen.withColumn(
            "previous_date", F.max("snapshot_date").over(prior_dates_window)
        )
        .groupBy(*SNAPSHOT_KEY, "previous_date")
        .agg(
            F.sum("notes").alias("notes"),
            F.sum("words").alias("words"),
            sum_retained("notes").alias("stayed"),
            sum_retained("grown").alias("grown"),
            sum_retained("shrunk").alias("shrunk"),
            (F.sum("above_zero") - F.sum("words")).alias("below_zero"),
            (
                sum_retained("growth")
                + F.sum("above_zero")
                - sum_retained("above_zero")
            ).alias("rises"),
            sum_retained("below_zero_before").alias("stayed_below_zero"),
        )
        .withColumn("words_added", col("rises") + removed_negative)
    )
    net_growth = col("words") - lag("words").over(window_by_date())
    return snapshots.select(
        *SNAPSHOT_KEY,
        "previous_date",
        (col("notes") - col("stayed")).alias("added"),
        (lag("notes").over(window_by_date()) - col("stayed")).alias("removed"),
        "grown",
        "shrunk",
        "words_added",
        (col("words_added") - net_growth).alias("words_removed"),
    ).filter(col("previous_date").isNotNull())


def daily_churn(history: DataFrame) -> DataFrame:
    """Count the notes added, removed, grown and shrunk between consecutive stored snapshots."""
    return _snapshot_diffs(history).drop("previous_date")


def writing_streaks(history: DataFrame) -> DataFrame:
    """Find streaks of consecutive days on which any note grew. A missing snapshot ends a streak."""
    day = col("snapshot_date")
    writing_days = _snapshot_diffs(history).filter(
        (col("previous_date") == day - 1) & (col("words_added") > 0)
    )
    return (
        writing_days.withColumn("run", day - row_number().over(window_by_date()))
        .groupBy("collection_id", "run")
        .agg(
            F.min(day).alias("streak_start"),
            F.max(day).alias("streak_end"),
            count("*").cast("int").alias("streak_days"),
            F.sum("words_added").alias("words_added"),
        )
        .drop("run")
    )


def note_lifecycle(history: DataFrame) -> DataFrame:
    """Summarize when each note appeared, its growth, its last edit and whether it still exists."""
    is_edited = col("value") != col("value_before")
    lifecycles = (
        _note_intervals(history, col("word_count"))
        .groupBy(*NOTE_KEY)
        .agg(
            F.min("first_day").alias("first_seen"),
            F.max("last_day").alias("last_seen"),
            F.sum(day_sets.interval_days()).alias("snapshots"),
            min_by("value", "first_day").alias("first_words"),
            max_by("value", "first_day").alias("last_words"),
            count_if(is_edited).alias("edits"),
            F.max(when(is_edited, col("first_day"))).alias("last_edit"),
        )
    )
    return (
        join_salted(
            lifecycles, latest_dates(history), ["collection_id"], spread_by="filename"
        )
        .withColumn("is_present", col("last_seen") == col("snapshot_date"))
        .drop("snapshot_date")
    )


def type_transitions(
    history: DataFrame, note_types: Sequence[str] = NOTE_TYPES
) -> DataFrame:
    """Count transitions between note types. A type not in ``note_types`` is treated as no type."""
    types_asc = type_array(list(dict.fromkeys(note_types))[::-1])
    priority = coalesce(array_position(types_asc, col("note_type")).cast("int"), lit(0))

    def get_label(column: str) -> Column:
        return type_label(get(types_asc, col(column) - 1))

    return (
        _note_intervals(history, priority)
        .withColumns(
            {"from_type": get_label("value_before"), "to_type": get_label("value")}
        )
        .filter(col("seen_before").isNotNull() & (col("from_type") != col("to_type")))
        .groupBy("collection_id", "from_type", "to_type")
        .agg(
            count("*").alias("transitions"),
            count_distinct("filename").alias("notes"),
            F.max("first_day").alias("last_date"),
        )
    )


def snapshot_diff(metrics: DataFrame, history: DataFrame, run_date: date) -> DataFrame:
    """Return the notes added, removed or changed since each collection's previous snapshot.

    ``metrics`` is compared with the latest snapshot before ``run_date``. Tag sets are compared tag
    by tag to avoid collecting all tags of one file name into a single row.
    """
    prior_history = history.filter(col("snapshot_date") < lit(run_date))
    previous_snapshot = SnapshotSelection(latest_dates(prior_history)).rows_of(
        prior_history
    )

    def select_diff_columns(df: DataFrame, words_alias: str) -> DataFrame:
        return df.select(*NOTE_KEY, col("word_count").alias(words_alias), "tags")

    combined = select_diff_columns(previous_snapshot, "old_words").unionByName(
        select_diff_columns(metrics, "new_words"), allowMissingColumns=True
    )
    old, new = col("old_words"), col("new_words")
    word_count_aggs = [F.max(old).alias("old_words"), F.max(new).alias("new_words")]
    is_unmatched_tag = col("tag").isNotNull() & (old.isNull() | new.isNull())
    status = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when((old != new) | col("tags_differ"), "changed")
    )
    return (
        combined.withColumn("tag", explode_outer("tags"))
        .groupBy(*NOTE_KEY, lower("tag").alias("tag"))
        .agg(*word_count_aggs)
        .groupBy(*NOTE_KEY)
        .agg(*word_count_aggs, some(is_unmatched_tag).alias("tags_differ"))
        .withColumn("status", status)
        .filter(col("status").isNotNull())
        .withColumn(
            "tags_changed", when(col("status") == "changed", col("tags_differ"))
        )
        .select(*NOTE_KEY, "status", old, new, "tags_changed")
    )
