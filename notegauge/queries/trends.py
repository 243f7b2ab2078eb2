"""Trend queries for collections, tags and notes over the snapshot history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from notegauge.operators import evolution, renames, tag_trends, timeline
from notegauge.queries import DEFAULT_RUN_DATE, daily
from notegauge.sources.dataset import Dataset, Inputs


def snapshot_diff(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the notes added, removed, resized or retagged since the last stored snapshot."""
    metrics = daily.note_metrics(spark, inputs, run_date)
    return evolution.snapshot_diff(metrics, Dataset(spark, inputs).history(), run_date)


def daily_note_churn(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Count the notes added, removed, lengthened and shortened per collection and day."""
    return evolution.daily_churn(Dataset(spark, inputs).history())


def writing_streaks(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Find streaks of consecutive days on which words were added to a collection."""
    return evolution.writing_streaks(Dataset(spark, inputs).history())


def note_lifecycle(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Summarize each note's first appearance, growth, last edit and whether it still exists."""
    return evolution.note_lifecycle(Dataset(spark, inputs).history())


def note_type_transitions(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Count transitions between note types, such as when a book is summarized."""
    dataset = Dataset(spark, inputs)
    return evolution.type_transitions(dataset.history(), dataset.note_types)


def note_rename_detection(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Detect renamed notes by matching removed and added files across consecutive snapshots."""
    return renames.detect_renames(Dataset(spark, inputs).history())


def tag_gain_attribution(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Attribute the week's top tag gains to the contributing notes."""
    return tag_trends.gain_attribution(Dataset(spark, inputs).history(), run_date)


def tag_losses_7d(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return tags that decreased in word count or were removed during the last week."""
    return tag_trends.tag_losses(Dataset(spark, inputs).history(), run_date)


def top_tag_gains_every_day(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compute the top five weekly tag gains as of each snapshot date."""
    return tag_trends.top_gains_by_day(Dataset(spark, inputs).history())


def top_tags_weekly_movement(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return the top ten tags by word count per collection and week, with their previous rank."""
    return tag_trends.weekly_rank_changes(Dataset(spark, inputs).history())


def type_hours_month_end(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return each collection's note type distribution at its last snapshot of each month."""
    return timeline.type_hours_month_end(Dataset(spark, inputs).history())


def reading_hours_calendar(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return forward-filled daily reading hours per collection, with a seven-day rolling mean."""
    return timeline.reading_hours_calendar(Dataset(spark, inputs).history())


def reading_hours_forecast(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Forecast each collection's reading hours for the coming week using linear regression."""
    return timeline.reading_hours_forecast(Dataset(spark, inputs).history(), run_date)
