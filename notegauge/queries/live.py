"""Streaming queries that run until all available input has been processed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from notegauge.queries import DEFAULT_RUN_DATE
from notegauge.sources.dataset import Dataset, Inputs
from notegauge.sources.scratch import new_folder
from notegauge.streaming.activity import HourlyActivity
from notegauge.streaming.history import ReadingHoursPerDay, TagGains
from notegauge.streaming.notes import CurrentNotes, MetricsByType, VersionMetrics
from notegauge.streaming.sessions import EditingSessions
from notegauge.streaming.words_written import WordsWritten


def stream_note_metrics(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Append the metrics for each saved note version exactly once."""
    dataset = Dataset(spark, inputs)
    job = VersionMetrics(spark, new_folder(spark, "stream"), dataset.note_types)
    return job.catch_up(dataset.change_stream())


def stream_current_notes(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return the latest state of each changed file, handling late and duplicate events."""
    job = CurrentNotes(spark, new_folder(spark, "stream"))
    return job.catch_up(Dataset(spark, inputs).change_stream())


def stream_metrics_by_type(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Update the metrics by note type as notes are created, edited, reclassified and deleted."""
    dataset = Dataset(spark, inputs)
    job = MetricsByType(
        spark, new_folder(spark, "stream"), dataset.files(), dataset.note_types
    )
    return job.catch_up(dataset.change_stream())


def stream_hourly_activity(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Count saves, deletes and late-arriving changes per collection and hour."""
    job = HourlyActivity(spark, new_folder(spark, "stream"))
    return job.catch_up(Dataset(spark, inputs).change_stream())


def stream_editing_sessions(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Group each collection's saves and deletes into editing sessions."""
    job = EditingSessions(spark, new_folder(spark, "stream"))
    return job.catch_up(Dataset(spark, inputs).change_stream())


def stream_words_written(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Sum words added and removed between consecutive file versions, per collection and day."""
    dataset = Dataset(spark, inputs)
    job = WordsWritten(spark, new_folder(spark, "stream"), dataset.files())
    return job.catch_up(dataset.change_stream())


def stream_reading_hours_per_day(
    spark: SparkSession, inputs: Inputs | str
) -> DataFrame:
    """Update the daily time series of reading hours as snapshot rows are appended."""
    job = ReadingHoursPerDay(spark, new_folder(spark, "stream"))
    return job.catch_up(Dataset(spark, inputs).history_stream())


def stream_tag_gains_7d(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Update each tag's seven-day word count gain as snapshot rows are appended."""
    job = TagGains(spark, new_folder(spark, "stream"), run_date)
    return job.catch_up(Dataset(spark, inputs).history_stream())
