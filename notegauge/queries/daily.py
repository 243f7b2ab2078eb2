"""Queries for the daily job, its intermediate steps and its reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from notegauge.operators import gains, measure, reports
from notegauge.operators.charts import draw_charts
from notegauge.operators.inventory import collection_names
from notegauge.plans.daily_run import run_daily_stats, union_reports
from notegauge.queries import DEFAULT_RUN_DATE
from notegauge.sources import scratch
from notegauge.sources.dataset import Dataset, Inputs
from notegauge.sources.history_table import HistoryTable


def daily_stats_run(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the full daily job on a scratch copy of the history, and union its six reports."""
    data = Dataset(spark, inputs)
    work_dir = scratch.new_folder(spark, "daily-run")
    history = HistoryTable(spark, f"{work_dir}/history")
    history.write(data.history())
    named_reports = run_daily_stats(
        spark,
        data.files(),
        history.path,
        f"{work_dir}/reports",
        run_date,
        note_types=data.note_types,
    )
    return union_reports(named_reports)


def daily_stats_run_no_save(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Run the daily job without saving a snapshot, and union its six reports."""
    data = Dataset(spark, inputs)
    named_reports = run_daily_stats(
        spark,
        data.files(),
        data.path("note_history"),
        scratch.new_folder(spark, "dry-run"),
        run_date,
        note_types=data.note_types,
        save=False,
    )
    return union_reports(named_reports)


def report_charts(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Render the six reports of a dry run as SVG charts, each with its title and file name."""
    names = collection_names(Dataset(spark, inputs).folders())
    return draw_charts(daily_stats_run_no_save(spark, inputs, run_date), names)


def note_metrics(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each note's file name, word count, tags and type, stamped with the run date."""
    data = Dataset(spark, inputs)
    return measure.note_metrics(data.files(), run_date, data.note_types)


def note_metrics_joined_by_name(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return note metrics with tag lines joined on file name, so same-named notes share them."""
    return measure.join_tags_by_filename(note_metrics(spark, inputs, run_date))


def parsed_tags(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return each tag mention with its note, line and position, and whether it is a note type."""
    data = Dataset(spark, inputs)
    return measure.tag_mentions(data.files(), data.note_types)


def metrics_by_type(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Aggregate reading hours and pages by collection and note type."""
    return reports.metrics_by_type(note_metrics(spark, inputs))


def type_chart_totals(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return the grand totals and titles of each collection's two by-type charts."""
    return reports.type_chart_totals(metrics_by_type(spark, inputs))


def metrics_by_tag(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Aggregate reading hours and pages by collection and tag (case-insensitive)."""
    return reports.metrics_by_tag(note_metrics(spark, inputs))


def top_tags_by_reading_hours(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return each collection's top ten tags by reading hours, with labels and colours."""
    return reports.top_tags(metrics_by_tag(spark, inputs), "reading_hours")


def top_tags_by_pages(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return each collection's top ten tags by page count, with labels and colours."""
    return reports.top_tags(metrics_by_tag(spark, inputs), "total_pages")


def recent_tag_records(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Explode the last 14 days of history to one row per note and tag, for debugging counts."""
    return gains.recent_tag_records(Dataset(spark, inputs).history(), run_date)


def tag_words_by_day(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Sum word counts per tag and snapshot over the last 14 days."""
    return gains.daily_tag_word_totals(Dataset(spark, inputs).history(), run_date)


def tag_daily_diff(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each tag's word count delta between consecutive snapshots in the last seven days."""
    return gains.tag_daily_diff(tag_words_by_day(spark, inputs, run_date), run_date)


def tag_gains_7d(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each tag's word gain over the last seven days, with its baseline and latest totals."""
    return gains.tag_gains(tag_words_by_day(spark, inputs, run_date), run_date)


def top_tag_gains_7d(
    spark: SparkSession, inputs: Inputs | str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each collection's top five tags by word gain over the last seven days."""
    return gains.top_tag_gains(Dataset(spark, inputs).history(), run_date)


def reading_hours_per_day(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Aggregate reading hours by collection and snapshot date over the full history."""
    return reports.reading_hours_per_day(Dataset(spark, inputs).history())
