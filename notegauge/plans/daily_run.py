"""Daily job: compute note metrics, save the daily snapshot, and write the six reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from notegauge.functions.paths import encode_path
from notegauge.operators import gains, reports
from notegauge.operators.charts import draw_charts
from notegauge.operators.inventory import collection_names
from notegauge.operators.measure import note_metrics
from notegauge.plans.file_store import FileStore
from notegauge.settings import NOTE_TYPES, WORDS_PER_MINUTE
from notegauge.sources.history_table import HistoryTable, MonthlyArchive
from notegauge.sources.note_folders import read_note_folders, write_collection_trees
from notegauge.sources.parquet import read_parquet
from notegauge.sources.schemas import NOTE_FILES, require_columns
from notegauge.sources.scratch import materialize

_log = logging.getLogger(__name__)

Notes = DataFrame | FileStore | Mapping[int, str]

# Report name -> (dimension column, metric column).
REPORT_COLUMNS = {
    "type_hours": ("note_type", "reading_hours"),
    "type_pages": ("note_type", "total_pages"),
    "tag_hours": ("tag", "reading_hours"),
    "tag_pages": ("tag", "total_pages"),
    "tag_gain": ("tag", "gain"),
    "daily_hours": ("snapshot_date", "reading_hours"),
}


def run_daily_stats(
    spark: SparkSession,
    notes: Notes,
    history_path: str,
    reports_path: str,
    run_date: date,
    *,
    words_per_minute: int = WORDS_PER_MINUTE,
    note_types: Sequence[str] = NOTE_TYPES,
    save: bool = True,
) -> dict[str, DataFrame]:
    """Run the daily job for all collections and return the written reports, keyed by name.

    ``notes`` is a file table, a file store, or a mapping from collection ids to note folders. Note
    bodies are read once. If ``save`` is true, the snapshot overwrites the run date in the history
    table (created if missing) before the reports read it. Otherwise the history is not modified
    and need not exist.

    Each report is written to ``<reports_path>/<name>/run_date=<date>``. All writes are idempotent
    overwrites, so rerun the same date to recover from a failure.
    """
    metrics = _compute_snapshot_metrics(spark, notes, run_date, note_types)
    table = HistoryTable(spark, history_path)
    if save:
        table.replace_dates(metrics, [run_date])
        history = table.read()
        snapshot = history.filter(col("snapshot_date") == lit(run_date))
    else:
        history = table.read()
        snapshot = materialize(metrics.drop("file_path"))
    named_reports = build_reports(snapshot, history, run_date, words_per_minute)
    return _write_reports(spark, named_reports, reports_path, run_date)


def _compute_snapshot_metrics(
    spark: SparkSession, notes: Notes, run_date: date, note_types: Sequence[str]
) -> DataFrame:
    def compute_metrics(files: DataFrame) -> DataFrame:
        return note_metrics(require_columns(files, NOTE_FILES), run_date, note_types)

    if isinstance(notes, FileStore):
        return notes.read(compute_metrics)
    return compute_metrics(
        read_note_folders(spark, notes) if isinstance(notes, Mapping) else notes
    )


def build_reports(
    snapshot: DataFrame,
    history: DataFrame,
    run_date: date,
    words_per_minute: int = WORDS_PER_MINUTE,
) -> dict[str, DataFrame]:
    """Build four reports from the snapshot (two by type, two by tag) and two from the history."""
    by_type = materialize(reports.metrics_by_type(snapshot, words_per_minute))
    by_tag = materialize(reports.metrics_by_tag(snapshot, words_per_minute))
    return {
        "type_hours": by_type.drop("total_pages"),
        "type_pages": by_type.drop("reading_hours"),
        "tag_hours": reports.top_tags(by_tag, "reading_hours"),
        "tag_pages": reports.top_tags(by_tag, "total_pages"),
        "tag_gain": gains.top_tag_gains(history, run_date),
        "daily_hours": reports.reading_hours_per_day(history, words_per_minute),
    }


def _write_reports(
    spark: SparkSession,
    named_reports: Mapping[str, DataFrame],
    reports_path: str,
    run_date: date,
) -> dict[str, DataFrame]:
    """Write the reports concurrently, since none is large enough to saturate a cluster.

    Files are sorted by collection, so readers can filter on it without partitioning by it, and
    then in chart order: ascending date for the time series, descending metric for bar charts.
    """

    def write(name: str) -> DataFrame:
        path = f"{reports_path}/{name}/run_date={run_date.isoformat()}"
        report, (dimension_col, metric_col) = named_reports[name], REPORT_COLUMNS[name]
        order = (
            [dimension_col]
            if name == "daily_hours"
            else [desc(metric_col), dimension_col]
        )
        report.sortWithinPartitions("collection_id", *order).write.mode(
            "overwrite"
        ).parquet(path)
        _log.info("wrote %s", path)
        return read_parquet(spark, report.schema, path)

    with ThreadPoolExecutor(len(named_reports)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write), name)
            for name in named_reports
        }
        return {name: future.result() for name, future in futures.items()}


def union_reports(named_reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports in long format. Only tag reports populate ``label`` and ``color``."""

    def to_long_format(name: str, report: DataFrame) -> DataFrame:
        dimension_col, metric_col = REPORT_COLUMNS[name]
        style_cols = [
            (col(style) if style in report.columns else lit(None).cast("string")).alias(
                style
            )
            for style in ("label", "color")
        ]
        return report.select(
            "collection_id",
            lit(name).alias("report"),
            col(dimension_col).cast("string").alias("item"),
            col(metric_col).cast("double").alias("amount"),
            *style_cols,
        )

    return reduce(
        DataFrame.unionByName, (to_long_format(*item) for item in named_reports.items())
    )


def write_charts(
    named_reports: Mapping[str, DataFrame], folders: DataFrame, path: str
) -> None:
    """Render the reports as SVG files under ``<path>/<collection id>`` for use in a vault."""
    charts = draw_charts(
        union_reports(named_reports), collection_names(folders)
    ).select(
        "collection_id",
        encode_path(col("file_name")).alias("file_path"),
        col("svg").alias("body"),
    )
    write_collection_trees(charts, path)


def archive_snapshot(
    notes: Notes,
    archive: MonthlyArchive,
    run_date: date,
    note_types: Sequence[str] = NOTE_TYPES,
) -> None:
    """Compute note metrics and append the snapshot to an archive. Idempotent per run date."""
    metrics = materialize(
        _compute_snapshot_metrics(archive.spark, notes, run_date, note_types)
    )
    archive.append(metrics, load_id=f"run-{run_date.isoformat()}")
