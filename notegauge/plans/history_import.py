"""Migrate the legacy per-folder history tables into the shared history table.

The job checkpoints each step in its state directory before starting the next: the per-snapshot
import plan, the rows that match no collection, and the rows to import. Only then does it append
to the history. A rerun with the same directory resumes from the last checkpoint.

An interrupted append may leave a partial write. A retry therefore stages the full new contents of
the affected dates and overwrites them, so a failure can neither lose nor duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    lower,
    when,
)

from notegauge.functions.tags import tag_entries
from notegauge.operators.calendar import SNAPSHOT_KEY, SnapshotSelection, stored_dates
from notegauge.operators.inventory import history_tables
from notegauge.operators.reports import page_totals
from notegauge.operators.skew import join_salted
from notegauge.plans.maintenance import MigrationError
from notegauge.sources.history_table import HistoryTable
from notegauge.sources.parquet import find_committed_attempt, write_once
from notegauge.sources.schemas import FOLDER_HISTORIES, NOTE_HISTORY, require_columns
from notegauge.sources.scratch import materialize_with_metric

IMPORTED = "imported"
ALREADY_STORED = "already_stored"
UNMATCHED = "unmatched"

_TABLE_KEYS = ["vault_id", "table_name"]
# If either checkpoint is committed, a previous attempt may have started writing to the history.
_STORED_ROWS = ("imported", "dates")


def _build_import_plan(
    legacy: DataFrame, folders: DataFrame, history: DataFrame
) -> DataFrame:
    """Return each legacy snapshot's totals, collection (if exactly one matches) and ``status``."""
    collection_lookup = (
        history_tables(folders)
        .groupBy("vault_id", lower("history_table").alias("table_name"))
        .agg(when(count("*") == 1, F.min("collection_id")).alias("collection_id"))
    )
    stored = stored_dates(history).withColumn("status", lit(ALREADY_STORED))
    default_status = when(col("collection_id").isNull(), UNMATCHED).otherwise(IMPORTED)
    return (
        legacy.groupBy(*_TABLE_KEYS, "snapshot_date")
        .agg(
            count("*").alias("source_pages"), F.sum("word_count").alias("source_words")
        )
        .join(collection_lookup, _TABLE_KEYS, "left")
        .join(stored, list(SNAPSHOT_KEY), "left")
        .withColumn("status", coalesce("status", default_status))
    )


def _select_rows_to_import(legacy: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the rows of the snapshots to import, projected to the history schema."""
    selection = SnapshotSelection(plan.filter(col("status") == IMPORTED))
    return selection.rows_by(legacy, [*_TABLE_KEYS, "snapshot_date"]).select(
        NOTE_HISTORY.names
    )


def _rows_for_affected_dates(
    imported: DataFrame, plan: DataFrame, history: DataFrame
) -> DataFrame:
    """Union the imported rows with the existing rows of other snapshots on the same dates."""
    selection = SnapshotSelection(plan.filter(col("status") == IMPORTED))
    stored = selection.on_listed_dates(history)
    unaffected_rows = join_salted(
        stored, selection.listed, SNAPSHOT_KEY, "filename", "left_anti"
    )
    return unaffected_rows.unionByName(imported)


def _select_unmatched_rows(legacy: DataFrame, plan: DataFrame) -> DataFrame:
    unmatched_keys = plan.filter(col("status") == UNMATCHED).select(
        *_TABLE_KEYS, "snapshot_date"
    )
    return SnapshotSelection(unmatched_keys).rows_by(legacy, unmatched_keys.columns)


def _reconcile_import(plan: DataFrame, history: DataFrame) -> DataFrame:
    """Join the plan to history totals, raising if an imported snapshot differs from its source."""
    totals = history.groupBy(*SNAPSHOT_KEY).agg(
        *page_totals(),
        count("note_type").alias("typed_pages"),
        count_if(isnull("tags")).alias("null_tag_pages"),
        F.sum(tag_entries(col("tags"))).alias("tag_entries"),
    )
    matches_source = col("total_pages").eqNullSafe(col("source_pages")) & (
        col("total_words") == col("source_words")
    )
    reconciliation, mismatch_count = materialize_with_metric(
        plan.join(totals, list(SNAPSHOT_KEY), "left"),
        count_if((col("status") == IMPORTED) & ~matches_source),
    )
    if mismatch_count:
        raise MigrationError(
            f"{mismatch_count} imported snapshots differ from their source"
        )
    plan_cols = [
        *_TABLE_KEYS,
        "snapshot_date",
        "collection_id",
        "status",
        "source_pages",
    ]
    return reconciliation.select(*plan_cols, *totals.drop(*SNAPSHOT_KEY).columns)


def import_folder_histories(
    legacy: DataFrame, folders: DataFrame, history: HistoryTable, state_path: str
) -> DataFrame:
    """Import missing legacy snapshots and return a reconciliation row for every source snapshot.

    A table maps to the unique collection in its vault whose folder it is named after. Rows from
    unmatched tables are written to ``<state_path>/quarantine``. Existing snapshots for a collection
    and date are left unchanged, so the import is idempotent even with a new state directory. No
    other job may write to the history between the start of an import and its completion.
    """
    spark = history.spark
    column_mapping = {"date": "snapshot_date", "type": "note_type"}
    legacy = require_columns(legacy, FOLDER_HISTORIES).withColumnsRenamed(
        column_mapping
    )
    plan = write_once(
        spark,
        f"{state_path}/plan",
        lambda: _build_import_plan(legacy, folders, history.read()),
    )
    write_once(
        spark, f"{state_path}/quarantine", lambda: _select_unmatched_rows(legacy, plan)
    )
    is_retry = any(
        find_committed_attempt(spark, f"{state_path}/{step}") for step in _STORED_ROWS
    )
    imported = write_once(
        spark, f"{state_path}/imported", lambda: _select_rows_to_import(legacy, plan)
    )

    def commit() -> DataFrame:
        if is_retry:
            history.copy(
                write_once(
                    spark,
                    f"{state_path}/dates",
                    lambda: _rows_for_affected_dates(imported, plan, history.read()),
                )
            )
        else:
            history.copy(imported, append=True)
        return _reconcile_import(plan, history.read())

    return write_once(spark, f"{state_path}/account", commit)
