"""Incrementally update the by-type and by-tag reports from file changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_first,
    col,
    collect_list,
    collect_set,
    date_format,
    element_at,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    to_date,
    when,
    xxhash64,
)

from notegauge.operators import reports, versions
from notegauge.operators.measure import parse_files, explode_metric_rows
from notegauge.settings import NOTE_TYPES, WORDS_PER_MINUTE
from notegauge.sources.keyed_table import KeyedTable
from notegauge.sources.schemas import NOTE_CHANGES, NOTE_FILES, require_columns
from notegauge.sources.scratch import materialize_with_metric

# Supported grouping column -> transform that derives it from metric rows.
_GROUPINGS = {"note_type": reports.labelled_types, "tag": reports.tag_occurrences}

_LEDGER_SCHEMA = """
    file_path string,
    trail array<struct<
        batch long,
        precedence struct<modified_at timestamp_ntz, change_id long>,
        measures struct<collection_id long, word_count int, tag_lists array<array<string>>>
    >>
"""


def _ledger_entry(batch_id: Column) -> Column:
    """Build a ``trail`` entry from a parsed file version."""
    return struct(
        batch_id.cast("long").alias("batch"),
        versions.precedence().alias("precedence"),
        struct("collection_id", "word_count", "tag_lists").alias("measures"),
    )


def _superseding_entries(entries: Column) -> Column:
    """Filter a file's batch-ordered entries to those that supersede all earlier entries."""

    def append_if_newer(acc: Column, entry: Column) -> Column:
        is_newer = entry["precedence"] > element_at(acc, -1)["precedence"]
        return when(is_newer, array_append(acc, entry)).otherwise(acc)

    return aggregate(entries, F.slice(entries, 1, 1), append_if_newer)


class LiveTotals:
    """Page and word totals per collection and ``by`` ('note_type' or 'tag'), stored under ``path``.

    A ledger holds a short version history (``trail``) per file, without bodies: the version before
    its last update, then the superseding version from each new batch. New batches are first written
    to the ledger atomically. Then, for each batch, new versions are added to the totals and their
    predecessors subtracted. Each write is idempotent by batch ID, so failures are safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by: str,
        note_types: Sequence[str] = NOTE_TYPES,
    ) -> None:
        if by not in _GROUPINGS:
            raise ValueError(
                f"totals can be kept by {' or '.join(_GROUPINGS)}, not by {by}"
            )
        self._by = by
        self._note_types = note_types
        self._ledger = KeyedTable(
            spark,
            f"{path}/ledger",
            _LEDGER_SCHEMA,
            ["file_path"],
            cluster_by=xxhash64("file_path"),
        )
        self._totals = KeyedTable(
            spark,
            f"{path}/totals",
            f"collection_id long, {by} string, total_pages long, total_words long",
            ["collection_id", by],
            cluster_by=xxhash64("collection_id", by),
        )

    def start_from(self, files: DataFrame) -> None:
        """Initialize the totals from a folder snapshot as batch 0. No-op if already initialized."""
        parsed = parse_files(
            versions.versions_from_files(require_columns(files, NOTE_FILES))
        )
        self._ledger.upsert(
            parsed.withColumn("trail", array(_ledger_entry(lit(0)))), version=0
        )
        self._post()

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch of changes. Batch IDs increase from 1, and each is applied only once."""
        parsed = parse_files(
            versions.versions_from_changes(changes, lit(batch_id).alias("batch"))
        )
        self._enter(
            versions.latest_versions(parsed), changes.select("file_path"), batch_id
        )

    def apply_by_day(self, changes: DataFrame, before: date | None = None) -> list[int]:
        """Apply one batch per ``received_at`` date and return the new batch IDs (yyyyMMdd).

        Each date is applied only once, so ``before`` should exclude dates that may still receive
        changes. File bodies and the ledger are read once, regardless of how many dates are pending.
        """
        received_date = to_date("received_at")
        batch_id = date_format(received_date, "yyyyMMdd").cast("int")
        is_new = batch_id >= self._ledger.next_version()
        if before is not None:
            is_new &= received_date < lit(before)
        new_changes = require_columns(changes, NOTE_CHANGES).filter(is_new)
        parsed = parse_files(
            versions.versions_from_changes(new_changes, batch_id.alias("batch"))
        )
        latest, batch_ids = materialize_with_metric(
            versions.latest_versions(parsed, "batch"), sort_array(collect_set("batch"))
        )
        self._enter(latest, latest.select("file_path"), max(batch_ids, default=0))
        return batch_ids

    def read(self, words_per_minute: int = WORDS_PER_MINUTE) -> DataFrame:
        """Return the current report. Groups with no remaining notes are omitted."""
        return reports.with_reading_hours(self._totals.read(), words_per_minute)

    def _enter(self, latest: DataFrame, paths: DataFrame, last_batch_id: int) -> None:
        """Upsert the ``latest`` version per file and batch into the ledger, then update totals."""
        if self._ledger.next_version() == 0:
            raise RuntimeError("the totals have to start from a copy of the files")
        self._post()
        stored = self._ledger.lookup(paths).select("file_path", element_at("trail", -1))
        ledger_rows = (
            latest.select("file_path", _ledger_entry(col("batch")).alias("entry"))
            .union(stored)
            .groupBy("file_path")
            .agg(sort_array(collect_list("entry")).alias("entries"))
            .withColumn("trail", _superseding_entries(col("entries")))
        )
        self._ledger.upsert(ledger_rows, last_batch_id)
        self._post()

    def _post(self) -> None:
        """Apply pending ledger batches to the totals, writing one table version per batch."""
        first_batch_id = self._totals.next_version()
        last_batch_id = self._ledger.next_version() - 1
        if first_batch_id > last_batch_id:
            return
        deltas = self._amounts(self._ledger.written_in(last_batch_id), first_batch_id)
        stored = self._totals.lookup(deltas.select(self._totals.keys))
        running_window = Window.partitionBy(self._totals.keys).orderBy(
            asc_nulls_first("batch")
        )
        running_totals = (
            deltas.unionByName(stored, allowMissingColumns=True)
            .withColumns(
                {name: F.sum(name).over(running_window) for name in self._totals.values}
            )
            .filter(col("batch").isNotNull())
        )
        batch_ids = []
        if first_batch_id < last_batch_id:
            running_totals, batch_ids = materialize_with_metric(
                running_totals, collect_set("batch")
            )
        for batch_id in sorted({*batch_ids, last_batch_id}):
            updates = running_totals.filter(col("batch") == batch_id)
            self._totals.upsert(updates, batch_id, delete_if=col("total_pages") == 0)

    def _amounts(self, ledger_rows: DataFrame, first_batch_id: int) -> DataFrame:
        """Compute page and word deltas per group and batch, starting at ``first_batch_id``."""
        sign = col("sign")
        addition = struct(lit(1).alias("sign"), "measures")
        previous_measures = get("trail.measures", col("pos") - 1).alias("measures")
        retraction = struct(lit(-1).alias("sign"), previous_measures)
        notes = (
            ledger_rows.select(
                "file_path", "trail", posexplode("trail").alias("pos", "entry")
            )
            .select("file_path", "trail", "pos", "entry.*")
            .filter(col("batch") >= first_batch_id)
            .select("file_path", "batch", inline(array(addition, retraction)))
            .select("file_path", "batch", sign, "measures.*")
            .filter(col("word_count").isNotNull())
        )
        metric_rows = _GROUPINGS[self._by](explode_metric_rows(notes, self._note_types))
        return metric_rows.groupBy(*self._totals.keys, "batch").agg(
            F.sum(sign).alias("total_pages"),
            F.sum(sign * col("word_count")).alias("total_words"),
        )
