"""Live views of the notes, updated from the stream of save and delete events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from notegauge.functions.text import has_text, word_count
from notegauge.operators.measure import METRIC_COLUMNS, parse_notes, explode_metric_rows
from notegauge.plans.live_totals import LiveTotals
from notegauge.settings import NOTE_TYPES, WORDS_PER_MINUTE
from notegauge.sources.keyed_table import KeyedTable
from notegauge.sources.parquet import read_parquet
from notegauge.streaming.job import StreamJob, upsert_into


class VersionMetrics(StreamJob):
    """Appends the metrics of every saved version of a note, exactly once."""

    _SCHEMA = (
        "change_id long, collection_id long, changed_at timestamp_ntz, filename string,"
        " word_count int, tags array<string>, note_type string"
    )

    def __init__(
        self, spark: SparkSession, path: str, note_types: Sequence[str] = NOTE_TYPES
    ) -> None:
        super().__init__(spark, path)
        self._note_types = note_types

    def read(self) -> DataFrame:
        """Return one row per saved version and tag line."""
        return read_parquet(
            self.spark, StructType.fromDDL(self._SCHEMA), f"{self.path}/metrics"
        )

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        # Parse before deduplicating to avoid shuffling note bodies.
        saves_df = parse_notes(source_df.filter(~col("is_delete"))).dropDuplicates(
            ["change_id"]
        )
        metrics_df = explode_metric_rows(saves_df, self._note_types).select(
            "change_id", "collection_id", "changed_at", *METRIC_COLUMNS
        )
        return metrics_df.writeStream.format("parquet").option(
            "path", f"{self.path}/metrics"
        )


class CurrentNotes(StreamJob):
    """Maintains the latest change per file. An out-of-order save never overwrites newer state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._table = KeyedTable(
            spark,
            f"{path}/notes",
            "file_path string, collection_id long, change_id long, changed_at timestamp_ntz,"
            " is_delete boolean, word_count int",
            ["file_path"],
        )

    def read(self) -> DataFrame:
        """Return one row per changed file, including deleted and hidden files."""
        return self._table.read()

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        body = col("body")
        num_words = when(~col("is_delete") & has_text(body), word_count(body)).alias(
            "word_count"
        )
        state = struct(
            "changed_at", "change_id", "collection_id", "is_delete", num_words
        )
        latest_df = (
            source_df.select("file_path", state.alias("state"))
            .groupBy("file_path")
            .agg(F.max("state").alias("state"))
            .select("file_path", "state.*")
        )
        return upsert_into(self._table, latest_df)


class MetricsByType(StreamJob):
    """Maintains the report by note type, starting from the initial ``files`` snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        files: DataFrame,
        note_types: Sequence[str] = NOTE_TYPES,
        words_per_minute: int = WORDS_PER_MINUTE,
    ) -> None:
        super().__init__(spark, path)
        self._files = files
        self._words_per_minute = words_per_minute
        self._totals = LiveTotals(spark, path, "note_type", note_types)

    def read(self) -> DataFrame:
        """Return page counts, word counts and reading hours per collection and note type."""
        return self._totals.read(self._words_per_minute)

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        self._totals.start_from(self._files)
        return source_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.apply(batch_df, batch_id + 1)
