"""The two history reports, updated incrementally as snapshots are appended or overwritten."""

from __future__ import annotations

from abc import abstractmethod
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lower, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from notegauge.operators import gains
from notegauge.operators.calendar import SNAPSHOT_KEY
from notegauge.operators.reports import with_reading_hours
from notegauge.settings import WORDS_PER_MINUTE
from notegauge.sources import filesystem
from notegauge.sources.keyed_table import KeyedTable
from notegauge.streaming.job import StreamJob


class _HistoryReport(StreamJob):
    """Base class for history word count reports that track each source file's contribution.

    Rerunning a day overwrites that day's files, but the stream only sees the new ones. To avoid
    double counting, every batch also retracts the contributions of deleted files.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: dict[str, str], value_ddl: str
    ) -> None:
        super().__init__(spark, path)
        contribution_keys = {**keys, "snapshot_date": "date", "file": "string"}

        def create_table(
            name: str, table_keys: dict[str, str], table_value_ddl: str
        ) -> KeyedTable:
            schema = ", ".join([*map(" ".join, table_keys.items()), table_value_ddl])
            return KeyedTable(
                spark,
                f"{path}/{name}",
                schema,
                list(table_keys),
                cluster_by=xxhash64(*keys),
            )

        self._report = create_table("report", keys, value_ddl)
        self._shares = create_table("shares", contribution_keys, "word_count long")
        self._files = KeyedTable(spark, f"{path}/files", "file string", ["file"])

    @abstractmethod
    def _records(self, history_df: DataFrame) -> DataFrame:
        """Return the rows to aggregate, with the report's keys and all other history columns."""

    @abstractmethod
    def _figures(self, file_totals_df: DataFrame) -> DataFrame:
        """Aggregate per-file totals into one row per report key, with an ``is_gone`` delete flag.

        A retracted contribution has a null ``word_count``.
        """

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        records_df = self._records(
            source_df.withColumn("file", col("_metadata.file_path"))
        )
        return records_df.select(
            *self._shares.keys, "word_count"
        ).writeStream.foreachBatch(self._apply)

    def _vanished_files(self) -> list[str]:
        """Return tracked files that no longer exist. Lists on the driver, like the file source."""
        tracked_files = {
            unquote(row.file): row.file for row in self._files.read().collect()
        }
        return [
            tracked_files[path]
            for path in filesystem.missing_files(self.spark, tracked_files)
        ]

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_df = batch_df.groupBy(self._shares.keys).agg(
            F.sum("word_count").alias("word_count")
        )
        if deleted_files := self._vanished_files():
            retracted_df = self._shares.read().filter(col("file").isin(deleted_files))
            totals_df = totals_df.unionByName(
                retracted_df.drop("word_count"), allowMissingColumns=True
            )
        self._shares.upsert(totals_df, batch_id)

        changed_df = self._shares.written_in(batch_id)
        report_df = self._figures(
            self._shares.lookup(changed_df.select(self._report.keys))
        )
        self._report.upsert(report_df, batch_id, delete_if=col("is_gone"))
        files_df = changed_df.select(
            "file", isnull("word_count").alias("is_gone")
        ).distinct()
        self._files.upsert(files_df, batch_id, delete_if=col("is_gone"))


class ReadingHoursPerDay(_HistoryReport):
    """Maintains daily word counts and reading hours per collection. Snapshots may span batches."""

    def __init__(
        self, spark: SparkSession, path: str, words_per_minute: int = WORDS_PER_MINUTE
    ) -> None:
        keys = {"collection_id": "long", "snapshot_date": "date"}
        super().__init__(spark, path, keys, "total_words long, reading_hours double")
        self._words_per_minute = words_per_minute

    def read(self) -> DataFrame:
        """Return one row per collection and snapshot date."""
        return self._report.read()

    def _records(self, history_df: DataFrame) -> DataFrame:
        return history_df

    def _figures(self, file_totals_df: DataFrame) -> DataFrame:
        daily_df = file_totals_df.groupBy(*SNAPSHOT_KEY).agg(
            F.sum("word_count").alias("total_words")
        )
        daily_df = with_reading_hours(daily_df, self._words_per_minute)
        return daily_df.withColumn("is_gone", isnull("total_words"))


class TagGains(_HistoryReport):
    """Maintains each tag's word count gain over the seven days before ``run_date``.

    The totals being compared depend on the run date, so each date has its own directory under
    ``path``.
    """

    def __init__(self, spark: SparkSession, path: str, run_date: date) -> None:
        keys = {"collection_id": "long", "tag": "string"}
        super().__init__(
            spark, f"{path}/{run_date.isoformat()}", keys, "last_date date, gain long"
        )
        self._run_date = run_date

    def read(self) -> DataFrame:
        """Return one row per collection and tag seen in the last seven days."""
        return self._report.read()

    def _records(self, history_df: DataFrame) -> DataFrame:
        return gains.recent_tag_records(history_df, self._run_date).withColumn(
            "tag", lower("tag")
        )

    def _figures(self, file_totals_df: DataFrame) -> DataFrame:
        date_if_active = when(col("word_count").isNotNull(), col("snapshot_date"))
        daily_df = gains.tag_word_totals(
            file_totals_df.withColumn("snapshot_date", date_if_active)
        )
        return gains.compute_tag_gains(daily_df, self._run_date).withColumn(
            "is_gone", isnull("gain")
        )
