"""Save and delete counts per collection and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, create_map, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from notegauge.functions.dates import hour_start, minutes_interval
from notegauge.settings import LATE_AFTER_MINUTES
from notegauge.sources.keyed_table import KeyedTable
from notegauge.streaming.job import StreamJob, upsert_into


class HourlyActivity(StreamJob):
    """Counts saves, deletes, distinct files and late-arriving changes per hour."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        late_after_minutes: int = LATE_AFTER_MINUTES,
    ) -> None:
        super().__init__(spark, path)
        self._late_after_minutes = late_after_minutes
        self._hours = KeyedTable(
            spark,
            f"{path}/hours",
            "collection_id long, hour_start timestamp_ntz, saves long, deletes long,"
            " files_touched long, late_changes long",
            ["collection_id", "hour_start"],
        )

    def read(self) -> DataFrame:
        """Return one row per collection and clock hour with at least one change."""
        return self._hours.read()

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        # Streaming does not support distinct counts, and a set of paths per hour is unbounded.
        # Instead, explode each event into a change key and a file key, then deduplicate and count.
        dedup_keys = create_map(
            lit("change"),
            col("change_id").cast("string"),
            lit("file"),
            col("file_path"),
        )
        delay = col("received_at") - col("changed_at")
        is_change = col("kind") == "change"
        hourly_counts_df = (
            source_df.select(
                "collection_id",
                hour_start(col("changed_at")).alias("hour_start"),
                "is_delete",
                (delay > minutes_interval(self._late_after_minutes)).alias("is_late"),
                explode(dedup_keys).alias("kind", "mark"),
            )
            .dropDuplicates([*self._hours.keys, "kind", "mark"])
            .groupBy(self._hours.keys)
            .agg(
                count_if(is_change & ~col("is_delete")).alias("saves"),
                count_if(is_change & col("is_delete")).alias("deletes"),
                count_if(~is_change).alias("files_touched"),
                count_if(is_change & col("is_late")).alias("late_changes"),
            )
        )
        return upsert_into(self._hours, hourly_counts_df)
