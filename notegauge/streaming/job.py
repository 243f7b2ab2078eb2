"""Base class and upsert sink shared by the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from notegauge.sources.keyed_table import KeyedTable


def upsert_into(table: KeyedTable, aggregated_df: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's updated aggregates into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= table.next_version():
            table.upsert(batch_df, batch_id)
        else:
            # A replayed batch is already written, but must still run for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``path``.

    Restarting with the same path resumes from the checkpoint without lost or duplicate rows: Spark
    replays an unfinished batch with its original ID, and table writes are idempotent per batch ID.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all input processed so far."""

    @abstractmethod
    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def start(self, source_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or availableNow if unset."""
        writer = self._writer(source_df).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        if every is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=every).start()

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all data currently available in ``source_df`` and return the result."""
        self.start(source_df).awaitTermination()
        return self.read()
