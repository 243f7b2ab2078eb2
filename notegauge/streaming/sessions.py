"""Group each collection's changes into editing sessions separated by an inactivity gap.

Spark's session windows close by watermark and process a whole collection in one task. This module
instead uses time buckets (slots) as long as the gap. All changes in a slot belong to one session,
so sessions are built from a few dozen rows per collection and day, regardless of event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    every,
    explode,
    lit,
    sequence,
)
from pyspark.sql.streaming import DataStreamWriter

from notegauge.functions.dates import minutes_interval, time_bucket
from notegauge.operators.skew import join_splittable
from notegauge.sources.keyed_table import KeyedTable
from notegauge.streaming.job import StreamJob

_SLOT_KEYS = ["collection_id", "slot"]
_SESSION_KEYS = ["collection_id", "session_start", "session_end"]


class EditingSessions(StreamJob):
    """Maintains all sessions, including open ones. Late changes can extend or merge sessions."""

    def __init__(self, spark: SparkSession, path: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, path)
        self._pause_minutes = gap_minutes
        self._changes = KeyedTable(
            spark,
            f"{path}/changes",
            "collection_id long, slot long, change_id long, changed_at timestamp_ntz,"
            " file_path string, is_delete boolean",
            [*_SLOT_KEYS, "change_id"],
            cluster_by=col("slot"),
        )
        self._sessions = KeyedTable(
            spark,
            f"{path}/sessions",
            "collection_id long, session_start timestamp_ntz, session_end timestamp_ntz,"
            " saves long, deletes long, files_touched long",
            ["collection_id", "session_start"],
            cluster_by=col("collection_id"),
        )

    def read(self) -> DataFrame:
        """Return one row per session with its time range and save, delete and file counts."""
        return self._sessions.read()

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        slotted_df = source_df.withColumn(
            "slot", time_bucket(col("changed_at"), self._pause_minutes)
        )
        changes_df = slotted_df.select(*self._changes.keys, *self._changes.values)
        return changes_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the sessions affected by the batch and delete those they supersede."""
        self._changes.upsert(batch_df.distinct(), batch_id)
        intervals_df = self._touched_spans(self._changes.written_in(batch_id)).persist()
        try:
            # Populate the cache so the planner sees its small size and avoids shuffling the
            # stored changes.
            intervals_df.count()
            is_tombstone = col("session_end").isNull()
            self._sessions.upsert(
                self._revised(intervals_df), batch_id, delete_if=is_tombstone
            )
        finally:
            intervals_df.unpersist()

    def _revised(self, intervals_df: DataFrame) -> DataFrame:
        """Return the recomputed sessions, plus key-only tombstones for superseded sessions."""
        recomputed_df = self._count(intervals_df.select(_SESSION_KEYS).distinct())
        tombstones_df = intervals_df.filter(
            col("is_stored") & (col("first") != col("session_start"))
        ).select("collection_id", col("first").alias("session_start"))
        return recomputed_df.unionByName(tombstones_df, allowMissingColumns=True)

    def _touched_spans(self, new_changes_df: DataFrame) -> DataFrame:
        """Return new slots and affected stored sessions, each with its merged session's bounds."""
        new_slots_df = new_changes_df.groupBy(_SLOT_KEYS).agg(
            F.min("changed_at").alias("first"),
            F.max("changed_at").alias("last"),
            lit(False).alias("is_stored"),
        )
        stored_df = self._sessions.lookup(
            new_changes_df.select("collection_id").distinct()
        ).select(
            "collection_id",
            col("session_start").alias("first"),
            col("session_end").alias("last"),
            lit(True).alias("is_stored"),
        )
        ordered_window = Window.partitionBy("collection_id").orderBy(
            "first", "is_stored"
        )
        prev_end = F.max("last").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_window = Window.partitionBy("collection_id", "session_no")
        return (
            stored_df.unionByName(new_slots_df.drop("slot"))
            .withColumn(
                "after_pause",
                col("first") - prev_end > minutes_interval(self._pause_minutes),
            )
            .withColumn("session_no", count_if("after_pause").over(ordered_window))
            .withColumns(
                {
                    "session_start": F.min("first").over(session_window),
                    "session_end": F.max("last").over(session_window),
                    "is_untouched": every("is_stored").over(session_window),
                }
            )
            .filter(~col("is_untouched"))
        )

    def _count(self, sessions_df: DataFrame) -> DataFrame:
        first_slot, last_slot = (
            time_bucket(col(c), self._pause_minutes) for c in _SESSION_KEYS[1:]
        )
        slots_df = sessions_df.withColumn(
            "slot", explode(sequence(first_slot, last_slot))
        )
        return (
            join_splittable(
                self._changes.lookup(slots_df.select(_SLOT_KEYS)), slots_df, _SLOT_KEYS
            )
            .groupBy(_SESSION_KEYS)
            .agg(
                count_if(~col("is_delete")).alias("saves"),
                count_if("is_delete").alias("deletes"),
                count_distinct("file_path").alias("files_touched"),
            )
        )
