"""Words added and removed per collection and day, from word counts of successive file versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    struct,
    to_date,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from notegauge.functions.dates import time_bucket
from notegauge.functions.paths import is_hidden
from notegauge.functions.text import has_text, word_count
from notegauge.operators.skew import join_splittable
from notegauge.operators.versions import (
    versions_from_changes,
    versions_from_files,
    precedence,
)
from notegauge.sources.keyed_table import KeyedTable
from notegauge.streaming.job import StreamJob


def _with_word_counts(versions_df: DataFrame) -> DataFrame:
    """Filter out hidden files and replace each version's body with its word count, ``size``."""
    body = col("body")
    return versions_df.filter(~is_hidden(col("file_path"))).select(
        "file_path",
        "change_id",
        "collection_id",
        "modified_at",
        when(has_text(body), word_count(body)).otherwise(0).alias("size"),
    )


def _with_deltas(versions_df: DataFrame) -> DataFrame:
    """Add a ``delta`` column with the change in word count since the previous version.

    The number of versions per file is unbounded, so they are sorted within one-minute buckets.
    The first version in each bucket is compared with the final size of the previous bucket.
    """
    bucket_keys = ["file_path", "minute"]
    bucketed_df = versions_df.withColumn("minute", time_bucket(col("modified_at"), 1))
    file_window = Window.partitionBy("file_path").orderBy("minute")
    opening_sizes_df = (
        bucketed_df.groupBy(bucket_keys)
        .agg(max_by("size", precedence()).alias("closing"))
        .select(*bucket_keys, lag("closing", 1, 0).over(file_window).alias("opening"))
    )
    prev_size = lag("size").over(Window.partitionBy(bucket_keys).orderBy(precedence()))
    return join_splittable(bucketed_df, opening_sizes_df, bucket_keys).withColumn(
        "delta", col("size") - coalesce(prev_size, "opening")
    )


def _amounts(delta: Column, sign: int) -> Column:
    return struct(
        lit(sign).alias("change_count"),
        (greatest(delta, lit(0)) * sign).alias("words_added"),
        (greatest(-delta, lit(0)) * sign).alias("words_removed"),
    )


class WordsWritten(StreamJob):
    """Maintains daily change counts and words added and removed since the ``files`` snapshot.

    The delta applied for each change is stored. When a late-arriving change precedes an existing
    one, the existing change's old delta is retracted from its day and the new delta is applied.
    """

    def __init__(self, spark: SparkSession, path: str, files: DataFrame) -> None:
        super().__init__(spark, path)
        self._files = files
        self._versions = KeyedTable(
            spark,
            f"{path}/versions",
            "file_path string, change_id long, collection_id long, modified_at timestamp_ntz,"
            " size int",
            ["file_path", "change_id"],
            cluster_by=xxhash64("file_path"),
        )
        self._bookings = KeyedTable(
            spark,
            f"{path}/bookings",
            "change_date date, change_id long, collection_id long, delta int, booked_before int",
            ["change_date", "change_id"],
            cluster_by=unix_date("change_date"),
        )
        self._days = KeyedTable(
            spark,
            f"{path}/days",
            "collection_id long, change_date date, change_count long, words_added long,"
            " words_removed long",
            ["collection_id", "change_date"],
            cluster_by=unix_date("change_date"),
        )

    def read(self) -> DataFrame:
        """Return one row per collection and day with at least one change."""
        return self._days.read()

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        self._versions.upsert(
            _with_word_counts(versions_from_files(self._files)), version=0
        )
        return _with_word_counts(
            versions_from_changes(source_df)
        ).writeStream.foreachBatch(self._apply)

    def _revised_deltas(self, new_versions_df: DataFrame) -> DataFrame:
        """Recompute each file's deltas from its earliest new version onwards.

        Earlier deltas are unaffected. Only the latest unaffected version is needed as a baseline,
        and it is selected with an aggregation.
        """
        cutoffs_df = new_versions_df.groupBy("file_path").agg(
            F.min(precedence()).alias("since")
        )
        stored_df = self._versions.lookup(new_versions_df.select("file_path"))
        versions_df = join_splittable(stored_df, cutoffs_df, ["file_path"]).select(
            *stored_df.columns, (precedence() >= col("since")).alias("is_open")
        )
        baseline_df = (
            versions_df.filter(~col("is_open"))
            .groupBy("file_path")
            .agg(max_by(struct(versions_df.columns), precedence()).alias("last"))
        )
        return (
            _with_deltas(
                versions_df.filter("is_open").unionByName(baseline_df.select("last.*"))
            )
            .filter(col("is_open") & col("change_id").isNotNull())
            .withColumn("change_date", to_date("modified_at"))
            .select(*self._bookings.keys, "collection_id", "delta")
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        version, keys = batch_id + 1, self._bookings.keys
        self._versions.upsert(batch_df.distinct(), version)
        deltas_df = self._revised_deltas(self._versions.written_in(version)).persist()
        try:
            applied_df = self._bookings.lookup(deltas_df.select(keys))
            revised_df = deltas_df.join(
                applied_df.select(*keys, col("delta").alias("booked_before")),
                keys,
                "left",
            )
            is_changed = ~col("delta").eqNullSafe(col("booked_before"))
            self._bookings.upsert(revised_df.filter(is_changed), version)
        finally:
            deltas_df.unpersist()
        prev_delta = col("booked_before")
        retraction = when(prev_delta.isNotNull(), _amounts(prev_delta, -1))
        entries = array(_amounts(col("delta"), 1), retraction)
        increments_df = self._bookings.written_in(version).select(
            *self._days.keys, inline(entries)
        )
        self._days.add(increments_df, version)
