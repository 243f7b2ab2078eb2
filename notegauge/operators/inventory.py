"""Inventory of collections and files, with data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    min_by,
    octet_length,
    replace,
    sha2,
    struct,
    when,
)

from notegauge.functions import paths, text
from notegauge.functions.display import reading_hours
from notegauge.operators.measure import is_note
from notegauge.settings import WORDS_PER_MINUTE

ACCEPTED = "accepted"


def collection_names(folders: DataFrame) -> DataFrame:
    """Return each collection's vault and the ``folder_name`` used in table and file names."""
    folder_name = replace(paths.folder_name(col("root_path")), lit(" "), lit("_"))
    return folders.withColumn("folder_name", folder_name).drop("root_path")


def history_tables(folders: DataFrame) -> DataFrame:
    """Return ``collection_names`` with the per-folder ``history_table`` name added."""
    table_name = concat("folder_name", lit("_metrics"))
    return collection_names(folders).withColumn("history_table", table_name)


def collection_catalog(
    folders: DataFrame, files: DataFrame, history: DataFrame
) -> DataFrame:
    """List every collection found in any input, with its names, file count and snapshot range."""
    names = history_tables(folders)
    file_counts = files.groupBy("collection_id").agg(count("*").alias("file_count"))
    snapshot_stats = history.groupBy("collection_id").agg(
        count_distinct("snapshot_date").alias("snapshots"),
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
    )
    return (
        names.join(file_counts, "collection_id", "full")
        .join(snapshot_stats, "collection_id", "full")
        .fillna(0, ["file_count", "snapshots"])
    )


def with_status(files: DataFrame) -> DataFrame:
    """Add ``status``: 'accepted' for a note, otherwise the first matching rejection reason."""
    status = (
        when(paths.is_hidden(col("file_path")), "hidden")
        .when(col("body").isNull(), "unreadable")
        .when(col("body") == "", "empty")
        .otherwise(ACCEPTED)
    )
    return files.withColumn("status", status)


def status_summary(files_with_status: DataFrame) -> DataFrame:
    """Count files and bytes per collection and status, with a sample path for troubleshooting."""
    return files_with_status.groupBy("collection_id", "status").agg(
        count("*").alias("file_count"),
        F.sum(coalesce(octet_length("body"), lit(0))).alias("total_bytes"),
        F.min("file_path").alias("first_path"),
    )


def filename_collisions(files: DataFrame) -> DataFrame:
    """Find file names shared by several notes in a collection, which are ambiguous in the history.

    Bodies are compared by their SHA-256 digest, so no text is shuffled.
    """
    notes = files.filter(is_note()).select(
        "collection_id",
        "file_path",
        paths.filename(col("file_path")).alias("filename"),
        text.word_count(col("body")).alias("word_count"),
        sha2("body", 256).alias("digest"),
    )
    return (
        notes.groupBy("collection_id", "filename")
        .agg(
            count("*").alias("notes"),
            count_distinct("digest").alias("distinct_bodies"),
            F.sum("word_count").alias("total_words"),
            F.min("file_path").alias("first_path"),
        )
        .filter(col("notes") > 1)
    )


def word_count_audit(
    files: DataFrame, words_per_minute: int = WORDS_PER_MINUTE
) -> DataFrame:
    """Compare each collection's reported word count with its visible word count.

    Counting spaces misses words separated by newlines or tabs, and counts indentation as words.
    ``worst_path`` is the note on which the two counts differ most, by ``worst_error`` words.
    """
    reported_count = col("counted")
    visible_count = col("visible")
    abs_error = F.abs(reported_count - visible_count)
    notes = files.filter(is_note()).withColumns(
        {
            "counted": text.word_count(col("body")),
            "visible": text.visible_word_count(col("body")),
        }
    )
    return notes.groupBy("collection_id").agg(
        count("*").alias("notes"),
        F.sum(reported_count).alias("counted_words"),
        F.sum(visible_count).alias("visible_words"),
        reading_hours(F.sum(reported_count), words_per_minute).alias("counted_hours"),
        reading_hours(F.sum(visible_count), words_per_minute).alias("visible_hours"),
        min_by("file_path", struct(-abs_error, "file_path")).alias("worst_path"),
        F.max(abs_error).alias("worst_error"),
    )
