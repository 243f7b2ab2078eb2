"""Compute note metrics from files. Metrics are computed row by row, in one scan with no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    flatten,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from notegauge.functions import paths, tags, text
from notegauge.operators.skew import join_splittable, shuffle_partitions
from notegauge.settings import NOTE_TYPES
from notegauge.sources.scratch import materialize, materialize_with_metric

METRIC_COLUMNS = ("filename", "word_count", "tags", "note_type")

# Approximate chunk size for splitting one file name's join output, and the chunks per task.
_PAIRS_PER_CHUNK = 100_000
_CHUNKS_PER_TASK = 20


def is_note() -> Column:
    """Check whether a ``file_path`` and ``body`` row is a note: visible, readable and non-empty."""
    return text.has_text(col("body")) & ~paths.is_hidden(col("file_path"))


def _body_metric_columns() -> dict[str, Column]:
    body = col("body")
    return {
        "word_count": text.word_count(body),
        "tag_lists": transform(tags.tag_lines(body), tags.parse_tag_line),
    }


def parse_notes(files: DataFrame) -> DataFrame:
    """Filter to notes and replace ``body`` with parsed columns, so no text is shuffled.

    ``word_count`` is the body's word count and ``tag_lists`` holds the tokens of each tag line.
    """
    return files.filter(is_note()).withColumns(_body_metric_columns()).drop("body")


def parse_files(files: DataFrame) -> DataFrame:
    """Parse like ``parse_notes``, but keep non-note files with both parsed columns set to null."""
    metric_exprs = {
        name: when(is_note(), expr) for name, expr in _body_metric_columns().items()
    }
    return files.withColumns(metric_exprs).drop("body")


def explode_metric_rows(
    parsed_notes: DataFrame, note_types: Sequence[str] = NOTE_TYPES
) -> DataFrame:
    """Explode parsed notes into one row per tag line, or one with null tags if there is none."""
    tag_lines = parsed_notes.withColumn("pieces", explode_outer("tag_lists"))
    return tag_lines.withColumns(
        {
            "filename": paths.filename(col("file_path")),
            "tags": tags.extract_non_type_tags(col("pieces"), note_types),
            "note_type": tags.highest_priority_type(col("pieces"), note_types),
        }
    ).drop("tag_lists", "pieces")


def note_metrics(
    files: DataFrame, run_date: date, note_types: Sequence[str] = NOTE_TYPES
) -> DataFrame:
    """Build the snapshot for ``run_date``: file name, word count, tags and type of every note.

    A note with several tag lines gets one row per line, each with the full word count.
    """
    return explode_metric_rows(parse_notes(files), note_types).select(
        "collection_id",
        "file_path",
        *METRIC_COLUMNS,
        lit(run_date).alias("snapshot_date"),
    )


def extract_note_tag_tokens(files: DataFrame) -> DataFrame:
    """Replace each note's body with ``word_count`` and all its tag line tokens (``pieces``)."""
    # Passing the tokens through a generator keeps later filters from parsing the body again.
    tokens = explode(array(flatten("tag_lists")))
    return parse_notes(files).withColumn("pieces", tokens).drop("tag_lists")


def note_summaries(
    files: DataFrame, note_types: Sequence[str] = NOTE_TYPES
) -> DataFrame:
    """Return one row per note, for reports that count each note once regardless of its tag lines.

    Adds ``word_count``, the highest-priority ``note_type`` on any line, and ``tags``: the
    distinct non-empty tags of all lines, lowercased.
    """
    summary_exprs = {
        "tags": tags.tag_set(tags.extract_non_type_tags(col("pieces"), note_types)),
        "note_type": tags.highest_priority_type(col("pieces"), note_types),
    }
    return extract_note_tag_tokens(files).withColumns(summary_exprs).drop("pieces")


def note_tags(summaries: DataFrame) -> DataFrame:
    """Explode note summaries into one row per note and ``tag``."""
    return summaries.withColumn("tag", explode("tags")).drop("tags")


def tag_mentions(files: DataFrame, note_types: Sequence[str] = NOTE_TYPES) -> DataFrame:
    """Return every token of every tag line with its 1-based line number and position."""
    numbered_lines = transform(
        text.lines(col("body")),
        lambda line, index: struct((index + 1).alias("line_no"), line.alias("line")),
    )
    tag_lines = F.filter(numbered_lines, lambda entry: tags.is_tag_line(entry["line"]))
    return (
        files.filter(is_note())
        .select("collection_id", "file_path", inline(tag_lines))
        .select("*", posexplode(tags.parse_tag_line(col("line"))).alias("index", "tag"))
        .select(
            "collection_id",
            "file_path",
            "line_no",
            (col("index") + 1).alias("tag_no"),
            "tag",
            array_contains(tags.type_array(note_types), col("tag")).alias("is_type"),
        )
    )


def join_tags_by_filename(metrics: DataFrame) -> DataFrame:
    """Join each note to the tag lines of all notes with the same file name, in any subfolder.

    This reproduces results from runs that keyed notes by file name alone. Duplicate lines are
    counted before the join and expanded after it, so only distinct lines are shuffled. A common
    name causes a large join fan-out, so its notes are salted into chunks by expected pair count.
    """
    filename_keys = ["collection_id", "filename"]
    metrics = materialize(metrics)
    num_chunks = least(count("*"), ceil(count("*") / _PAIRS_PER_CHUNK * count("tags")))
    hot_keys, total_chunks = materialize_with_metric(
        metrics.groupBy(filename_keys)
        .agg(num_chunks.alias("pieces"))
        .filter(col("pieces") > 1),
        coalesce(F.sum("pieces"), lit(0)),
    )
    with_chunk_counts = join_splittable(
        metrics, hot_keys, filename_keys, "left"
    ).fillna(1, ["pieces"])
    salt = pmod(xxhash64("file_path"), "pieces").alias("piece")
    notes = with_chunk_counts.select(
        *filename_keys, salt, "file_path", "word_count", "snapshot_date"
    )
    tag_lines = (
        with_chunk_counts.filter(col("tags").isNotNull())
        .groupBy(*filename_keys, "pieces", "tags", "note_type")
        .agg(count("*").alias("copies"))
        .withColumn("piece", explode(sequence(lit(0), col("pieces") - 1)))
    )
    # Set the partition count explicitly; Spark would size tasks by input and ignore the fan-out.
    num_partitions = shuffle_partitions(metrics) + total_chunks // _CHUNKS_PER_TASK
    join_keys = [*filename_keys, "piece"]
    return (
        notes.repartition(num_partitions, *join_keys)
        .distinct()
        .join(
            tag_lines.repartition(num_partitions, *join_keys).hint("merge"),
            join_keys,
            "left",
        )
        .withColumn("copy", explode_outer(sequence(lit(1), "copies")))
        .select(metrics.columns)
    )
