"""Note length statistics by note type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from notegauge.functions import paths
from notegauge.operators.reports import labelled_types, page_totals
from notegauge.operators.skew import top_n_per_group
from notegauge.settings import WORDS_PER_MINUTE


def length_percentiles(summaries: DataFrame) -> DataFrame:
    """Compute exact word count percentiles and summary statistics per note type.

    Percentiles are computed from a histogram, whose size is bounded by the longest note rather
    than the number of notes.
    """
    word_count = col("word_count")
    histogram = (
        labelled_types(summaries).groupBy("note_type", word_count).agg(*page_totals())
    )
    type_window = Window.partitionBy("note_type")
    cumulative = histogram.withColumns(
        {
            "no_longer": F.sum("total_pages").over(type_window.orderBy(word_count)),
            "all_notes": F.sum("total_pages").over(type_window),
        }
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("no_longer") * 100 >= col("all_notes") * percent
        return F.min(when(reaches_percentile, word_count)).alias(f"p{percent}_words")

    return cumulative.groupBy("note_type").agg(
        F.sum("total_pages").alias("notes"),
        F.min(word_count).alias("min_words"),
        *(percentile(percent) for percent in (50, 90, 99)),
        F.max(word_count).alias("max_words"),
        (F.sum("total_words") / F.sum("total_pages")).alias("mean_words"),
    )


def longest_notes(
    summaries: DataFrame, limit: int = 3, words_per_minute: int = WORDS_PER_MINUTE
) -> DataFrame:
    """Return the longest notes per collection and type, with their reading time in minutes."""
    group_cols = ["collection_id", "note_type"]
    longest = top_n_per_group(
        labelled_types(summaries), group_cols, [desc("word_count"), "file_path"], limit
    )
    return longest.select(
        *group_cols,
        "place",
        "file_path",
        paths.filename(col("file_path")).alias("filename"),
        "word_count",
        (col("word_count") / words_per_minute).alias("reading_minutes"),
    )
