"""Reading hours and page counts by type, tag and day, and the data for their charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, format_string, lower

from notegauge.functions.display import (
    label_color,
    reading_hours,
    tag_label,
    type_label,
)
from notegauge.operators.skew import top_n_per_group
from notegauge.settings import TOP_TAGS, WORDS_PER_MINUTE


def page_totals() -> list[Column]:
    """Return the ``total_pages`` and ``total_words`` aggregates for metric or history rows."""
    return [count("*").alias("total_pages"), F.sum("word_count").alias("total_words")]


def with_reading_hours(
    totals: DataFrame, words_per_minute: int = WORDS_PER_MINUTE
) -> DataFrame:
    """Add ``reading_hours``, computed from ``total_words``."""
    return totals.withColumn(
        "reading_hours", reading_hours(col("total_words"), words_per_minute)
    )


def labelled_types(metrics: DataFrame) -> DataFrame:
    """Replace ``note_type`` with its display label."""
    return metrics.withColumn("note_type", type_label(col("note_type")))


def tag_occurrences(metrics: DataFrame) -> DataFrame:
    """Explode ``tags`` into one row per non-null element, as a lowercased ``tag``.

    Reports ignore case because imported notes use it inconsistently and links are case-insensitive.
    """
    exploded = metrics.withColumn("tag", explode("tags")).drop("tags")
    return exploded.filter(col("tag").isNotNull()).withColumn("tag", lower("tag"))


def _report(df: DataFrame, group_col: str, words_per_minute: int) -> DataFrame:
    totals = df.groupBy("collection_id", group_col).agg(*page_totals())
    return with_reading_hours(totals, words_per_minute).select(
        "collection_id", group_col, "reading_hours", "total_pages"
    )


def metrics_by_type(
    metrics: DataFrame, words_per_minute: int = WORDS_PER_MINUTE
) -> DataFrame:
    """Aggregate reading hours and pages per collection and note type."""
    return _report(labelled_types(metrics), "note_type", words_per_minute)


def metrics_by_tag(
    metrics: DataFrame, words_per_minute: int = WORDS_PER_MINUTE
) -> DataFrame:
    """Aggregate reading hours and pages per collection and tag; 'x' and 'X' on a note count twice."""
    return _report(tag_occurrences(metrics), "tag", words_per_minute)


def type_chart_totals(type_metrics: DataFrame) -> DataFrame:
    """Return the grand total and title for each collection's two by-type charts.

    The total must match the displayed bars, so rounded hours are summed as exact decimals.
    """
    metric_cols = ["reading_hours", "total_pages"]
    sum_exprs = [
        F.sum(col(metric).cast("decimal(24,2)")).alias(metric) for metric in metric_cols
    ]
    totals = type_metrics.groupBy("collection_id").agg(*sum_exprs)
    return totals.unpivot("collection_id", metric_cols, "metric", "exact").select(
        "collection_id",
        "metric",
        col("exact").cast("double").alias("total"),
        format_string("Total %s: %s", "metric", col("exact").cast("string")).alias(
            "title"
        ),
    )


def top_tags(
    tag_metrics: DataFrame, metric_col: str, limit: int = TOP_TAGS
) -> DataFrame:
    """Return each collection's top tags by ``metric_col``, with label and colour.

    Ties are broken by tag, ascending. The tag is kept because long tags may share a label.
    """
    label = tag_label(col("tag"))
    return top_n_per_group(
        tag_metrics, ["collection_id"], [desc(metric_col), "tag"], limit
    ).select(
        "collection_id",
        "place",
        "tag",
        label.alias("label"),
        metric_col,
        label_color(label).alias("color"),
    )


def snapshot_totals(history: DataFrame) -> DataFrame:
    """Aggregate page and word counts per snapshot."""
    return history.groupBy("collection_id", "snapshot_date").agg(*page_totals())


def reading_hours_per_day(
    history: DataFrame, words_per_minute: int = WORDS_PER_MINUTE
) -> DataFrame:
    """Compute reading hours per collection and snapshot date."""
    return with_reading_hours(snapshot_totals(history), words_per_minute).select(
        "collection_id", "snapshot_date", "reading_hours"
    )
