"""Render the six daily reports of every collection as SVG charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    lit,
    printf,
    sort_array,
    struct,
    when,
)

from notegauge.functions import svg
from notegauge.settings import GAIN_DAYS, TOP_GAINS, TOP_TAGS

# File name and title of each report's chart; %1$s is the folder's name and %2$.2f the total.
_CHART_TEMPLATES = {
    "type_hours": ("reading_hours_by_type_for_%1$s.svg", "Total reading_hours: %2$.2f"),
    "type_pages": ("total_pages_by_type_for_%1$s.svg", "Total total_pages: %2$.2f"),
    "tag_hours": (
        "tags_by_reading_hours_for_%1$s.svg",
        f"Top {TOP_TAGS} tags by reading_hours",
    ),
    "tag_pages": (
        "tags_by_total_pages_for_%1$s.svg",
        f"Top {TOP_TAGS} tags by total_pages",
    ),
    "tag_gain": (
        f"words_by_tag_last_{GAIN_DAYS}_days_for_%1$s.svg",
        f"Top {TOP_GAINS} tags by words added in the last {GAIN_DAYS} days",
    ),
    "daily_hours": (
        "reading_hours_per_day_for_%1$s.svg",
        "Total reading hours in %1$s per day",
    ),
}


def draw_charts(stacked_reports: DataFrame, folder_names: DataFrame) -> DataFrame:
    """Render one chart per collection and report, with its ``file_name``, ``title`` and ``svg``.

    ``folder_names`` provides each collection's ``folder_name``; a missing name falls back to the
    collection id. A chart collects only a few bars, or one point per day, so groups stay small.
    """
    is_line = col("report") == "daily_hours"
    data_point = struct(
        when(is_line, col("item").try_cast("date")).alias("day"),
        (-col("amount")).alias("descending"),
        "item",
        coalesce("label", "item").alias("label"),
        "amount",
        "color",
    )
    charts = stacked_reports.groupBy("collection_id", "report").agg(
        sort_array(collect_list(data_point)).alias("marks"),
        F.min("amount").alias("low"),
        F.max("amount").alias("high"),
        F.sum("amount").alias("total"),
    )
    templates = create_map(
        *(
            lit(part)
            for report, formats in _CHART_TEMPLATES.items()
            for part in (report, list(formats))
        )
    )[col("report")]
    folder = coalesce("folder_name", col("collection_id").cast("string"))
    args = [col(name) for name in ("title", "marks", "low", "high")]
    return (
        charts.join(folder_names, "collection_id", "left")
        .withColumn("title", printf(templates[1], folder, "total"))
        .select(
            "collection_id",
            "report",
            printf(templates[0], folder).alias("file_name"),
            "title",
            when(is_line, svg.line_chart(*args))
            .otherwise(svg.bar_chart(*args))
            .alias("svg"),
        )
    )
