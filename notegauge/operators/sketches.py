"""Approximate aggregations over the full history, using fixed-size mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    posexplode_outer,
    when,
    xxhash64,
)

from notegauge.functions.dates import date_range, month_start
from notegauge.operators.reports import labelled_types, tag_occurrences

# HyperLogLog sketches with 2**13 registers have a standard error of about 1.1%.
_HLL_PRECISION = 13


def _note_key() -> Column:
    return xxhash64("collection_id", "filename")


def distinct_notes_by_tag(history: DataFrame) -> DataFrame:
    """Count exact occurrences and approximate distinct notes per month and tag.

    Only sketches are shuffled, so a tag on a third of all notes costs no more than any other.
    """
    month = month_start(col("snapshot_date")).alias("month_start")
    approx_notes = hll_sketch_estimate(hll_sketch_agg("note", _HLL_PRECISION))
    return (
        tag_occurrences(history.select(month, _note_key().alias("note"), "tags"))
        .groupBy("tag", "month_start")
        .agg(count("*").alias("occurrences"), approx_notes.alias("approx_notes"))
        .select("month_start", "tag", "occurrences", "approx_notes")
    )


def word_count_quantiles(history: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of note length per day and type."""
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "word_count", [percent / 100 for percent in percents], math.ceil(1 / rank_error)
    )
    return (
        labelled_types(history)
        .groupBy("snapshot_date", "note_type")
        .agg(
            count("*").alias("total_pages"),
            *(
                quantiles[i].alias(f"p{percent}_words")
                for i, percent in enumerate(percents)
            ),
        )
    )


def heavy_hitter_tags(
    history: DataFrame, share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Return tags with at least ``share`` of all tag occurrences, and their estimated counts.

    An estimate is off by at most ``max_error`` of all occurrences. No heavy hitter is missed, and
    no reported tag is more than ``2 * max_error`` below ``share``.
    """
    if not 0 < max_error < share:
        raise ValueError("error must lie between 0 and share")
    threshold = share - max_error
    max_results = math.ceil(1 / threshold)
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the stream length.
    num_counters = max(math.ceil(3.5 / max_error), max_results)
    top_tags = call_function(
        "approx_top_k", col("tag"), lit(max_results), lit(num_counters)
    )
    return (
        tag_occurrences(history)
        .agg(top_tags.alias("leaders"), count("*").alias("occurrences"))
        .select("occurrences", inline("leaders").alias("tag", "approx_occurrences"))
        .filter(col("approx_occurrences") >= threshold * col("occurrences"))
        .drop("occurrences")
    )


def rolling_library_size(history: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct notes and tags over a trailing window of ``days`` per snapshot date.

    Each day is sketched once, in a single scan; a window is the union of its days' sketches.
    """
    day = col("snapshot_date")
    exploded = history.select(
        day,
        _note_key().alias("note"),
        posexplode_outer("tags").alias("position", "tag"),
    )
    is_first_position = coalesce("position", lit(0)) == 0
    tag_key = when(col("tag").isNotNull(), xxhash64(lower("tag")))
    daily_sketches = exploded.groupBy(day).agg(
        count_if(is_first_position).alias("rows"),
        hll_sketch_agg("note", _HLL_PRECISION).alias("notes"),
        hll_sketch_agg(tag_key, _HLL_PRECISION).alias("tags"),
    )
    return (
        daily_sketches.withColumn(
            "window_end", explode(date_range(day, day + (days - 1)))
        )
        .groupBy("window_end")
        .agg(
            F.max(day).alias("snapshot_date"),
            F.sum("rows").alias("window_rows"),
            hll_sketch_estimate(hll_union_agg("notes")).alias("approx_notes"),
            hll_sketch_estimate(hll_union_agg("tags")).alias("approx_tags"),
        )
        .filter(day == col("window_end"))
        .drop("window_end")
    )
