"""Approximate aggregates over the full history of all collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notegauge.operators import sketches
from notegauge.sources.dataset import Dataset, Inputs


def approx_distinct_notes_by_tag(
    spark: SparkSession, inputs: Inputs | str
) -> DataFrame:
    """Estimate the distinct note count per tag and month."""
    return sketches.distinct_notes_by_tag(Dataset(spark, inputs).history())


def approx_word_count_quantiles(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Estimate word count quantiles per note type and snapshot date."""
    return sketches.word_count_quantiles(Dataset(spark, inputs).history())


def approx_heavy_tags(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Return heavy-hitter tags (at least 0.5% of all tag occurrences) with estimated counts."""
    return sketches.heavy_hitter_tags(Dataset(spark, inputs).history())


def approx_rolling_library_size(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Estimate distinct note and tag counts over a trailing seven-day window."""
    return sketches.rolling_library_size(Dataset(spark, inputs).history())
