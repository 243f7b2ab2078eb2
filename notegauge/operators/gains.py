"""Track changes in each tag's word count across snapshots."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lag, lit, lower, max_by, when

from notegauge.functions.tags import clean_stored_tag
from notegauge.operators.calendar import SNAPSHOT_KEY, window_by_date
from notegauge.operators.reports import top_tags
from notegauge.settings import GAIN_DAYS, LOOKBACK_DAYS, TOP_GAINS


def is_within_lookback(run_date: date, days: int) -> Column:
    """Check whether a snapshot is at most ``days`` before ``run_date``. Later dates also match."""
    return col("snapshot_date") >= lit(run_date - timedelta(days=days))


def tag_records(history: DataFrame) -> DataFrame:
    """Explode the stored tags and clean them again, as old snapshots contain leftover markup."""
    return (
        history.withColumn("tag", explode("tags"))
        .filter(col("tag").isNotNull())
        .withColumn("tag", clean_stored_tag(col("tag")))
        .drop("note_type", "tags")
    )


def recent_tag_records(
    history: DataFrame, run_date: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return ``tag_records`` for the last ``days`` days, reading only those history partitions."""
    return tag_records(history.filter(is_within_lookback(run_date, days)))


def tag_word_totals(records: DataFrame, *aggs: Column) -> DataFrame:
    """Compute ``aggs`` per collection, snapshot and lowercased tag; by default ``total_words``."""
    aggs = aggs or (F.sum("word_count").alias("total_words"),)
    return records.groupBy(*SNAPSHOT_KEY, lower("tag").alias("tag")).agg(*aggs)


def daily_tag_word_totals(
    history: DataFrame, run_date: date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each tag's daily word totals for the last ``days`` days."""
    return tag_word_totals(recent_tag_records(history, run_date, days))


def tag_daily_diff(
    daily_totals: DataFrame, run_date: date, days: int = GAIN_DAYS
) -> DataFrame:
    """Compare each recent daily total with the tag's previous total, regardless of date gaps."""
    previous_words = lag("total_words", 1, 0).over(window_by_date("tag"))
    return (
        daily_totals.withColumn("previous_words", previous_words)
        .filter(is_within_lookback(run_date, days))
        .withColumn("diff", col("total_words") - col("previous_words"))
    )


def compute_tag_gains(
    daily_totals: DataFrame, run_date: date, days: int = GAIN_DAYS
) -> DataFrame:
    """Compute each tag's latest total, its baseline total and the ``gain`` between them.

    The baseline is the latest total before the last ``days`` days. The gain equals the sum of the
    tag's daily differences, so it takes one aggregation and no sort. It is null for a tag that
    does not appear in those days.
    """
    earlier_date = when(~is_within_lookback(run_date, days), col("snapshot_date"))
    has_recent_data = ~col("last_date").eqNullSafe(col("base_date"))
    return (
        daily_totals.groupBy("collection_id", "tag")
        .agg(
            F.max(earlier_date).alias("base_date"),
            coalesce(max_by("total_words", earlier_date), lit(0)).alias("base_words"),
            F.max("snapshot_date").alias("last_date"),
            max_by("total_words", "snapshot_date").alias("last_words"),
        )
        .withColumn(
            "gain", when(has_recent_data, col("last_words") - col("base_words"))
        )
    )


def tag_gains(
    daily_totals: DataFrame, run_date: date, days: int = GAIN_DAYS
) -> DataFrame:
    """Return the gain, baseline and latest total of every tag seen in the last ``days`` days."""
    return compute_tag_gains(daily_totals, run_date, days).filter(
        col("gain").isNotNull()
    )


def top_tag_gains(
    history: DataFrame,
    run_date: date,
    days: int = GAIN_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
    limit: int = TOP_GAINS,
) -> DataFrame:
    """Return chart data for each collection's top tag gains, including zero and negative gains."""
    daily_totals = daily_tag_word_totals(history, run_date, lookback_days)
    return top_tags(tag_gains(daily_totals, run_date, days), "gain", limit)
