"""Tag trend reports: gain attribution, losses, historical top gains and rank changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    datediff,
    desc,
    every,
    explode,
    getbit,
    lag,
    lead,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    some,
    struct,
    when,
    xxhash64,
)

from notegauge.functions.dates import week_start
from notegauge.functions.tags import tag_entries
from notegauge.operators.calendar import (
    SNAPSHOT_KEY,
    SnapshotSelection,
    window_by_date,
    latest_dates,
    stored_dates,
)
from notegauge.operators.gains import (
    is_within_lookback,
    recent_tag_records,
    tag_gains,
    tag_records,
    tag_word_totals,
)
from notegauge.operators.skew import join_salted, join_splittable, top_n_per_group
from notegauge.settings import GAIN_DAYS, LOOKBACK_DAYS, TOP_GAINS, TOP_TAGS
from notegauge.sources.scratch import materialize
from notegauge.sources.task_sizes import task_count, scaled_parallelism

# A collection's tags are hashed into buckets, sized so that an average task fits at least this many.
_BUCKETS_PER_TASK = 8


def _sum_words_on_date(date_col: str) -> Column:
    return F.sum(
        when(col("snapshot_date") == col(date_col), col("word_count")).otherwise(0)
    )


def gain_attribution(
    history: DataFrame, run_date: date, limit: int = TOP_GAINS
) -> DataFrame:
    """Break down each of the top gains into per-note contributions."""
    records = recent_tag_records(history, run_date)
    gains = tag_gains(tag_word_totals(records), run_date)
    endpoints = top_n_per_group(
        gains, ["collection_id"], [desc("gain"), "tag"], limit
    ).select(
        "collection_id",
        "tag",
        "base_date",
        "last_date",
        explode(array("base_date", "last_date")).alias("snapshot_date"),
    )
    return (
        SnapshotSelection(endpoints)
        .rows_of(records.withColumn("tag", lower("tag")), "tag")
        .groupBy("collection_id", "tag", "filename")
        .agg(
            _sum_words_on_date("base_date").alias("base_words"),
            _sum_words_on_date("last_date").alias("end_words"),
        )
        .withColumn("contribution", col("end_words") - col("base_words"))
        .filter(col("contribution") != 0)
    )


def tag_losses(history: DataFrame, run_date: date) -> DataFrame:
    """Find tags that lost words between the last snapshots of the two weeks before the run.

    Includes removed tags, which the gain report misses because it only uses days that have the tag.
    """
    day = col("snapshot_date")
    recent = history.filter(
        is_within_lookback(run_date, LOOKBACK_DAYS) & (day < lit(run_date))
    )
    in_last_week = is_within_lookback(run_date, GAIN_DAYS)
    endpoints = (
        recent.groupBy("collection_id")
        .agg(
            F.max(when(~in_last_week, day)).alias("base_date"),
            F.max(when(in_last_week, day)).alias("end_date"),
        )
        .dropna()
        .withColumn("snapshot_date", explode(array("base_date", "end_date")))
    )
    return (
        tag_records(SnapshotSelection(endpoints).rows_of(recent))
        .groupBy("collection_id", lower("tag").alias("tag"))
        .agg(
            _sum_words_on_date("base_date").alias("base_words"),
            _sum_words_on_date("end_date").alias("end_words"),
            every(day != col("end_date")).alias("vanished"),
        )
        .withColumn("words_lost", col("base_words") - col("end_words"))
        .filter(col("words_lost") > 0)
        .select(
            "collection_id", "tag", "base_words", "end_words", "words_lost", "vanished"
        )
    )


def _pack_weekly_totals(records: DataFrame) -> DataFrame:
    """Pack daily totals into one row per collection, tag and week, with a ``days`` bitmask."""
    day = col("snapshot_date")
    weekday = col("weekday")
    by_week = records.withColumns(
        {"weekday": F.weekday(day), "snapshot_date": week_start(day)}
    )
    totals = [
        F.sum(when(weekday == day_index, col("word_count"))) for day_index in range(7)
    ]
    day_mask = bit_or(call_function("shiftleft", lit(1), weekday))
    return tag_word_totals(
        by_week, array(*totals).alias("totals"), day_mask.alias("days")
    )


def _explode_daily_totals(weekly: DataFrame) -> DataFrame:
    """Explode the output of ``_pack_weekly_totals`` into daily totals."""
    return (
        weekly.select("*", posexplode("totals").alias("weekday", "total_words"))
        .filter(getbit("days", "weekday") == 1)
        .withColumn("snapshot_date", date_add("snapshot_date", "weekday"))
        .drop("totals", "days", "weekday")
    )


def _repartition_by_tag_bucket(
    weekly: DataFrame, snapshots: DataFrame, n_rows: int
) -> DataFrame:
    """Repartition by collection, splitting large collections into tag hash buckets (``lot``).

    Co-locating a collection's tags lets each task prune to its local top N before the ranking.
    """
    # Buckets balance less evenly than individual tags, so double the task count for headroom.
    n_tasks = 2 * task_count(weekly.sparkSession, n_rows)
    n_buckets = ceil(
        F.sum("entries") / max(n_rows, 1) * n_tasks * _BUCKETS_PER_TASK
    ).alias("lots")
    large_collections = materialize(
        snapshots.groupBy("collection_id").agg(n_buckets).filter(col("lots") > 1)
    )
    return (
        join_splittable(weekly, large_collections, ["collection_id"], "left")
        .withColumn("lot", pmod(xxhash64("tag"), coalesce("lots", lit(1))))
        .drop("lots")
        .repartition(n_tasks, "collection_id", "lot")
    )


def _compute_daily_top_gains(
    weekly: DataFrame, snapshots: DataFrame, limit: int
) -> DataFrame:
    """Compute the top gains for all snapshot dates in a single pass.

    A daily total is a tag's latest value until it is superseded or a week old. A week later it
    becomes the baseline under the same rule. Each total is exploded to the report dates it affects.
    """
    day = col("snapshot_date")
    age = col("age")
    words = col("total_words")
    daily = _explode_daily_totals(weekly).withColumn(
        "days_as_newest", datediff(lead(day).over(window_by_date("tag", "lot")), day)
    )

    def age_range(start: int, end: int) -> Column:
        return sequence(lit(start), least(lit(end), col("days_as_newest") + start - 1))

    is_recent = age <= GAIN_DAYS
    valid_ages = concat(
        age_range(0, GAIN_DAYS), age_range(GAIN_DAYS + 1, LOOKBACK_DAYS)
    )
    gains = (
        daily.withColumn("age", explode(valid_ages))
        .withColumn("report_date", day + age)
        .groupBy("collection_id", "lot", "tag", "report_date")
        .agg(
            F.sum(when(is_recent, words).otherwise(-words)).alias("gain"),
            some(is_recent).alias("is_recent"),
        )
        .filter("is_recent")
    )
    report_keys = ["collection_id", "report_date"]
    report_dates = stored_dates(snapshots).toDF(*report_keys)
    top_gains = top_n_per_group(gains, report_keys, [desc("gain"), "tag"], limit)
    return top_gains.join(report_dates, report_keys).select(
        *report_keys, "place", "tag", "gain"
    )


def top_gains_by_day(history: DataFrame, limit: int = TOP_GAINS) -> DataFrame:
    """Return the top gains as they would have been reported on each snapshot date."""
    records = tag_records(history)
    entry_count = F.sum(tag_entries(col("tags"))).alias("entries")
    n_rows = records.count()
    with scaled_parallelism(history.sparkSession, n_rows):
        snapshots = materialize(history.groupBy(*SNAPSHOT_KEY).agg(entry_count))
        weekly = _repartition_by_tag_bucket(
            _pack_weekly_totals(records), snapshots, n_rows
        )
        return materialize(_compute_daily_top_gains(weekly, snapshots, limit))


def weekly_rank_changes(history: DataFrame, limit: int = TOP_TAGS) -> DataFrame:
    """Return the top tags of each week's last snapshot and their rank in the previous stored week.

    The previous rank may be far outside the top N. It is computed by counting the tags ranked ahead
    of each top tag, which avoids sorting all of a collection's tags in one task.
    """
    week = week_start(col("snapshot_date")).alias("week_start")
    previous_date = lag("snapshot_date").over(window_by_date())
    weeks = SnapshotSelection(
        latest_dates(history, week).withColumn("previous_date", previous_date)
    )
    totals = materialize(tag_word_totals(tag_records(weeks.rows_of(history))))
    top_tags = top_n_per_group(
        totals, SNAPSHOT_KEY, [desc("total_words"), "tag"], limit
    ).join(weeks.listed, list(SNAPSHOT_KEY))
    join_keys = ["collection_id", "previous_date"]
    previous_totals = totals.withColumnRenamed("snapshot_date", "previous_date")
    sort_key = struct((-col("total_words")).alias("rank_key"), "tag")
    top_tag_sort_keys = (
        previous_totals.join(top_tags, [*join_keys, "tag"], "left_semi")
        .groupBy(join_keys)
        .agg(collect_list(sort_key).alias("contenders"))
    )
    previous_ranks = (
        join_salted(previous_totals, top_tag_sort_keys, join_keys, spread_by="tag")
        .withColumn("contender", explode("contenders"))
        .filter(sort_key <= col("contender"))
        .groupBy(*join_keys, col("contender.tag").alias("tag"))
        .agg(count("*").cast("int").alias("previous_place"))
    )
    return top_tags.join(previous_ranks, [*join_keys, "tag"], "left").select(
        "collection_id", "week_start", "place", "tag", "total_words", "previous_place"
    )
