"""Tests for the query plan properties that determine performance at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from notegauge.operators import measure, skew
from notegauge.queries import daily, library, trends, trends_sql
from notegauge.sources.parquet import repartition_small_scan
from tests.building import RUN_DATE, create_files_df, make_tagged_body
from tests.comparing import assert_matches_sql, get_physical_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (daily.note_metrics, 0),
        (daily.parsed_tags, 0),
        (daily.metrics_by_type, 1),
        (daily.metrics_by_tag, 1),
        (daily.top_tags_by_pages, 2),
        (library.nested_tag_rollup, 1),
        (library.longest_notes_by_type, 1),
    ],
)
def test_notes_are_scanned_and_parsed_once(spark, awkward_dir, query, shuffles):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert plan.count("FileScan") == 1 and plan.count(" Tags::") == 1
    assert plan.count("Exchange") == shuffles and "Python" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 3)
    pre_shuffle_plan = get_physical_plan(
        skew.top_n_per_group(df, ["group"], ["id"], 2)
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_scan_is_repartitioned_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    single_partition_df = spark.range(9, numPartitions=1)
    multi_partition_df = spark.range(9, numPartitions=parallelism + 1)
    assert (
        repartition_small_scan(single_partition_df).rdd.getNumPartitions()
        == parallelism
    )
    assert repartition_small_scan(multi_partition_df) is multi_partition_df


@pytest.mark.parametrize(
    "join",
    [
        skew.join_splittable,
        lambda df, lookup_df, keys: skew.join_salted(df, lookup_df, keys, "id"),
    ],
    ids=["splittable", "salted"],
)
def test_skewed_partition_is_split_between_aggregations_on_join_key(
    spark, settings, join
):
    settings(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    skewed_key = when(col("id") % 10 > 0, 0).otherwise(col("id"))
    df = spark.range(100_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = join(df, df.groupBy("key").count(), ["key"])
    result_df = joined_df.groupBy("key").agg(F.max("count"), count("*"), F.sum("id"))
    assert all(row[1] == row[2] for row in result_df.collect())
    assert "skew=true" in get_physical_plan(result_df)


def test_join_on_skewed_filename_is_distributed_across_partitions(spark):
    files_df = create_files_df(
        spark, {f"/{n}/index.md": make_tagged_body(f"t{n}") for n in range(3000)}
    )
    pairs_df = measure.join_tags_by_filename(measure.note_metrics(files_df, RUN_DATE))
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000**2
    assert len(partition_sizes) >= 8 and max(partition_sizes) < sum(partition_sizes) / 5


def test_lookup_table_is_broadcast_or_salted_but_not_both(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    df = spark.range(10_000).withColumn("name", col("id").cast("string"))
    small_lookup_plan, large_lookup_plan = (
        get_physical_plan(skew.join_salted(df, spark.range(n), ["id"], "name"))
        for n in (9, 999)
    )
    assert "Broadcast" in small_lookup_plan and "_salt" not in small_lookup_plan
    assert "Broadcast" not in large_lookup_plan and "_salt" in large_lookup_plan


@pytest.mark.parametrize(
    "name", ["snapshot_diff", "note_lifecycle", "top_tags_weekly_movement"]
)
def test_results_match_sql_with_salting_and_no_broadcast(
    spark, awkward_dir, settings, name
):
    settings({**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "300"})
    result_df = getattr(trends, name)(spark, awkward_dir)
    assert_matches_sql(result_df, getattr(trends_sql, name.upper()), awkward_dir)
