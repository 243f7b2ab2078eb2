"""Tests that task sizes and shuffle volume stay bounded on highly compressible tables."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
import pytest

from notegauge.learning.corpus import build_corpus
from notegauge.learning.topics import assign_topics
from notegauge.queries import trends, trends_sql
from notegauge.sources import schemas, task_sizes
from tests.building import (
    Stop,
    create_arrow_table,
    days_ago,
    create_files_df,
    write_tables,
)
from tests.comparing import assert_matches_sql, tasks_run

HISTORY_ROWS = [
    (
        note_index % 50,
        days_ago(age),
        f"note {note_index}.md",
        note_index + 1,
        None,
        [f"tag{note_index}"],
    )
    for age in range(1, 41)
    for note_index in range(1000)
]
ROWS_PER_TASK = 1000


@pytest.fixture
def history_dir(tmp_path, monkeypatch, settings) -> str:
    """Write a history table that is small on disk but has enough rows for 40 tasks."""
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", ROWS_PER_TASK)
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    dataset_dir = write_tables(tmp_path / "tables")
    history_table = create_arrow_table(
        HISTORY_ROWS + HISTORY_ROWS[:100], schemas.NOTE_HISTORY
    )
    pq.write_table(
        history_table,
        f"{dataset_dir}/note_history.parquet",
        row_group_size=ROWS_PER_TASK,
    )
    return dataset_dir


def get_max_task_input_rows(tasks: list[dict[str, int]]) -> int:
    return max(task["scanned"] + task["fetched"] for task in tasks)


def test_scaled_parallelism_restores_session_config_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(Stop), task_sizes.scaled_parallelism(spark, 10**9):
        raise Stop
    assert spark.conf.getAll == original_conf


def test_tag_gains_backfill_limits_rows_per_task(spark, history_dir):
    with tasks_run(spark) as tasks:
        result_df = trends.top_tag_gains_every_day(spark, history_dir)
        assert_matches_sql(result_df, trends_sql.TOP_TAG_GAINS_EVERY_DAY, history_dir)
    assert (
        get_max_task_input_rows([task for task in tasks if task["shuffled"] > 1])
        <= 4 * ROWS_PER_TASK
    )


def test_tag_gains_backfill_shuffles_fewer_rows_than_daily_totals(spark, tmp_path):
    dataset_dir = write_tables(
        tmp_path, note_history=[(row[0] % 2, *row[1:]) for row in HISTORY_ROWS]
    )
    with tasks_run(spark) as tasks:
        result_df = trends.top_tag_gains_every_day(spark, dataset_dir)
    assert_matches_sql(result_df, trends_sql.TOP_TAG_GAINS_EVERY_DAY, dataset_dir)
    assert sum(task["shuffled"] for task in tasks) < len(HISTORY_ROWS)


def test_tag_gains_backfill_splits_large_collection_across_tasks(
    spark, history_dir, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    history_table = create_arrow_table(
        [(1, *row[1:]) for row in HISTORY_ROWS], schemas.NOTE_HISTORY
    )
    pq.write_table(
        history_table,
        f"{history_dir}/note_history.parquet",
        row_group_size=ROWS_PER_TASK,
    )
    with tasks_run(spark) as tasks:
        result_df = trends.top_tag_gains_every_day(spark, history_dir)
    assert_matches_sql(result_df, trends_sql.TOP_TAG_GAINS_EVERY_DAY, history_dir)
    assert max(task["fetched"] for task in tasks) <= 4 * ROWS_PER_TASK


def test_topic_assignment_shuffles_words_without_file_paths(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Use long, random synthetic paths so shuffle compression cannot hide repeated copies.
    bodies_by_path = {
        f"/{Random(n).randbytes(20_000).hex()}": " ".join(
            f"s{n % 2}w{word_index}" for word_index in range(50)
        )
        for n in range(20)
    }
    with tasks_run(spark) as tasks:
        assignments_df = assign_topics(
            build_corpus(create_files_df(spark, bodies_by_path)), topics=2
        )
        assert [
            row["count"] for row in assignments_df.groupBy("topic").count().collect()
        ] == [10, 10]
    assert sum(task["shuffled_bytes"] for task in tasks) < 5 * sum(
        map(len, bodies_by_path)
    )
