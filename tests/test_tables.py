"""Tests for table storage: upserts, compaction, failed writes and temporary data."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from notegauge.sources import filesystem, scratch
from notegauge.sources.dataset import MAX_NOTE_TYPES, Dataset
from notegauge.sources.keyed_table import KeyedTable, superseded_folders
from notegauge.sources.schemas import NOTE_HISTORY
from tests.building import (
    RUN_DATE,
    days_ago,
    inject_task_failure,
    create_df,
    write_tables,
)
from tests.comparing import assert_rows_equal

EARLIER_ROWS = [(1, days_ago(20), "a.md", 1, None, None)] * 2
STALE_ROWS = [(2, RUN_DATE, "stale.md", 2, None, [])]
NEW_ROWS = [(1, RUN_DATE, f"{i}.md", 3, "type", ["", None]) for i in range(40)]


COUNTS_SCHEMA = "name string, amount long"


def test_upserts_and_deletes_survive_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "t[1]"), COUNTS_SCHEMA, ["name"], compact_every=2
    )
    assert_rows_equal(table.read(), [])
    expected = {}
    batches = [
        {"a": 1, "b": 2, None: 3},
        {"a": 0, "b": None},
        {"c": 4},
        {"a": 5, None: 0},
        {},
    ]
    for version, batch in enumerate(batches):
        batch_df = create_df(spark, list(batch.items()), COUNTS_SCHEMA)
        table.upsert(batch_df, version, delete_if=col("amount") == 0)
        expected = {
            name: amount for name, amount in (expected | batch).items() if amount != 0
        }
        assert_rows_equal(table.read(), list(expected.items()))
    assert_rows_equal(
        table.lookup(create_df(spark, [("a",), ("a",), ("z",)], "name string")),
        [("a", 5)],
    )
    superseded = superseded_folders(spark, table.path)
    assert any("/changes-0-" in folder for folder in superseded)
    folder_names = [folder.rpartition("/")[2] for folder in superseded]
    assert not any(
        f"/{name}/" in file
        for name in folder_names
        for file in table.read().inputFiles()
    )


def test_small_changes_are_merged_without_rewriting_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["name"], compact_every=2)
    expected = {str(i): i for i in range(1, 20_000)}
    table.upsert(create_df(spark, list(expected.items()), COUNTS_SCHEMA), 0)
    for version, batch in enumerate(
        [{"1": 0}, {"2": -2}, {"3": 0}, {"1": -1}], start=1
    ):
        batch_df = create_df(spark, list(batch.items()), COUNTS_SCHEMA)
        table.upsert(batch_df, version, delete_if=col("amount") == 0)
        expected = {
            name: amount for name, amount in (expected | batch).items() if amount != 0
        }
    assert_rows_equal(table.read(), list(expected.items()))
    active_folders = {
        file.split("/")[-2].rpartition("-")[0] for file in table.read().inputFiles()
    }
    assert active_folders == {"changes-0", "merged-4"}
    superseded = " ".join(superseded_folders(spark, table.path))
    assert (
        "merged-3" in superseded
        and "changes-0" not in superseded
        and "changes-4" not in superseded
    )


def test_versioned_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["name"])
    amounts_df = create_df(spark, [("a", 1)] * 40, COUNTS_SCHEMA)
    table.add(amounts_df, 0)
    no_success_marker_writer = amounts_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_success_marker_writer.parquet(str(tmp_path / "changes-1-stopped"))
    assert_rows_equal(table.read(), [("a", 40)])
    with pytest.raises(Exception, match="stopped"):
        table.add(inject_task_failure(amounts_df, "amount"), 1)
    for version in (1, 1, 0):
        table.add(amounts_df, version)
    assert_rows_equal(table.read(), [("a", 80)])


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_only_materialized_data_can_be_discarded(spark, tmp_path):
    materialized_df = scratch.materialize(spark.range(1, numPartitions=1))
    materialized_df.write.parquet(str(tmp_path / "mine"))
    scratch.discard_materialized(materialized_df)
    assert not filesystem.exists(spark, materialized_df.inputFiles()[0])
    with pytest.raises(KeyError):
        scratch.discard_materialized(spark.read.parquet(str(tmp_path / "mine")))
    with pytest.raises(ValueError, match="not a temporary folder"):
        filesystem.remove_temporary_folder(spark, str(tmp_path / "mine"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_note_types_are_ordered_by_rank_and_limit_is_enforced(spark, tmp_path):
    valid_dir = write_tables(
        tmp_path / "few", note_types=[(30, "last"), (-1, "first"), (2, "second")]
    )
    assert Dataset(spark, valid_dir).note_types == ["first", "second", "last"]
    too_many_types = [(rank, str(rank)) for rank in range(MAX_NOTE_TYPES + 1)]
    with pytest.raises(ValueError, match="more than"):
        len(
            Dataset(
                spark, write_tables(tmp_path / "many", note_types=too_many_types)
            ).note_types
        )
