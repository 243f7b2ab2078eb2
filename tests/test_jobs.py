"""Tests for batch job output, idempotency and recovery after interruption."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit
from notegauge.operators.measure import is_note
from notegauge.plans.file_store import FileStore
from notegauge.plans.live_totals import LiveTotals
from notegauge.plans.validation import validate_files
from notegauge.queries import upkeep_sql
from notegauge.queries.shared_sql import VERSIONS
from notegauge.sources.dataset import Dataset
from notegauge.sources.keyed_table import KeyedTable
from notegauge.sources.schemas import NOTE_CHANGES, SchemaError
from tests.building import (
    Stop,
    days_ago,
    create_files_df,
    create_df,
    stopping,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, rows_of


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_validation_accepts_notes_and_quarantines_other_files(spark, data, tmp_path):
    validate_files(data.files(), str(tmp_path / "out"))
    for verdict, predicate in [("accepted", is_note()), ("quarantined", ~is_note())]:
        output_df = spark.read.parquet(f"{tmp_path}/out/verdict={verdict}")
        assert_rows_equal(
            output_df.drop("status"), rows_of(data.files().filter(predicate))
        )


def test_validation_rejects_schema_violations(data, tmp_path):
    with pytest.raises(SchemaError, match="body"):
        validate_files(data.files().drop("body"), str(tmp_path / "out"))
    null_path_df = data.files().withColumn("file_path", lit(None).cast("string"))
    with pytest.raises(Exception, match="file_path must not be null"):
        validate_files(null_path_df, str(tmp_path / "out"))


def test_validation_does_not_overwrite_existing_directory(data, tmp_path):
    (tmp_path / "mine.txt").write_text("keep me")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        validate_files(data.files(), str(tmp_path))
    assert (tmp_path / "mine.txt").read_text() == "keep me"


def test_out_of_order_and_repeated_merges_keep_latest_versions(spark, data, tmp_path):
    store = FileStore(spark, str(tmp_path))
    store.start_from(data.files())
    is_late = col("changed_at") < lit("2024-01-16").cast("timestamp_ntz")
    for batch_filter in (~is_late, is_late, lit(True)):
        store.merge(data.changes().filter(batch_filter))
    store.start_from(data.files())
    reference_sql = f"WITH {VERSIONS} SELECT * EXCLUDE (is_delete) FROM merged_files"
    assert_matches_sql(store.read(), reference_sql, data.inputs.tables)


@pytest.mark.parametrize("writes_before_stop", [0, 1, 2, 3])
def test_interrupted_refresh_applies_each_batch_exactly_once(
    spark, data, tmp_path, writes_before_stop
):
    totals = LiveTotals(spark, str(tmp_path), "tag")
    totals.start_from(data.files())
    with stopping(KeyedTable, "_write", after=writes_before_stop), pytest.raises(Stop):
        totals.apply_by_day(data.changes())
    resumed = LiveTotals(spark, str(tmp_path), "tag")
    resumed.start_from(data.files())
    resumed.apply_by_day(data.changes())
    assert resumed.apply_by_day(data.changes()) == []
    reference_sql = upkeep_sql.TAG_TOTALS_INCREMENTAL_REFRESH
    assert_matches_sql(resumed.read(), reference_sql, data.inputs.tables)


def test_daily_refresh_matches_catch_up_refresh(spark, data, tmp_path):
    totals = LiveTotals(spark, str(tmp_path), "tag")
    with pytest.raises(RuntimeError, match="start from a copy"):
        totals.apply_by_day(data.changes())
    totals.start_from(data.files())
    applied_batches = [
        totals.apply_by_day(data.changes(), before=days_ago(-n)) for n in range(1, 5)
    ]
    assert applied_batches == [[20240115], [20240116], [], [20240118]]
    assert_matches_sql(
        totals.read(), upkeep_sql.TAG_TOTALS_INCREMENTAL_REFRESH, data.inputs.tables
    )


def test_refresh_deletes_empty_totals_and_ignores_late_stale_update(spark, tmp_path):
    change_rows = [
        (2, 1, "/a", True, None, datetime(2024, 1, 16, 9), datetime(2024, 1, 16, 9)),
        (
            1,
            1,
            "/a",
            False,
            "- Tags:: #late",
            datetime(2024, 1, 16, 8),
            datetime(2024, 1, 17),
        ),
        (
            3,
            1,
            "/a",
            False,
            "- Tags:: #back",
            datetime(2024, 1, 18),
            datetime(2024, 1, 18),
        ),
    ]
    changes_df = create_df(spark, change_rows, NOTE_CHANGES)
    totals = LiveTotals(spark, str(tmp_path), "tag")
    totals.start_from(create_files_df(spark, {"/a": "- Tags:: #first"}))
    assert_rows_equal(totals.read(), [(1, "first", 1, 3, 0.0)])
    assert totals.apply_by_day(changes_df, before=date(2024, 1, 18)) == [
        20240116,
        20240117,
    ]
    assert_rows_equal(totals.read(), [])
    assert totals.apply_by_day(changes_df) == [20240118]
    assert_rows_equal(totals.read(), [(1, "back", 1, 3, 0.0)])
