"""Boundary tests for reading hours aggregated by subfolder and by age bucket."""

from __future__ import annotations

from datetime import datetime, time

from notegauge.operators.breakdowns import hours_by_age, subfolder_hours
from notegauge.sources.schemas import NOTE_FOLDERS
from tests.building import RUN_DATE, days_ago, create_df
from tests.comparing import assert_rows_equal


def test_subfolders_are_relative_to_collection_root_and_include_nested_notes(spark):
    paths = ["/my%20pages/top.md", "/my%20pages/a/b/deep.md", "/my%20pages2/stray.md"]
    rows = [(1, path, 60) for path in paths] + [(2, "/x/unlisted.md", 60)]
    notes_df = create_df(
        spark, rows, "collection_id long, file_path string, word_count int"
    )
    folders_df = create_df(spark, [(1, 1, "/my pages/")], NOTE_FOLDERS)
    assert_rows_equal(
        subfolder_hours(notes_df, folders_df, words_per_minute=1),
        [
            (1, "/", 0, 1, 3, 3.0),
            (1, "/a", 1, 0, 1, 1.0),
            (1, "/a/b", 2, 1, 1, 1.0),
            (1, "/my%20pages2", 1, 1, 1, 1.0),
            (2, "/", 0, 0, 1, 1.0),
            (2, "/x", 1, 1, 1, 1.0),
        ],
    )


def test_age_bucket_upper_bound_is_inclusive(spark):
    ages = [-1, 7, 8, 30, 31, 365, 366, 5000]
    rows = [(1, datetime.combine(days_ago(age), time()), 60) for age in ages]
    notes_df = create_df(
        spark, rows, "collection_id long, modified_at timestamp_ntz, word_count int"
    )
    assert_rows_equal(
        hours_by_age(notes_df, RUN_DATE, words_per_minute=1).drop("collection_id"),
        [
            ("week", 2, 2.0, 0.25),
            ("month", 2, 2.0, 0.25),
            ("quarter", 1, 1.0, 0.125),
            ("year", 1, 1.0, 0.125),
            ("older", 2, 2.0, 0.25),
        ],
    )
