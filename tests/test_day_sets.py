"""Tests for day bitmaps across period boundaries and before and after the Unix epoch."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from notegauge.operators import day_sets
from tests.building import create_df
from tests.comparing import assert_rows_equal

EPOCH = date(1970, 1, 1)


def make_offsets_by_name() -> dict[str, list[int]]:
    rng = Random(21)
    return {
        "always": list(range(-130, 130)),
        "borders": [-61, -60, -1, 0, 59, 60],
        "often": sorted(rng.sample(range(-130, 130), 200)),
        "rarely": sorted(rng.sample(range(19_000, 20_000), 30)),
    }


def make_occurrence_rows() -> list[tuple[int, str, date]]:
    cases = make_offsets_by_name().items()
    return [
        (1, name, EPOCH + timedelta(offset))
        for name, offsets in cases
        for offset in offsets
    ]


@pytest.fixture
def folded(spark):
    df = create_df(
        spark,
        make_occurrence_rows() * 2,
        "collection_id long, name string, snapshot_date date",
    )
    return day_sets.build_day_bitmaps(df, "name")


def test_exploding_bitmaps_returns_each_day_once(folded):
    assert_rows_equal(day_sets.explode_day_bitmaps(folded), make_occurrence_rows())
    all_days = {(1, day) for *_, day in make_occurrence_rows()}
    assert_rows_equal(
        day_sets.explode_day_bitmaps(day_sets.merge_day_bitmaps(folded)), list(all_days)
    )


def test_intervals_group_consecutive_days_within_each_period(folded):
    expected = []
    for name, offsets in make_offsets_by_name().items():
        for _, run in groupby(
            enumerate(offsets), lambda pair: (pair[1] - pair[0], pair[1] // 60)
        ):
            days = [EPOCH + timedelta(offset) for _, offset in run]
            expected.append((1, name, days[0], days[-1]))
    assert_rows_equal(day_sets.explode_day_intervals(folded), expected)


@pytest.mark.parametrize("offset", [-61, -2, 59])
def test_contains_day_checks_membership_in_period_bitmap(folded, offset):
    day = lit(EPOCH + timedelta(offset))
    period_df = folded.filter(col("period") == day_sets.period_start(day))
    expected = [
        (name,) for name, offsets in make_offsets_by_name().items() if offset in offsets
    ]
    assert_rows_equal(
        period_df.filter(day_sets.contains_day(col("days"), day)).select("name"),
        expected,
    )
