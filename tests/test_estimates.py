"""Tests that sketch estimates meet their error bounds, even on inputs too large for exact mode."""

from __future__ import annotations

import math
from random import Random

import pytest

from notegauge.queries import estimates, estimates_sql
from tests.building import days_ago, write_tables
from tests.comparing import rows_of, run_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng = Random(11)
    rows = [
        (
            i % 7,
            days_ago(rng.choice([0, 1, 7, 20])),
            f"{i}.md",
            int(rng.lognormvariate(6, 2)) % 10**9,
            None,
            [f"Common{int(rng.paretovariate(0.5))}", f"rare{rng.randrange(60_000)}"],
        )
        for i in range(120_000)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), note_history=rows)


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_by_key(result, num_key_columns: int) -> dict:
    rows = rows_of(result)
    by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_notes_by_tag(spark, data_dir):
    approx = collect_by_key(estimates.approx_distinct_notes_by_tag(spark, data_dir), 2)
    exact = collect_by_key(run_sql(estimates_sql.DISTINCT_NOTES_BY_TAG, data_dir), 2)
    assert approx.keys() == exact.keys()
    for key, (occurrences, note_count) in exact.items():
        assert approx[key][0] == occurrences
        assert approx[key][1] >= 1 and is_close(approx[key][1], note_count)


def test_word_count_quantiles(spark, data_dir):
    approx = collect_by_key(estimates.approx_word_count_quantiles(spark, data_dir), 2)
    exact = collect_by_key(run_sql(estimates_sql.SORTED_WORD_COUNTS, data_dir), 2)
    assert approx.keys() == exact.keys()
    for key, (word_counts,) in exact.items():
        page_count, *quantiles = approx[key]
        assert page_count == len(word_counts) and quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((q - 0.005) * page_count)
            max_rank = math.ceil((q + 0.005) * page_count)
            assert value in word_counts[max(min_rank - 1, 0) : max_rank]


def test_heavy_hitter_tags(spark, data_dir):
    approx = dict(rows_of(estimates.approx_heavy_tags(spark, data_dir)))
    exact = dict(rows_of(run_sql(estimates_sql.TAG_OCCURRENCES, data_dir)))
    total = sum(exact.values())
    assert approx.keys() >= {
        tag for tag, count in exact.items() if count >= 0.005 * total
    }
    for tag, estimate in approx.items():
        assert (
            exact[tag] >= 0.004 * total and abs(estimate - exact[tag]) <= 0.001 * total
        )


def test_rolling_library_size(spark, data_dir):
    approx = collect_by_key(estimates.approx_rolling_library_size(spark, data_dir), 1)
    exact = collect_by_key(run_sql(estimates_sql.ROLLING_LIBRARY_SIZE, data_dir), 1)
    assert approx.keys() == exact.keys()
    for key, (row_count, note_count, tag_count) in exact.items():
        assert approx[key][0] == row_count
        assert is_close(approx[key][1], note_count) and is_close(
            approx[key][2], tag_count
        )
