"""Tests for seven-day tag gains at the boundaries of the current and baseline windows."""

from __future__ import annotations

from pyspark.sql.functions import col

from notegauge.operators import gains, tag_trends
from notegauge.queries import daily, trends
from tests.building import RUN_DATE, days_ago, create_history_df
from tests.comparing import assert_rows_equal, rows_of


def test_gains_at_window_boundaries(spark):
    word_counts_by_tag = {
        "new": {3: 50, 0: 80},
        "seven days old": {8: 10, 7: 25},
        "base fourteen days old": {14: 100, 1: 130},
        "base too old": {15: 100, 1: 130},
        "gone": {10: 500, 8: 900},
        "shrunk": {12: 5, 9: 70, 5: 200, 2: 40},
        "wrong clock": {8: 1, -1: 3},
    }
    rows = [
        (1, days_ago(age), f"{tag}.md", words, None, [tag])
        for tag, words_by_age in word_counts_by_tag.items()
        for age, words in words_by_age.items()
    ]
    gains_df = gains.top_tag_gains(create_history_df(spark, rows), RUN_DATE, limit=10)
    assert_rows_equal(
        gains_df.select("place", "tag", "gain"),
        [
            (1, "base too old", 130),
            (2, "new", 80),
            (3, "base fourteen days old", 30),
            (4, "seven days old", 15),
            (5, "wrong clock", 2),
            (6, "shrunk", -30),
        ],
    )


def test_daily_gains_with_duplicate_rows_and_nulls(spark):
    rows = [
        *[(1, days_ago(9), "a.md", 10, None, ["x", "#X.", None, ""])] * 2,
        (1, days_ago(2), "a.md", 5, None, []),
        (1, days_ago(1), "a.md", None, None, ["x", "uncounted"]),
        (1, None, "a.md", 7, None, ["x"]),
        (None, days_ago(1), "a.md", 7, None, ["x"]),
        (2, days_ago(1), "b.md", 7, None, None),
    ]
    assert_rows_equal(
        tag_trends.top_gains_by_day(create_history_df(spark, rows)),
        [
            *[(1, days_ago(age), 1, "x", 40) for age in (9, 2)],
            *[(1, days_ago(age), 2, "", 20) for age in (9, 2)],
            (1, days_ago(1), 1, "x", -40),
            (1, days_ago(1), 2, "uncounted", None),
        ],
    )


def test_contributions_sum_to_tag_gains(spark, sample_dir):
    gains_df = daily.top_tag_gains_7d(spark, sample_dir).filter(col("gain") != 0)
    contributions_by_tag = trends.tag_gain_attribution(spark, sample_dir).groupBy(
        "collection_id", "tag"
    )
    assert_rows_equal(
        contributions_by_tag.sum("contribution"),
        rows_of(gains_df.select("collection_id", "tag", "gain")),
    )
