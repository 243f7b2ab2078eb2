"""Tests for history reports against hand-computed results, including ties and boundary cases."""

from __future__ import annotations

from datetime import date, timedelta
from hashlib import md5

import pytest

from notegauge.queries import daily, quality, trends
from tests.building import BOOKS, SUMMARIZED_BOOKS, write_tables
from tests.comparing import assert_rows_equal

HOUR = 14280


def january_date(day: int) -> date:
    """Return the given day of January 2024. The 1st is a Monday and the run date is the 15th."""
    return date(2023, 12, 31) + timedelta(days=day)


def row(
    day: int,
    filename: str = "a",
    words: int = 1,
    tags=None,
    note_type=None,
    collection: int = 1,
):
    return collection, january_date(day), filename, words, note_type, tags


def totals(day: int, **words_by_tag: int) -> list[tuple]:
    return [row(day, tag, words, [tag]) for tag, words in words_by_tag.items()]


@pytest.fixture
def report(spark, tmp_path):
    def run_query(query, history: list[tuple]):
        return query(spark, write_tables(tmp_path, note_history=history)).drop(
            "collection_id"
        )

    return run_query


def test_recent_records_use_14_day_lookback_and_clean_stored_tags(report):
    history = [
        row(0, tags=["old"]),
        row(1, tags=["C..", None, "a .", "#"]),
        row(2, tags=[]),
        row(3),
    ]
    history += [row(16, tags=["[[x]]", "x"])]
    assert_rows_equal(
        report(daily.recent_tag_records, history),
        [(january_date(1), "a", 1, tag) for tag in ("C.", "a ", "")]
        + [(january_date(16), "a", 1, "x")] * 2,
    )


def test_daily_diff_skips_gaps_and_defaults_previous_total_to_zero(report):
    history = (
        totals(0, y=99)
        + totals(1, x=5)
        + totals(7, x=7)
        + totals(8, x=4, X=6, y=3)
        + totals(12, x=2)
    )
    assert_rows_equal(
        report(daily.tag_daily_diff, history),
        [
            (january_date(8), "x", 10, 7, 3),
            (january_date(8), "y", 3, 0, 3),
            (january_date(12), "x", 2, 10, -8),
        ],
    )


def test_churn_uses_max_word_count_per_filename_and_compares_across_gaps(report):
    history = (
        totals(1, a=5, b=9, c=4)
        + totals(3, a=8, b=7, d=1)
        + totals(3, a=2)
        + totals(4, a=8, b=7, d=1)
    )
    assert_rows_equal(
        report(trends.daily_note_churn, history),
        [(january_date(3), 1, 1, 1, 1, 4, 6), (january_date(4), 0, 0, 0, 0, 0, 0)],
    )


def test_negative_word_count_is_gain_on_removal_and_loss_on_addition(report):
    history = totals(1, a=-5, c=-2) + totals(2, b=-3, c=-2)
    assert_rows_equal(
        report(trends.daily_note_churn, history), [(january_date(2), 1, 1, 0, 0, 5, 3)]
    )
    assert_rows_equal(
        report(trends.writing_streaks, history),
        [(january_date(2), january_date(2), 1, 5)],
    )


def test_streak_ends_on_idle_or_missing_day(report):
    words_by_day = {1: 1, 2: 3, 3: 4, 4: 4, 5: 9, 7: 20, 8: 21}
    history = [row(day, words=words) for day, words in words_by_day.items()] + totals(
        1, b=50
    )
    assert_rows_equal(
        report(trends.writing_streaks, history),
        [
            (january_date(2), january_date(3), 2, 3),
            (january_date(5), january_date(5), 1, 5),
            (january_date(8), january_date(8), 1, 1),
        ],
    )


def test_lifecycle_counts_edits_across_gaps(report):
    history = (
        totals(1, a=5, b=2)
        + totals(1, a=3)
        + totals(2, b=2)
        + totals(3, a=6)
        + totals(5, a=6)
    )
    assert_rows_equal(
        report(trends.note_lifecycle, history),
        [
            ("a", january_date(1), january_date(5), 3, 5, 6, 1, january_date(3), True),
            ("b", january_date(1), january_date(2), 2, 2, 2, 0, None, False),
        ],
    )


def test_transitions_use_highest_priority_type(report):
    daily_types = [
        (1, None),
        (2, "unlisted"),
        (3, BOOKS),
        (5, BOOKS),
        (5, SUMMARIZED_BOOKS),
        (6, None),
        (7, BOOKS),
    ]
    history = [row(day, note_type=note_type) for day, note_type in daily_types] + [
        row(4, "b", note_type=BOOKS)
    ]
    assert_rows_equal(
        report(trends.note_type_transitions, history),
        [
            ("No type", BOOKS, 2, 1, january_date(7)),
            (BOOKS, SUMMARIZED_BOOKS, 1, 1, january_date(5)),
            (SUMMARIZED_BOOKS, "No type", 1, 1, january_date(6)),
        ],
    )


def test_rename_detection_requires_one_to_one_signature_match(report):
    before = [
        ("old", 5),
        ("old", 5),
        ("old", 6),
        ("twin1", 7),
        ("twin2", 7),
        ("bare", 8),
        ("xy", 9, ["x", "y"]),
    ]
    after = [
        ("new", 5),
        ("new", 6),
        ("twin3", 7),
        ("empty", 8, []),
        ("yx", 9, ["y", "x"]),
    ]
    history = [row(1, *fields) for fields in before] + [
        row(3, *fields) for fields in after
    ]
    assert_rows_equal(
        report(trends.note_rename_detection, history),
        [(january_date(3), "old", "new", 6)],
    )


def test_losses_compare_latest_snapshots_of_consecutive_weeks(report):
    history = (
        totals(6, early=9) + totals(7, x=9, gone=4, same=2, zero=3) + totals(8, gone=4)
    )
    history += (
        totals(14, x=5, same=2, zero=0)
        + totals(15, x=1)
        + [row(7, tags=["x"], collection=2)]
    )
    assert_rows_equal(
        report(trends.tag_losses_7d, history),
        [("x", 9, 5, 4, False), ("gone", 4, 0, 4, True), ("zero", 3, 0, 3, False)],
    )


def test_daily_gains_look_back_7_days_for_totals_and_14_for_baselines(report):
    history = (
        totals(1, x=10)
        + [row(8)]
        + totals(9, x=7)
        + [row(15)]
        + totals(16, **dict.fromkeys("abcde", 7))
    )
    assert_rows_equal(
        report(trends.top_tag_gains_every_day, history),
        [
            (january_date(1), 1, "x", 10),
            (january_date(8), 1, "x", 10),
            (january_date(9), 1, "x", -3),
            (january_date(15), 1, "x", -3),
        ]
        + [
            (january_date(16), rank, tag, 7)
            for rank, tag in enumerate("abcde", start=1)
        ],
    )


def test_previous_rank_can_exceed_ten_and_skip_missing_weeks(report):
    history = totals(1, early=9) + totals(7, **dict.fromkeys("abcdefghijk", 1))
    history += totals(15, k=5, early=2) + [row(22)] + totals(29, k=5)
    assert_rows_equal(
        report(trends.top_tags_weekly_movement, history),
        [
            (january_date(1), rank, tag, 1, None)
            for rank, tag in enumerate("abcdefghij", start=1)
        ]
        + [
            (january_date(15), 1, "k", 5, 11),
            (january_date(15), 2, "early", 2, None),
            (january_date(29), 1, "k", 5, None),
        ],
    )


def test_month_end_uses_latest_snapshot_of_month(report):
    history = [row(-5, words=9), row(0, words=0), row(1, words=9), row(3, words=HOUR)]
    history += [row(3, "b", HOUR * 3 // 2, note_type=BOOKS)] * 2
    assert_rows_equal(
        report(trends.type_hours_month_end, history),
        [
            (january_date(0), "No type", 1, 0.0, None),
            (january_date(3), "No type", 1, 1.0, 0.25),
            (january_date(3), BOOKS, 2, 3.0, 0.75),
        ],
    )


def test_calendar_forward_fills_hours_and_computes_7_day_rolling_average(report):
    history = [row(1, words=8 * HOUR), row(2, words=HOUR), row(8, words=HOUR)]
    forward_filled = [
        (january_date(day), january_date(2), 1.0, (7 + day) / day)
        for day in range(2, 8)
    ]
    expected = [
        (january_date(1), january_date(1), 8.0, 8.0),
        *forward_filled,
        (january_date(8), january_date(8), 1.0, 1.0),
    ]
    assert_rows_equal(report(trends.reading_hours_calendar, history), expected)


def test_snapshot_size_at_threshold_is_not_an_anomaly(report):
    snapshot_sizes = {
        1: [4, 4, 4, 3],
        2: [4, 4, 4, 7],
        3: [4, 40, 1],
        4: [4, 4, 5, 8, 3],
    }
    history = [
        row(2 * day, collection=collection)
        for collection, row_counts in snapshot_sizes.items()
        for day, count in enumerate(row_counts)
        for _ in range(count)
    ]
    assert_rows_equal(
        report(quality.snapshot_size_anomalies, history),
        [(january_date(6), 8, 4.0, "inflated"), (january_date(8), 3, 4.5, "short")],
    )


def test_labels_are_truncated_to_20_characters_and_can_collide(report):
    max_length_tag = "🌱" * 20
    history = [
        row(
            1,
            tags=[
                "",
                None,
                "#X.",
                "#x.",
                max_length_tag,
                f"{max_length_tag}a",
                f"{max_length_tag}b",
            ],
        )
    ]
    labels = [
        ("", "Untagged", 1),
        ("#x.", "#x.", 1),
        (max_length_tag, max_length_tag, 1),
    ]
    labels += [
        (f"{max_length_tag}a", f"{max_length_tag}...", 2),
        (f"{max_length_tag}b", f"{max_length_tag}...", 2),
    ]
    assert_rows_equal(
        report(quality.tag_palette, history),
        [
            (tag, label, f"#{md5(label.encode()).hexdigest()[:6]}", n)
            for tag, label, n in labels
        ],
    )
