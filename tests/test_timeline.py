"""Tests for the reading hours forecast, using linear trends with known exact values."""

from __future__ import annotations

from notegauge.operators.timeline import reading_hours_forecast
from tests.building import RUN_DATE, days_ago, create_history_df
from tests.comparing import rows_of


def test_forecast_is_exact_for_steep_trend_near_zero(spark):
    declining_rows = [
        (1, days_ago(age), "a", 30 + age * 99_999_989, None, None) for age in (1, 3, 20)
    ]
    constant_rows = [(2, days_ago(age), "a", 20, None, None) for age in (2, 9)]
    insufficient_history_rows = [
        (3, days_ago(age), "a", 1, None, None) for age in (0, 1)
    ]
    history_df = create_history_df(
        spark, declining_rows + constant_rows + insufficient_history_rows
    )
    assert rows_of(
        reading_hours_forecast(history_df, RUN_DATE, days=2, words_per_minute=1)
    ) == [
        (1, RUN_DATE, 0.5, 3),
        (1, days_ago(-1), 0.0, 3),
        (2, RUN_DATE, 1 / 3, 2),
        (2, days_ago(-1), 1 / 3, 2),
    ]
