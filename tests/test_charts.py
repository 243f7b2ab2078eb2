"""Tests that SVG charts are well-formed and match the report data."""

from __future__ import annotations

from collections import Counter
from xml.etree import ElementTree

import pytest

from notegauge.operators.charts import draw_charts
from notegauge.queries import daily, daily_sql
from tests.building import create_df
from tests.comparing import rows_of, run_sql

STACKED_CHART_SCHEMA = "collection_id long, report string, item string, amount double, label string, color string"


def find_bars(svg: str) -> list[ElementTree.Element]:
    return ElementTree.fromstring(svg).findall("{*}rect[@x]")


def test_renders_one_bar_or_point_per_report_row(spark, awkward_dir):
    charts = daily.report_charts(spark, awkward_dir).collect()
    mark_counts = Counter()
    for chart in charts:
        line = ElementTree.fromstring(chart.svg).find("{*}polyline")
        marks = find_bars(chart.svg) if line is None else line.get("points").split()
        mark_counts[chart.collection_id, chart.report] += len(marks)
    report_rows = rows_of(run_sql(daily_sql.DAILY_STATS_RUN_NO_SAVE, awkward_dir))
    assert mark_counts == Counter(row[:2] for row in report_rows)
    totals = rows_of(run_sql(daily_sql.TYPE_CHART_TOTALS, awkward_dir))
    titles = {(c.collection_id, c.title) for c in charts if c.report.startswith("type")}
    assert titles == {(row[0], row[3]) for row in totals}
    assert "reading_hours_per_day_for_raw_highlights.svg" in {
        chart.file_name for chart in charts
    }


def test_bars_are_to_scale_and_labels_are_escaped(spark):
    # Synthetic unsafe label containing markup and a control character.
    label = "<b>&\x01%s"
    rows = [
        (1, "tag_gain", "loss", -10.0, "loss", "#000002"),
        (1, "tag_gain", "gain", 30.0, label, "#000001"),
    ]
    empty_names_df = create_df(spark, [], "collection_id long, folder_name string")
    (chart,) = draw_charts(
        create_df(spark, rows, STACKED_CHART_SCHEMA), empty_names_df
    ).collect()
    gain, loss = ({**bar.attrib} for bar in find_bars(chart.svg))
    assert (gain["fill"], loss["fill"]) == ("#000001", "#000002")
    assert float(gain["height"]) == pytest.approx(3 * float(loss["height"]))
    assert float(gain["y"]) + float(gain["height"]) == pytest.approx(float(loss["y"]))
    assert "<b>& %s" in ElementTree.fromstring(chart.svg).itertext()
    assert chart.file_name == "words_by_tag_last_7_days_for_1.svg"
