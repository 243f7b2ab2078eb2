"""Tests for note parsing, metrics and display formatting."""

from __future__ import annotations

import hashlib
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, expr, lit

from notegauge.functions import display, paths, tags, text
from notegauge.operators import measure, reports
from tests.building import (
    ARTICLES,
    BOOKS,
    RUN_DATE,
    SUMMARIZED_BOOKS,
    create_files_df,
    create_df,
)
from tests.comparing import assert_rows_equal


def assert_column_results(
    spark, column_fn, cases: dict, input_type: str = "string"
) -> None:
    input_df = create_df(spark, [(value,) for value in cases], f"value {input_type}")
    assert dict(input_df.select("value", column_fn(col("value"))).collect()) == cases


def test_word_count_splits_on_spaces_only(spark):
    cases = {"one": 1, " a  b ": 5, "a\nb\tc\xa0d": 1, "größe 🌱": 2, "": 1, None: None}
    assert_column_results(spark, text.word_count, cases)


def test_lines_split_on_crlf_cr_or_lf_only(spark):
    cases = {
        "a\r\nb\rc\nd": ["a", "b", "c", "d"],
        "a\n\rb\n": ["a", "", "b", ""],
        "a\N{LINE SEPARATOR}b": ["a\N{LINE SEPARATOR}b"],
    }
    assert_column_results(spark, text.lines, cases)


def test_tag_line_marker_requires_leading_space_and_is_case_sensitive(spark):
    cases = {
        "- Tags::": True,
        "x Tags:: y": True,
        "Tags:: #x": False,
        "- tags:: #x": False,
    }
    assert_column_results(spark, tags.is_tag_line, cases)


def test_tag_lines_are_split_and_cleaned(spark):
    cases = {
        "- Tags:: #one, [[Two words]] ,#3": ["one", "Two words", "3"],
        "- Tags::": [""],
        "- Tags:: ": [""],
        "- Tags:: #two. , plain,, [[a]]": ["two. , plain", "a"],
        "- Tags:: [[y::z]]": ["y"],
        "key:: value Tags:: #x": ["value Tags"],
        "- Tags:: #C#": ["C"],
        "- Tags:: #c..": ["c."],
        "- Tags:: [[ sp ]]. ": ["sp "],
        "- Tags:: [[a,#b]]": ["a", "b"],
        "- Tags:: #a #b": ["a b"],
        "- Tags:: #a.\N{LINE SEPARATOR}": ["a.\N{LINE SEPARATOR}"],
    }
    assert_column_results(spark, tags.parse_tag_line, cases)


def test_parses_tag_line_with_million_consecutive_spaces(spark):
    spaces = " " * 1_000_000
    assert_column_results(
        spark,
        tags.parse_tag_line,
        {f"- Tags::{spaces}#a{spaces},{spaces}#b": ["a", "b"]},
    )


def test_clean_stored_tag_matches_clean_tag(spark):
    rows = [
        ("".join(chars),) for n in range(6) for chars in product("a[]# .,", repeat=n)
    ]
    tag = col("tag")
    mismatches_df = create_df(spark, rows, "tag string").filter(
        tags.clean_tag(tag) != tags.clean_stored_tag(tag)
    )
    assert mismatches_df.collect() == []


def test_filename_url_decodes_spaces_only(spark):
    cases = {
        "/v/my%20note.md": "my note.md",
        "/v/100%25+é.md": "100%25+é.md",
        "bare": "bare",
    }
    assert_column_results(spark, paths.filename, cases)


def test_is_hidden_checks_every_path_segment(spark):
    cases = {"/v/.a/b": True, "/v/_b.md": True, ".v/b": True, "/v/a_b/c.d": False}
    assert_column_results(spark, paths.is_hidden, cases)


def test_link_targets(spark):
    cases = {
        "[[A|b]] ![[ c #d]] [[#e]] [[f\ng]] [[[h]]] [[a]] [[open": ["a", "c", "h", "a"]
    }
    assert_column_results(spark, text.link_targets, cases)


def test_label_truncation_counts_code_points(spark):
    cases = {"": "Untagged", "🌱" * 20: "🌱" * 20, "🌱" * 21: "🌱" * 20 + "..."}
    assert_column_results(spark, display.tag_label, cases)


def test_label_color_is_derived_from_md5(spark):
    cases = {
        label: "#" + hashlib.md5(label.encode()).hexdigest()[:6]
        for label in ("a", "é🌱")
    }
    assert_column_results(spark, display.label_color, cases)


def test_reading_hours_round_half_up(spark):
    expected_hundredths = expr("(id * 200 + 14280) div 28560")
    word_counts_df = spark.range(3_000_000).union(spark.range(10**13, 10**13 + 100_000))
    assert word_counts_df.filter(
        display.reading_hours(col("id")) != expected_hundredths / 100
    ).isEmpty()


def test_reading_speed_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        display.reading_hours(lit(1), words_per_minute=0)


def test_note_metrics(spark):
    bodies = {
        "/v/garden%20log.md": f"- Tags:: #{ARTICLES}, [[Raised beds]], [[Soil]]\n \nDig in spring",
        "/v/novel.md": f"- Tags:: #{BOOKS}, #{SUMMARIZED_BOOKS}, #x, #x, #X",
        "/v/old/novel.md": f"- Tags:: #{BOOKS}\r- Tags::",
        "/v/plain.txt": "no tag line",
        "/v/empty.md": "",
        "/v/unreadable.md": None,
        "/v/.trash/gone.md": "- Tags:: #x",
    }
    run_date = date(2020, 1, 1)
    metrics_df = measure.note_metrics(create_files_df(spark, bodies), run_date)
    assert dict(metrics_df.dtypes)["word_count"] == "int"
    assert_rows_equal(
        metrics_df.drop("collection_id"),
        [
            (
                "/v/garden%20log.md",
                "garden log.md",
                9,
                ["Raised beds", "Soil"],
                ARTICLES,
                run_date,
            ),
            ("/v/novel.md", "novel.md", 7, ["x", "X"], SUMMARIZED_BOOKS, run_date),
            ("/v/old/novel.md", "novel.md", 4, [], BOOKS, run_date),
            ("/v/old/novel.md", "novel.md", 4, [""], None, run_date),
            ("/v/plain.txt", "plain.txt", 3, None, None, run_date),
        ],
    )


def test_note_types_are_configurable(spark):
    files_df = create_files_df(spark, {"/a": f"- Tags:: #low, #high, #{BOOKS}"})
    for note_types, expected in [
        (["high", "low"], ([BOOKS], "high")),
        ([], (["low", "high", BOOKS], None)),
    ]:
        metrics_df = measure.note_metrics(files_df, RUN_DATE, note_types)
        assert_rows_equal(metrics_df.select("tags", "note_type"), [expected])


def test_tags_are_lowercased_by_full_unicode_rules(spark):
    raw_tags = ["ΟΔΟΣ", "İz", "Straße", "É", "E\N{COMBINING ACUTE ACCENT}"]
    files_df = create_files_df(
        spark, {"/a": "- Tags:: " + ", ".join(f"#{tag}" for tag in raw_tags)}
    )
    tag_metrics_df = reports.metrics_by_tag(measure.note_metrics(files_df, RUN_DATE))
    assert_rows_equal(
        tag_metrics_df.select("tag"), [(tag.lower(),) for tag in raw_tags]
    )


def test_finds_tag_line_at_end_of_large_note(spark):
    files_df = create_files_df(spark, {"/a": "word " * 1_000_000 + "\n- Tags:: #last"})
    metrics_df = measure.note_metrics(files_df, RUN_DATE)
    assert_rows_equal(metrics_df.select("word_count", "tags"), [(1_000_003, ["last"])])
