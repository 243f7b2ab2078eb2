"""Tests for note reports against hand-computed results, including ties and boundary cases."""

from __future__ import annotations

import pytest

from notegauge.queries import daily, library, quality
from tests.building import (
    ARTICLES,
    BOOKS,
    OLD_TIMESTAMP,
    RUN_DATE,
    SUMMARIZED_BOOKS,
    days_ago,
    make_tagged_body,
    write_tables,
)
from tests.comparing import assert_rows_equal

HOUR = 14280
FOLDERS = [(1, 10, "/v/pages/"), (2, 10, "/v/raw highlights"), (3, 11, "/w/Pages")]


def note(word_count: int, *tags: str) -> str:
    """Build a note body of exactly `word_count` words, with one tag line if tags are given."""
    first_line = make_tagged_body(*tags) if tags else "text"
    return first_line + "\n" + " w" * (word_count - 1 - first_line.count(" "))


@pytest.fixture
def report(spark, tmp_path):
    """Return a query runner for note bodies keyed by path. A path like '2/a' is in collection 2."""

    def run_query(query, bodies: dict[str, str | None], **tables):
        rows = [
            (
                path[path.index("/") :],
                int(path.partition("/")[0] or 1),
                body,
                OLD_TIMESTAMP,
            )
            for path, body in bodies.items()
        ]
        return query(
            spark,
            write_tables(tmp_path, note_files=rows, note_folders=FOLDERS, **tables),
        )

    return run_query


def test_join_by_filename_shares_tag_lines_across_matching_notes(report):
    bodies = {
        "/x/a": "- Tags:: #p\n- Tags:: #p",
        "/y/a": "no line",
        "/z/a": make_tagged_body(BOOKS),
        "/A": "other case",
        "2/a": "other collection too",
    }
    tag_lines = [(["p"], None), (["p"], None), ([], BOOKS)]
    matched_rows = [
        (1, path, "a", words, *line)
        for path, words in [("/x/a", 5), ("/y/a", 2), ("/z/a", 3)]
        for line in tag_lines
    ]
    unmatched_rows = [(1, "/A", "A", 2, None, None), (2, "/a", "a", 3, None, None)]
    result_df = report(daily.note_metrics_joined_by_name, bodies)
    assert_rows_equal(
        result_df, [(*row, RUN_DATE) for row in matched_rows + unmatched_rows]
    )


def test_chart_totals_sum_hours_after_rounding(report):
    bodies = {
        "/a": note(72, BOOKS),
        "/b": note(72, ARTICLES),
        "/c": note(72),
        "2/d": note(71),
    }
    assert_rows_equal(
        report(daily.type_chart_totals, bodies),
        [
            (1, "reading_hours", 0.03, "Total reading_hours: 0.03"),
            (1, "total_pages", 3.0, "Total total_pages: 3.00"),
            (2, "reading_hours", 0.0, "Total reading_hours: 0.00"),
            (2, "total_pages", 1.0, "Total total_pages: 1.00"),
        ],
    )


def test_parsed_tags_include_line_number_and_position_in_line(report):
    body = (
        f"title\r\n\r- Tags:: #a, b ,\t[[{BOOKS}]],#a.. :: #cut\nTags:: #no\n- Tags::"
    )
    assert_rows_equal(
        report(daily.parsed_tags, {"/n": body}).drop("collection_id", "file_path"),
        [
            (3, 1, "a, b", False),
            (3, 2, BOOKS, True),
            (3, 3, "a.", False),
            (5, 1, "", False),
        ],
    )


def test_lint_counts_lines_per_issue(report):
    bodies = {
        "/clean": make_tagged_body(BOOKS, SUMMARIZED_BOOKS, "x"),
        "/missed": "Tags:: #x\nTAGS: y",
        "/twice": "- Tags::\n- Tags::",
        "/mixed": make_tagged_body(BOOKS, ARTICLES) + " :: more",
        "/colons": f"- Tags::: x, #{BOOKS}",
    }
    assert_rows_equal(
        report(quality.tag_line_lint, bodies).drop("collection_id"),
        [
            ("/missed", "no_tag_line", 0),
            ("/missed", "near_miss", 2),
            *[
                ("/twice", issue, 2)
                for issue in ("several_tag_lines", "empty_tag", "no_type")
            ],
            ("/mixed", "conflicting_types", 1),
            ("/mixed", "cut_short", 1),
        ],
    )


def test_canonical_spelling_is_chosen_by_note_count_then_code_point_order(report):
    bodies = {
        "/a": f"{make_tagged_body('ab', 'é')}\n{make_tagged_body('ab')}",
        "/b": make_tagged_body("Ab", "É", "é"),
        "2/c": make_tagged_body("AB"),
    }
    assert_rows_equal(
        report(quality.tag_case_variants, bodies),
        [
            (1, "ab", "ab", 1, "Ab"),
            (1, "Ab", "ab", 1, "Ab"),
            (1, "é", "é", 2, "é"),
            (1, "É", "é", 1, "é"),
        ],
    )


def test_filename_collisions_require_exact_match_and_ignore_non_notes(report):
    bodies = {"/x/a%20b": "one two", "/Y/a%20b": "one two", "/z/a%20b": "three"}
    bodies |= {
        "/_old/a%20b": "hidden",
        "/e/a%20b": "",
        "/A%20b": "case",
        "2/a%20b": "elsewhere",
    }
    assert_rows_equal(
        report(quality.filename_collisions, bodies), [(1, "a b", 3, 2, 5, "/Y/a%20b")]
    )


def test_catalog_includes_collections_from_all_three_tables(report):
    history = [
        (collection_id, days_ago(age), "a", 1, None, None)
        for collection_id, age in [(2, 3), (2, 3), (2, 1), (9, 2)]
    ]
    assert_rows_equal(
        report(
            quality.collection_catalog,
            {"/.a": "", "/b": None, "8/c": "x"},
            note_history=history,
        ),
        [
            (1, 10, "pages", "pages_metrics", 2, 0, None, None),
            (
                2,
                10,
                "raw_highlights",
                "raw_highlights_metrics",
                0,
                2,
                days_ago(3),
                days_ago(1),
            ),
            (3, 11, "Pages", "Pages_metrics", 0, 0, None, None),
            (8, None, None, None, 1, 0, None, None),
            (9, None, None, None, 0, 1, days_ago(2), days_ago(2)),
        ],
    )


def test_rollup_rounds_each_grain_independently_and_keeps_unlisted_collections(report):
    bodies = {"/a": note(72, BOOKS), "/b": note(72), "9/c": note(HOUR)}
    assert_rows_equal(
        report(library.reading_hours_rollup, bodies),
        [
            ("type", 10, 1, BOOKS, 1, 72, 0.01),
            ("type", 10, 1, "No type", 1, 72, 0.01),
            ("type", None, 9, "No type", 1, HOUR, 1.0),
            ("collection", 10, 1, None, 2, 144, 0.01),
            ("collection", None, 9, None, 1, HOUR, 1.0),
            ("vault", 10, None, None, 2, 144, 0.01),
            ("vault", None, None, None, 1, HOUR, 1.0),
            ("all", None, None, None, 3, HOUR + 144, 1.01),
        ],
    )


def test_tag_type_breakdown_counts_each_case_variant(report):
    bodies = {"/a": note(HOUR, BOOKS, "x", "X"), "/b": note(HOUR // 2, "x", "")}
    assert_rows_equal(
        report(library.tag_type_breakdown, bodies).drop("collection_id"),
        [
            ("x", BOOKS, 2, 2.0, 0.8),
            ("x", "No type", 1, 0.5, 0.2),
            ("", "No type", 1, 0.5, 1.0),
        ],
    )


def test_own_vs_highlights_classifies_by_exact_folder_name(report):
    bodies = {
        "/a": note(30, "x", "X", ""),
        "2/b": note(10, "x", "y"),
        "3/c": note(9, "x"),
        "9/d": note(9, "x"),
    }
    assert_rows_equal(
        report(library.own_vs_highlights_by_tag, bodies),
        [(10, "x", 1, 1, 30, 10, 0.75), (10, "y", 0, 1, 0, 10, 0.0)],
    )


def test_leaderboard_returns_top_100_by_vaults_then_notes_then_tag(report):
    rare_tags = [f"t{n:03}" for n in range(120)]
    bodies = {"/a": note(HOUR, "wide", "many", *rare_tags), "3/b": note(HOUR, "Wide")}
    bodies |= {"2/c": note(HOUR, "many"), "9/d": note(HOUR, "many", "a")}
    assert_rows_equal(
        report(library.tag_leaderboard_across_vaults, bodies),
        [(1, "wide", 2, 2, 2.0), (2, "many", 1, 3, 3.0)]
        + [(rank, tag, 1, 1, 1.0) for rank, tag in enumerate(rare_tags[:98], start=3)],
    )


def test_length_percentiles_are_not_interpolated(report):
    bodies = {f"/{n}": note(10 * n) for n in range(1, 11)}
    bodies["/both"] = f"{make_tagged_body(BOOKS)}\n{make_tagged_body(ARTICLES)}"
    assert_rows_equal(
        report(library.note_length_percentiles, bodies),
        [
            ("No type", 10, 10, 50, 90, 100, 100, 55.0),
            (ARTICLES, 1, 5, 5, 5, 5, 5, 5.0),
        ],
    )


def test_longest_notes_break_ties_by_path(report):
    bodies = {
        "/z%20z": note(476),
        "/b": note(238),
        "/a": note(238),
        "/C": note(238),
        "/d": note(119, BOOKS),
    }
    assert_rows_equal(
        report(library.longest_notes_by_type, bodies).drop("collection_id"),
        [
            ("No type", 1, "/z%20z", "z z", 476, 2.0),
            ("No type", 2, "/C", "C", 238, 1.0),
            ("No type", 3, "/a", "a", 238, 1.0),
            (BOOKS, 1, "/d", "d", 119, 0.5),
        ],
    )


def test_nested_tag_rollup_counts_note_once_per_ancestor_tag(report):
    bodies = {"/one": note(HOUR, "a/b/c", "A/b", "/x"), "/two": note(HOUR, "a//")}
    assert_rows_equal(
        report(library.nested_tag_rollup, bodies).drop("collection_id"),
        [
            ("a", 1, 0, 2, 2.0),
            ("a/", 2, 0, 1, 1.0),
            ("a//", 3, 1, 1, 1.0),
            ("a/b", 2, 1, 1, 1.0),
            ("a/b/c", 3, 1, 1, 1.0),
            ("/x", 2, 1, 1, 1.0),
        ],
    )


LINKED_NOTES = {
    "/a.md": "[[ B |shown]] [[b#part]] [[a]] [[Gone]] ![[gone]] [[#only]] [[open",
    "/x/A.md": "- Tags:: [[c.txt]], [[gone]]\n[[empty]] [[far]]",
    "/b.md": "[[a]]",
    "/c.txt": "text",
    "/lone.md": "[[lone]]",
    "/empty.md": "",
    "2/far.md": "text",
}


def test_backlinks_count_distinct_page_pairs(report):
    assert_rows_equal(
        report(library.page_backlinks, LINKED_NOTES),
        [(1, "a", 1, 2, False), (1, "b", 1, 1, False), (1, "c.txt", 1, 0, False)]
        + [(1, "lone", 0, 0, True), (2, "far", 0, 0, True)],
    )


def test_missing_targets_count_every_mention(report):
    expected = [(1, "gone", 3, 2), (1, "empty", 1, 1), (1, "far", 1, 1)]
    assert_rows_equal(report(library.missing_link_targets, LINKED_NOTES), expected)
