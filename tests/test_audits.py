"""Tests for data quality checks on notes, history and changes, using hand-verifiable inputs."""

from __future__ import annotations

from datetime import timedelta
from notegauge.operators.inventory import word_count_audit
from notegauge.operators.links import suggest_link_repairs
from notegauge.operators.tag_hygiene import misspelt_types
from notegauge.operators.versions import sync_health
from notegauge.settings import NOTE_TYPES
from notegauge.sources.schemas import NOTE_CHANGES
from tests.building import (
    ARTICLES,
    BOOKS,
    OLD_TIMESTAMP,
    create_files_df,
    create_df,
    make_tagged_body,
)
from tests.comparing import assert_rows_equal


def test_misspelt_types_excludes_topic_tags_and_unrelated_emoji(spark):
    without_selector = ARTICLES.replace("\N{VARIATION SELECTOR-16}", "")
    bodies = {
        "/a": make_tagged_body("books", "notebooks", "🌱")
        + "\n"
        + make_tagged_body("books"),
        "/b": make_tagged_body("books", without_selector, BOOKS),
    }
    assert_rows_equal(
        misspelt_types(create_files_df(spark, bodies), [*NOTE_TYPES, "⭐"]),
        [(1, "books", BOOKS, 2, 1), (1, without_selector, ARTICLES, 1, 0)],
    )


def test_word_count_audit_detects_overcounts_and_undercounts(spark):
    bodies = {
        "/indented": "    one",
        "/list": "one\ntwo\tthree\xa0four",
        "/plain": "one two",
    }
    audit_df = word_count_audit(create_files_df(spark, bodies), words_per_minute=1)
    assert_rows_equal(audit_df, [(1, 3, 8, 7, 0.13, 0.12, "/indented", 4)])


def test_sync_health_counts_duplicate_late_change_once(spark):
    delays = [(1, 600), (2, 601), (2, 601), (3, -1)]
    rows = [
        (
            change_id,
            1,
            "/a",
            True,
            None,
            OLD_TIMESTAMP,
            OLD_TIMESTAMP + timedelta(seconds=seconds),
        )
        for change_id, seconds in delays
    ]
    assert_rows_equal(
        sync_health(create_df(spark, rows, NOTE_CHANGES)), [(1, 3, 1, 1, 1, 601)]
    )


def test_link_repairs_only_map_broken_links_to_existing_pages(spark):
    bodies = {
        "/Garden.md": "[[Gardens]] [[gardn]] [[GARDN]] [[wardens]] [[warden]] [[soul]]",
        "/Gardens.md": "[[gardn]]",
        "/Soil.md": "too short a name to be sure of",
    }
    assert_rows_equal(
        suggest_link_repairs(create_files_df(spark, bodies)).drop("collection_id"),
        [
            ("gardn", "garden", 3, 2),
            ("warden", "garden", 1, 1),
            ("wardens", "gardens", 1, 1),
        ],
    )
