"""Tests for every query against its reference SQL and on empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from notegauge.queries.catalog import QUERIES
from tests.comparing import assert_matches_sql, load_reference_sql

QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if load_reference_sql(name)]


def test_only_implementation_dependent_queries_lack_reference_sql():
    assert set(QUERIES) - set(QUERIES_WITH_REFERENCE_SQL) == {
        "approx_distinct_notes_by_tag",
        "approx_heavy_tags",
        "approx_rolling_library_size",
        "approx_word_count_quantiles",
        "note_topic_discovery",
        "note_type_prediction",
        "related_notes_by_tags",
        "report_charts",
        "tag_communities",
        "tag_suggestions",
    }


def test_readme_documents_every_query():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir, empty_dir):
    """Yield futures for the selected queries on both datasets, keyed by (query name, folder).

    On tables this small, single-threaded planning dominates runtime, so queries run concurrently.
    """

    def run_query(name: str, folder: str) -> DataFrame:
        result_df = QUERIES[name](spark, folder)
        return spark.createDataFrame(result_df.toArrow(), result_df.schema)

    selected_queries = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(run_query, *job)
            for job in product(selected_queries, [awkward_dir, empty_dir])
        }


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_case_tables(results, awkward_dir, name):
    result_df = results[name, awkward_dir].result()
    assert assert_matches_sql(result_df, load_reference_sql(name), awkward_dir) > 0


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_on_empty_tables(results, empty_dir, name):
    assert results[name, empty_dir].result().collect() == []
