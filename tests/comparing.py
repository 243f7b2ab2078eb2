"""Helpers for comparing results regardless of row order and for inspecting query plans."""

from __future__ import annotations

import importlib
import importlib.util
import io
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from notegauge.queries.catalog import QUERIES
from tests.building import SCHEMAS


def load_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL from the query's sibling module, or None if it has no exact SQL."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def _row_sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return repr([value for value in row if not isinstance(value, float)]), floats


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by value."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-13)
    return left == right


def assert_rows_equal(actual_df: DataFrame, expected_rows: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = rows_of(actual_df)
    expected = sorted(expected_rows, key=_row_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that the schema and rows match the result of ``sql``, and return the row count."""
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    assert_rows_equal(actual_df, rows_of(expected))
    return expected.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def tasks_run(spark: SparkSession) -> Iterator[list[dict[str, int]]]:
    """Yield a list that is filled on exit with input and shuffle metrics for the block's tasks."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    task_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        task_iter = status_store.taskList(stage_id, 0, 10**6).iterator()
        while task_iter.hasNext():
            metrics = task_iter.next().taskMetrics().get()
            task_metrics.append(
                {
                    "scanned": metrics.inputMetrics().recordsRead(),
                    "fetched": metrics.shuffleReadMetrics().recordsRead(),
                    "shuffled": metrics.shuffleWriteMetrics().recordsWritten(),
                    "shuffled_bytes": metrics.shuffleWriteMetrics().bytesWritten(),
                }
            )
