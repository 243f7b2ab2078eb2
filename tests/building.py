"""Helpers for building small test inputs from Python rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from notegauge.queries import DEFAULT_RUN_DATE
from notegauge.settings import NOTE_TYPES
from notegauge.sources import schemas

RUN_DATE = DEFAULT_RUN_DATE
OLD_TIMESTAMP = datetime(2023, 6, 1)
OWN_POSTS, _, SUMMARIZED_BOOKS, ARTICLES, BOOKS, *_ = NOTE_TYPES

SCHEMAS = {
    "note_files": schemas.NOTE_FILES,
    "note_history": schemas.NOTE_HISTORY,
    "note_changes": schemas.NOTE_CHANGES,
    "note_folders": schemas.NOTE_FOLDERS,
    "note_types": schemas.NOTE_TYPES,
    "folder_history": schemas.FOLDER_HISTORIES,
    "history_versions": schemas.NOTE_VERSIONS,
    "history_dates": schemas.STORED_DATES,
}


def days_ago(days: int) -> date:
    return RUN_DATE - timedelta(days=days)


def create_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def create_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        create_arrow_table(rows, struct_type), struct_type.toNullable()
    )


def create_files_df(
    spark: SparkSession, body_by_path: Mapping[str, str | None]
) -> DataFrame:
    """Create a note files DataFrame for collection 1 from a mapping of paths to bodies."""
    rows = [(path, 1, body, OLD_TIMESTAMP) for path, body in body_by_path.items()]
    return create_df(spark, rows, schemas.NOTE_FILES)


def create_history_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_df(spark, rows, schemas.NOTE_HISTORY)


def make_tagged_body(*tags: str) -> str:
    """Return a note body containing only a tag line."""
    return "- Tags:: " + ", ".join(f"[[{tag}]]" for tag in tags)


def inject_task_failure(df: DataFrame, column: str) -> DataFrame:
    """Split ``df`` into two partitions and make the second fail when evaluating ``column``."""
    value = when(spark_partition_id() == 0, col(column)).otherwise(
        raise_error("stopped")
    )
    return df.repartition(2).withColumn(column, value)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all tables as Parquet. Omitted tables are empty, except for the default note types."""
    folder.mkdir(parents=True, exist_ok=True)
    tables.setdefault("note_types", list(enumerate(NOTE_TYPES, start=1)))
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_parquet_bytes(folder: Path) -> dict[Path, bytes]:
    """Return the raw bytes of every Parquet file under ``folder``, keyed by path."""
    return {
        path: path.read_bytes() for path in folder.rglob("*.parquet") if path.is_file()
    }


class Stop(Exception):
    """Raised to simulate a job interruption."""


@contextmanager
def stopping(owner: object, name: str, after: int = 0) -> Iterator[None]:
    """Patch a function or method to run normally for ``after`` calls and then raise ``Stop``."""
    original = getattr(owner, name)
    call_counter = count()

    def call_or_raise(*args, **kwargs):
        if next(call_counter) >= after:
            raise Stop("stopped")
        return original(*args, **kwargs)

    with patch.object(owner, name, call_or_raise):
        yield
