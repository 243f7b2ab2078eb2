"""List and read folder trees on the executors.

Spark's file sources keep every file's status on the driver, which runs out of memory with millions
of notes. This module builds the listing as a DataFrame, one folder level at a time. A task holds
one folder's entries in memory while listing, and a bounded batch of file contents while reading.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, count_if
from pyspark.sql.pandas.types import from_arrow_schema

from notegauge.sources.scratch import materialize_with_metric
from notegauge.workers import ship_library

_FOLDERS_PER_TASK = 2_000
_FILES_PER_TASK = 50_000
_BLOCK_ENTRIES = 10_000
_BLOCK_BYTES = 8 << 20

_ENTRY = pa.schema(
    {"path": pa.string(), "is_folder": pa.bool_(), "modified_millis": pa.int64()}
)


@cache
def _remote_filesystem(scheme: str, authority: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{authority}/")


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to an Arrow filesystem and the path within it."""
    if path.startswith("file:"):
        return LocalFileSystem(), path.removeprefix("file:")
    scheme, _, rest = path.partition("://")
    authority, _, relative_path = rest.partition("/")
    fs, base_path = _remote_filesystem(scheme, authority)
    return fs, f"{base_path.rstrip('/')}/{relative_path}"


def can_walk(root: str) -> bool:
    """Return whether Arrow finds a folder at a qualified path. Some filesystems are Hadoop-only."""
    try:
        fs, fs_path = _resolve_path(root)
        return fs.get_file_info(fs_path).type == FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _is_skipped(name: str) -> bool:
    """Return whether Spark's file sources skip this name as hidden or an in-progress upload."""
    is_hidden = name.startswith(".") or (name.startswith("_") and "=" not in name)
    return is_hidden or name.endswith("._COPYING_")


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = []
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = _resolve_path(folder)
        for info in fs.get_file_info(FileSelector(fs_path)):
            name = info.base_name
            is_folder = info.type == FileType.Directory
            if (is_folder or info.size) and not _is_skipped(name):
                entries.append(
                    (f"{folder}/{name}", is_folder, (info.mtime_ns or 0) // 10**6)
                )
            if len(entries) == _BLOCK_ENTRIES:
                yield pa.record_batch(list(zip(*entries)), schema=_ENTRY)
                entries = []
    if entries:
        yield pa.record_batch(list(zip(*entries)), schema=_ENTRY)


def _read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for paths in batches:
        contents, buffered_bytes = [], 0
        for fs, fs_path in map(_resolve_path, paths.to_pylist()):
            if buffered_bytes >= _BLOCK_BYTES:
                yield pa.array(contents, pa.binary())
                contents, buffered_bytes = [], 0
            with fs.open_input_file(fs_path) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
        yield pa.array(contents, pa.binary())


def walk(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Return ``path``, ``modified_millis`` and ``content`` for each non-empty file under ``roots``.

    Roots must be qualified paths. Each file appears once, even if roots are duplicated or nested.
    """
    ship_library(spark)
    parallelism = spark.sparkContext.defaultParallelism
    roots = sorted(set(roots))

    def repartition_by_path(
        df: DataFrame, row_count: int, rows_per_task: int
    ) -> DataFrame:
        return df.repartition(
            max(1, min(parallelism, row_count), math.ceil(row_count / rows_per_task)),
            "path",
        )

    is_file = ~col("is_folder")
    is_pending = col("is_folder") & ~col("path").isin(roots)
    folders_df = spark.createDataFrame(pa.table({"path": roots}))
    level_dfs = []
    pending_count = len(roots)
    file_count = 0
    while pending_count:
        entries_df, (pending_count, level_file_count) = materialize_with_metric(
            repartition_by_path(
                folders_df, pending_count, _FOLDERS_PER_TASK
            ).mapInArrow(_list_entries, from_arrow_schema(_ENTRY)),
            array(count_if(is_pending), count_if(is_file)),
        )
        level_dfs.append(entries_df.filter(is_file).drop("is_folder"))
        folders_df = entries_df.filter(is_pending).select("path")
        file_count = file_count + level_file_count
    # Mark the UDF nondeterministic so the optimizer does not reread a file for each column use.
    read_content = arrow_udf(_read, "binary").asNondeterministic()
    files_df = repartition_by_path(
        reduce(DataFrame.union, level_dfs), file_count, _FILES_PER_TASK
    )
    return files_df.withColumn("content", read_content("path"))
