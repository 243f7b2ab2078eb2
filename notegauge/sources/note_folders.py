"""Read note folder trees into the file table, and write the file table back to folder trees."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    raise_error,
    substr,
    substring_index,
    unix_millis,
)

from notegauge.functions.paths import decode_path, encode_path, is_hidden
from notegauge.functions.text import has_text
from notegauge.sources import filesystem, folder_walk
from notegauge.sources.parquet import repartition_small_scan

_SCAN_OPTIONS = {
    "recursiveFileLookup": "true",
    # Notes have no checksum sidecar files, and the checksum lookup fails on names with a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _scan(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Read every non-empty file under the roots.

    Listing runs on the executors. Hadoop-only filesystems fall back to Spark's ``binaryFile``
    source, which holds the whole listing in memory. The text source is avoided because it infers
    compression from file extensions.
    """
    if all(map(folder_walk.can_walk, roots)):
        return folder_walk.walk(spark, roots)
    reader = spark.read.format("binaryFile").options(**_SCAN_OPTIONS)
    raw_df = reader.load([filesystem.escape_glob(root) for root in roots])
    return raw_df.withColumn("modified_millis", unix_millis("modificationTime"))


def _as_file_rows(raw_df: DataFrame, collection_id: Column, root: Column) -> DataFrame:
    since_epoch = expr("INTERVAL '0.001' SECOND") * col("modified_millis")
    return raw_df.select(
        encode_path(substr(col("path"), length(root) + 1)).alias("file_path"),
        collection_id.alias("collection_id"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
        (lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias("modified_at"),
    )


def read_note_folders(spark: SparkSession, folders: Mapping[int, str]) -> DataFrame:
    """Recursively read each collection's folder into rows of the file table.

    ``folders`` maps collection ids to arbitrary folder paths. ``file_path`` is relative to the
    folder, so it is independent of the folder's location. All folders are read in one scan.
    """
    if not folders:
        raise ValueError("no note folders given")
    roots = [filesystem.qualify_path(spark, path) for path in folders.values()]
    collections_df = spark.createDataFrame(
        pa.table({"collection_id": list(folders), "root": roots})
    )
    depths = sorted({root.count("/") + 1 for root in roots})
    ancestors = array(*(substring_index("path", "/", depth) for depth in depths))
    candidates_df = _scan(spark, roots).withColumn("root", explode(ancestors))
    matched_df = candidates_df.join(broadcast(collections_df), "root")
    return _as_file_rows(matched_df, col("collection_id"), col("root"))


def read_collection_trees(spark: SparkSession, parent: str) -> DataFrame:
    """Like ``read_note_folders``, for any number of folders laid out as ``parent/<id>``."""
    parent = filesystem.qualify_path(spark, parent)
    root = substring_index("path", "/", parent.count("/") + 2)
    collection_id = coalesce(
        substring_index(root, "/", -1).try_cast("long"),
        raise_error(concat(lit("not named after a collection id: "), root)),
    )
    return _as_file_rows(_scan(spark, [parent]), collection_id, root)


def require_all_notes(actual_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return ``actual_df``, the files read from folders; raise if it has fewer notes than expected.

    The listing skips any file whose name ends in ``._COPYING_`` as an in-progress upload.
    """
    is_note = has_text(col("body")) & ~is_hidden(col("file_path"))
    missing_count = (
        expected_df.filter(is_note).count()
        - actual_df.filter(~is_hidden(col("file_path"))).count()
    )
    if missing_count > 0:
        raise OSError(
            f"{missing_count} notes were not read; do their names end in ._COPYING_?"
        )
    return actual_df


def write_collection_trees(files_df: DataFrame, parent: str) -> None:
    """Restore the file table as UTF-8 files at ``parent/<collection id>/<decoded file_path>``.

    Unreadable files have a null body and are skipped. The job fails before writing if a path
    would escape its collection's folder or if two paths resolve to the same file. Executors write
    the files, and task retries are idempotent.
    """
    output_df = files_df.filter(col("body").isNotNull()).select(
        concat_ws(
            "/", "collection_id", ltrim(decode_path(col("file_path")), lit("/"))
        ).alias("name"),
        col("body").cast("binary").alias("content"),
    )
    is_unsafe = col("name").rlike(r"/\.{0,2}(/|\z)")
    invalid_row = (
        output_df.groupBy("name").count().filter(is_unsafe | (col("count") > 1)).first()
    )
    if invalid_row:
        raise ValueError(f"cannot be laid out as a file of its own: {invalid_row.name}")
    target_uri = filesystem.qualify_path(files_df.sparkSession, parent)

    # Nested so that it is serialized by value and runs on executors that lack this package.
    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if target_uri.startswith("file:"):
            fs, base_path = LocalFileSystem(), target_uri.removeprefix("file:")
        else:
            fs, base_path = FileSystem.from_uri(
                target_uri.replace("s3a://", "s3://", 1)
            )
        for batch in batches:
            paths = [f"{base_path}/{name}" for name in batch["name"].to_pylist()]
            for folder in {os.path.dirname(path) for path in paths}:
                fs.create_dir(folder)
            for path, content in zip(paths, batch["content"]):
                with fs.open_output_stream(path, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"files": [len(paths)]})

    write_counts_df = repartition_small_scan(output_df).mapInArrow(
        write_files, "files long"
    )
    write_counts_df.write.format("noop").mode("append").save()
