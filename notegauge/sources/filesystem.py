"""Path utilities that use Hadoop's FileSystem API to support any storage Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import closing
from itertools import groupby
from posixpath import basename, dirname

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_WRITE_BYTES = 4 << 20

_temporary_folders: set[str] = set()


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def missing_files(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return the paths that do not exist, listing each parent folder only once."""
    missing_paths = []
    for folder, file_paths in groupby(sorted(paths, key=dirname), dirname):
        existing_names = set(map(basename, glob(spark, f"{escape_glob(folder)}/*")))
        missing_paths += [
            path for path in file_paths if basename(path) not in existing_names
        ]
    return missing_paths


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    filesystem, hadoop_path = _resolve(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    if not filesystem.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")
    filesystem.deleteOnExit(hadoop_path)
    _temporary_folders.add(path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by ``make_temporary_folder`` before exit. Reject any other path."""
    filesystem, hadoop_path = _resolve(spark, path)
    if path not in _temporary_folders:
        raise ValueError(f"{path} is not a temporary folder of this application")
    _temporary_folders.remove(path)
    filesystem.delete(hadoop_path, True)


def write_new_file(spark: SparkSession, path: str, content: bytes | memoryview) -> None:
    """Write a file, failing if it already exists."""
    filesystem, hadoop_path = _resolve(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        for offset in range(0, len(content), _WRITE_BYTES):
            stream.write(bytes(content[offset : offset + _WRITE_BYTES]))
