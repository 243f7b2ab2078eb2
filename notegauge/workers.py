"""Shared helpers for jobs that run this package's code in the executors' Python workers."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from pyspark import SparkContext
from pyspark.sql import SparkSession

from notegauge.sources import filesystem
from notegauge.sources.scratch import new_folder

_PACKAGE = Path(__file__).parent
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, unless it was loaded from an archive."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
            )
    path = f"{new_folder(spark, 'library')}/{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    filesystem.write_new_file(spark, path, zip_buffer.getbuffer())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def offsets_from_sizes(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
