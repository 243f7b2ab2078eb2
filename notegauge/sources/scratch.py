"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet rather than cached. This survives executor loss,
truncates the lineage of iterative jobs, and gives the planner accurate sizes for join selection.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from notegauge.sources import filesystem
from notegauge.sources.parquet import write_new_table

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each DataFrame returned by ``materialize`` to its staging directory.
_stage_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="notegauge-")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_folder()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage for the lifetime of the application."""
    path = filesystem.qualify_path(
        spark, f"{_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    filesystem.make_temporary_folder(spark, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch space and return a DataFrame that reads them back."""
    staging_dir = new_folder(rows.sparkSession, "stage")
    materialized_df = write_new_table(rows, f"{staging_dir}/rows")
    _stage_folders[materialized_df] = staging_dir
    return materialized_df


def discard_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing results of ``materialize``, which must not be read afterwards."""
    for df in dfs:
        filesystem.remove_temporary_folder(df.sparkSession, _stage_folders.pop(df))


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and also return the aggregate ``metric`` observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return the row count."""
    return materialize_with_metric(rows, count(lit(1)))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up each step's shuffle files as soon as its output is written.

    Otherwise they remain until garbage collection, so a long job's disk usage grows with each step.
    """
    original_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, original_value)
