"""Size Spark tasks by row count.

Spark sizes tasks by compressed bytes. History data is so repetitive that a 200-byte row compresses
to three bytes, so a default-sized task would sort or aggregate tens of millions of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = 500_000


@contextmanager
def using_settings(
    spark: SparkSession, values: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks for the given row count, with a minimum of one per core."""
    return max(math.ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def scaled_parallelism(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Scale scan and shuffle parallelism in proportion to ``rows`` within the block.

    A scan still cannot split a Parquet row group. A DataFrame that is defined inside the block but
    executed outside it is not affected.
    """
    num_tasks = math.ceil(rows / ROWS_PER_TASK)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return using_settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": max(
                num_tasks, spark.sparkContext.defaultParallelism
            ),
            # This also sets the minimum split size.
            "spark.sql.files.openCostInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
                num_tasks, partitions
            ),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * ROWS_PER_TASK,
        },
    )
