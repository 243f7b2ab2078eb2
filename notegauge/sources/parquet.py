"""Read and write Parquet tables using literal paths and explicit schemas."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from notegauge.sources.filesystem import escape_glob, glob


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read exactly the columns of ``schema``, in order, without inferring a schema from footers."""
    return (
        spark.read.schema(schema).parquet(*map(escape_glob, paths)).select(schema.names)
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before work that costs far more than a shuffle.

    Parquet splits only at row group boundaries, so a small table may be read by one or two tasks.
    A scan with more partitions than the default parallelism is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > parallelism else df.repartition(parallelism)
    )


def write_new_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a table, failing if it already exists, and return a DataFrame that reads it."""
    df.write.parquet(path, mode="errorifexists", partitionBy=list(partition_by) or None)
    return read_parquet(df.sparkSession, df.schema, path)


def find_committed_attempt(spark: SparkSession, path: str) -> str | None:
    """Return the attempt folder that ``write_once`` committed under ``path``, if any."""
    markers = glob(spark, f"{escape_glob(path)}/attempt-*/_SUCCESS")
    return markers[0].removesuffix("/_SUCCESS") if markers else None


def write_once(
    spark: SparkSession, path: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Read the first committed attempt under ``path``, building and writing one if none exists.

    This lets a restarted job resume with exactly the results it had already computed.
    """
    if committed_path := find_committed_attempt(spark, path):
        return spark.read.parquet(escape_glob(committed_path))
    df = build_df()
    attempt_path = f"{path}/attempt-{uuid.uuid4().hex}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
        attempt_path
    )
    return read_parquet(spark, df.schema, attempt_path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer eliminate downstream joins and unions."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)
