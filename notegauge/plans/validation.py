"""Validate a snapshot of the note folders before computing metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, raise_error, when
from pyspark.sql.types import StructField

from notegauge.operators.inventory import ACCEPTED, status_summary, with_status
from notegauge.sources.parquet import write_new_table
from notegauge.sources.schemas import NOTE_FILES, require_columns


def _require_not_null(field: StructField) -> Column:
    if field.nullable:
        return col(field.name)
    return coalesce(field.name, raise_error(f"{field.name} must not be null")).alias(
        field.name
    )


def validate_files(files: DataFrame, output_path: str) -> DataFrame:
    """Write the files to accepted and quarantined partitions, and return a status summary.

    A single pass writes ``<output_path>/verdict=accepted`` and
    ``<output_path>/verdict=quarantined``, each a file table with a ``status`` column.
    ``output_path`` must be new. The job fails on a schema mismatch or a null in a non-nullable
    column.
    """
    conformed = require_columns(files, NOTE_FILES).select(
        [_require_not_null(f) for f in NOTE_FILES]
    )
    verdict = when(col("status") == ACCEPTED, ACCEPTED).otherwise("quarantined")
    classified = with_status(conformed).withColumn("verdict", verdict)
    return status_summary(write_new_table(classified, output_path, "verdict"))
