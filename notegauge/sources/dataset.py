"""Readers for report inputs: files, history, changes, folders, note types and legacy histories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from notegauge.settings import NOTE_TYPES
from notegauge.sources import schemas
from notegauge.sources.filesystem import escape_glob, is_file
from notegauge.sources.note_folders import read_note_folders
from notegauge.sources.parquet import read_parquet

# Note types are embedded in query plans as a literal, so their number is capped.
MAX_NOTE_TYPES = 10_000


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    files_may_vanish: bool = False,
) -> DataFrame:
    """Read a Parquet file or an optionally partitioned folder as a stream."""
    reader = spark.readStream.schema(schema).option(
        "ignoreMissingFiles", files_may_vanish
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    parent, separator, name = escape_glob(path.rstrip("/")).rpartition("/")
    if is_file(spark, path):
        # The streaming reader accepts a single file only as a glob pattern.
        return reader.parquet(f"{parent}{separator}{{{name}}}")
    return reader.option("basePath", path).parquet(f"{parent}{separator}{name}")


class MissingInput(ValueError):
    """Raised when no path is configured for a required input."""


@dataclass(frozen=True)
class Inputs:
    """Input locations.

    ``tables`` is a folder containing each input as ``<name>.parquet``, a file or a folder. The
    other fields override individual tables, so a report can run directly on one vault's
    ``note_folders``, keyed by collection id, or on the ``history`` maintained by the daily job.
    """

    tables: str | None = None
    note_folders: Mapping[int, str] | None = None
    history: str | None = None
    note_types: Sequence[str] | None = None


class Dataset:
    """Read inputs with their declared schemas. A plain path is treated as ``Inputs.tables``."""

    def __init__(self, spark: SparkSession, inputs: Inputs | str) -> None:
        self.spark = spark
        self.inputs = inputs if isinstance(inputs, Inputs) else Inputs(tables=inputs)

    def path(self, table_name: str) -> str:
        """Return the path of the named table."""
        if table_name == "note_history" and self.inputs.history:
            return self.inputs.history
        if self.inputs.tables is None:
            raise MissingInput(
                f"this job reads {table_name}, but was not told where that lies"
            )
        return f"{self.inputs.tables}/{table_name}.parquet"

    def files(self) -> DataFrame:
        """Read the snapshot of all files."""
        if self.inputs.note_folders:
            return read_note_folders(self.spark, self.inputs.note_folders)
        return self._read("note_files", schemas.NOTE_FILES)

    def files_as_stored(self) -> DataFrame:
        """Read the file table with its stored schema, for validation."""
        return self.spark.read.parquet(escape_glob(self.path("note_files")))

    def history(self) -> DataFrame:
        """Read the snapshots stored by earlier runs."""
        return self._read("note_history", schemas.NOTE_HISTORY)

    def changes(self) -> DataFrame:
        """Read the save and delete events received since the file snapshot."""
        return self._read("note_changes", schemas.NOTE_CHANGES)

    def folders(self) -> DataFrame:
        """Return each collection's vault and folder. ``Inputs.note_folders`` map to vault 1."""
        if roots := self.inputs.note_folders:
            columns = [list(roots), [1] * len(roots), list(roots.values())]
            return self.spark.createDataFrame(
                pa.table(columns, schemas.NOTE_FOLDERS.names)
            )
        return self._read("note_folders", schemas.NOTE_FOLDERS)

    def folder_histories(self) -> DataFrame:
        """Read the combined rows of all legacy per-folder history tables."""
        return self._read("folder_history", schemas.FOLDER_HISTORIES)

    def archived_versions(self) -> DataFrame:
        """Read the note versions of a history stored only in compacted form."""
        return self._read("history_versions", schemas.NOTE_VERSIONS)

    def archived_dates(self) -> DataFrame:
        """Read each collection's snapshot dates in the compacted history."""
        return self._read("history_dates", schemas.STORED_DATES)

    def history_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream new history files, skipping any that are replaced before they are processed."""
        path = self.path("note_history")
        schema = schemas.NOTE_HISTORY
        return stream_parquet(
            self.spark, path, schema, files_per_batch, files_may_vanish=True
        )

    def change_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the change events as a stream."""
        path = self.path("note_changes")
        return stream_parquet(self.spark, path, schemas.NOTE_CHANGES, files_per_batch)

    @cached_property
    def types_by_rank(self) -> dict[int, str]:
        """Note types keyed and ordered by rank, from the override, else the table or defaults."""
        if self.inputs.note_types or self.inputs.tables is None:
            return dict(enumerate(self.inputs.note_types or NOTE_TYPES, start=1))
        types_df = self._read("note_types", schemas.NOTE_TYPES)
        rows = types_df.take(MAX_NOTE_TYPES + 1)
        if len(rows) > MAX_NOTE_TYPES:
            raise ValueError(f"note_types lists more than {MAX_NOTE_TYPES} types")
        return dict(sorted((row.type_rank, row.note_type) for row in rows))

    @property
    def note_types(self) -> list[str]:
        """The configured note types, highest priority first."""
        return list(self.types_by_rank.values())

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, schema, self.path(table_name))
