"""A persisted copy of all files, updated incrementally by merging changes to avoid full reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from notegauge.operators import versions
from notegauge.sources.keyed_table import KeyedTable, DataFrameTransform
from notegauge.sources.schemas import NOTE_CHANGES, NOTE_FILES, require_columns

_SCHEMA = (
    "file_path string, collection_id long, modified_at timestamp_ntz, change_id long,"
    " is_delete boolean, body string"
)


class FileStore:
    """Stores the latest version of every file, including its body.

    Deletes are kept as tombstones so that a late-arriving older save cannot restore the file.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _SCHEMA, ["file_path"])

    def start_from(self, files: DataFrame) -> None:
        """Initialize the store from a snapshot of the folders. No-op if already initialized."""
        self._table.upsert(
            versions.versions_from_files(require_columns(files, NOTE_FILES)), version=0
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply the inserts, updates and deletes that are newer than the stored versions.

        Stored bodies are never read or rewritten. The merge is atomic and idempotent: an
        interrupted merge has no effect, and replaying the same changes is a no-op.
        """
        incoming = versions.versions_from_changes(
            require_columns(changes, NOTE_CHANGES)
        )
        stored = self._table.lookup(incoming.select("file_path"))
        updates = versions.superseding_versions(
            versions.latest_versions(incoming), stored
        )
        self._table.upsert(updates, self._table.next_version())

    def read(self, transform: DataFrameTransform | None = None) -> DataFrame:
        """Return the non-deleted files as a file table, each with its latest ``change_id``.

        Pass any computation over file bodies as ``transform`` instead of applying it to the
        result, so that only its output is shuffled when superseded versions are dropped.
        """
        if self._table.next_version() == 0:
            raise FileNotFoundError(f"no files have been stored in {self._table.path}")

        def filter_and_transform(stored: DataFrame) -> DataFrame:
            files = stored.filter(~col("is_delete")).drop("is_delete")
            return transform(files) if transform else files

        return self._table.read(filter_and_transform)
