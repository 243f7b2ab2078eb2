"""Upserts and deletes on plain Parquet."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by
from pyspark.sql.types import BooleanType, LongType, StructType

from notegauge.sources import filesystem
from notegauge.sources.parquet import empty_table, read_parquet

_log = logging.getLogger(__name__)

_VERSION = "_version"
_DELETED = "_deleted"
_CLUSTER = "_cluster"

# Folder kinds: one version's delta, all deltas since the base merged, or a full snapshot.
_CHANGES = "changes"
_MERGED = "merged"
_FULL = "full"

# Compaction rewrites the full table once the deltas reach this fraction of the base size.
_COMPACTION_THRESHOLD = 0.25

# A lookup filter lists up to this many cluster values; beyond that it uses a min/max range.
_MAX_LISTED_CLUSTERS = 256
# Parquet skips data at page granularity, so keep pages small.
_PAGE_ROWS = 1000

# A row-wise transformation that preserves the key columns.
DataFrameTransform = Callable[[DataFrame], DataFrame]


class _VersionFolder(NamedTuple):
    version: int
    kind: str
    path: str


def _list_committed_folders(spark: SparkSession, path: str) -> list[_VersionFolder]:
    """List the version folders that have a ``_SUCCESS`` marker, oldest first."""
    markers = filesystem.glob(spark, f"{filesystem.escape_glob(path)}/*/_SUCCESS")
    pattern = rf"(.*/({_CHANGES}|{_MERGED}|{_FULL})-(\d+)-\w+)/_SUCCESS"
    matches = (re.fullmatch(pattern, marker) for marker in markers)
    folders = (
        _VersionFolder(int(match[3]), match[2], match[1]) for match in matches if match
    )
    return sorted(folders, key=lambda folder: (folder.version, folder.kind != _CHANGES))


def _folders_since_last(
    kind: str, folders: list[_VersionFolder]
) -> list[_VersionFolder]:
    return folders[
        max((i for i, f in enumerate(folders) if f.kind == kind), default=0) :
    ]


def _select_live_folders(folders: list[_VersionFolder]) -> list[_VersionFolder]:
    """Return the base (the latest full snapshot, or else the first version) and later deltas."""
    base_and_deltas = _folders_since_last(_FULL, folders)
    return base_and_deltas[:1] + _folders_since_last(_MERGED, base_and_deltas[1:])


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the ``KeyedTable`` folders that are no longer read, for the caller to expire."""
    folders = _list_committed_folders(spark, path)
    live_folders = _select_live_folders(folders)
    return [
        f.path
        for f in folders
        if f not in live_folders and f.version < live_folders[-1].version
    ]


class KeyedTable:
    """A versioned merge-on-read table with one row per key.

    Each version is a delta folder, ``changes-<n>-<attempt>``, containing only the changed rows, so
    upsert cost scales with the change rather than the table size. Reads return the latest row per
    key. Every ``compact_every`` versions the deltas are merged into one folder; the full table is
    rewritten only once they have grown large. Files are never overwritten or deleted.

    If ``cluster_by``, an integer expression over the lookup keys, is given, files are sorted by it
    and a lookup reads only the Parquet pages that can contain its keys.

    A folder is committed once Spark writes its ``_SUCCESS`` marker, and a committed version is
    never rewritten. Writes are therefore idempotent: a job that uses batch ids as versions can
    replay a batch after a restart. Only one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 24,
        cluster_by: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.compact_every = compact_every
        self._cluster_by = cluster_by
        self._schema = StructType.fromDDL(schema)
        self.values = [name for name in self._schema.names if name not in self.keys]

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max((folder.version for folder in self._live()), default=-1) + 1

    def read(self, transform: DataFrameTransform | None = None) -> DataFrame:
        """Return the current rows, with ``transform`` applied if given.

        The base holds most of the table. It is only anti-joined against the changed keys, which
        needs no shuffle of the base while those are few. ``transform`` runs before the join, so
        one that narrows wide rows keeps the base from ever being shuffled at full width.
        """

        def prepare_rows(stored_df: DataFrame) -> DataFrame:
            return (
                transform(self._present(stored_df))
                if transform
                else self._present(stored_df)
            )

        live_folders = self._live()
        base_df = prepare_rows(self._scan(live_folders[:1]))
        if len(live_folders) <= 1:
            return base_df
        delta_df = self._scan(live_folders[1:])
        join_condition = [base_df[key].eqNullSafe(delta_df[key]) for key in self.keys]
        unchanged_df = base_df.join(delta_df, join_condition, "left_anti")
        return unchanged_df.unionByName(
            prepare_rows(self._newest(delta_df) if len(live_folders) > 2 else delta_df)
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, whose columns must be a subset of the keys.

        The semi join runs first, so only matching rows are shuffled to find the latest per key.
        """
        live_folders = self._live()
        stored_df = self._scan(live_folders)
        if live_folders and self._cluster_by is not None:
            stored_df = stored_df.filter(self._holds_clusters_of(keys_df))
        matched_df = stored_df.join(keys_df, keys_df.columns, "left_semi")
        return self._present(
            self._newest(matched_df) if len(live_folders) > 1 else matched_df
        )

    def written_in(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in ``version``."""
        folders = _list_committed_folders(self.spark, self.path)
        version_folders = [
            f for f in folders if f.version == version and f.kind == _CHANGES
        ]
        return self._present(self._scan(version_folders))

    def upsert(
        self, df: DataFrame, version: int, delete_if: Column | None = None
    ) -> None:
        """Write ``df``, one row per key, as ``version``; rows matching ``delete_if`` are deletes.

        Does nothing if the table is already at or past that version.
        """
        if version < 0:
            raise ValueError(f"versions count from 0, not {version}")
        live_folders = self._live()
        if live_folders and live_folders[-1].version >= version:
            _log.info("%s has version %d already", self.path, version)
            return
        self._write(df, _CHANGES, version, delete_if)
        if len(live_folders) >= self.compact_every:
            self._compact(version)

    def add(self, increments_df: DataFrame, version: int) -> None:
        """Add increments (any number of rows per key) to the stored values, as ``version``."""
        current_df = self.lookup(increments_df.select(self.keys))
        totals_df = (
            current_df.unionByName(increments_df.select(self._schema.names))
            .groupBy(self.keys)
            .agg(*(F.sum(name).alias(name) for name in self.values))
        )
        self.upsert(totals_df, version)

    def _holds_clusters_of(self, keys_df: DataFrame) -> Column:
        """Build a Parquet pushdown filter on the keys' clusters. Null clusters always pass."""
        clusters_df = keys_df.select(
            self._cluster_by.cast("long").alias(_CLUSTER)
        ).dropna()
        cluster_rows = clusters_df.distinct().take(_MAX_LISTED_CLUSTERS + 1)
        predicates = [f"{_CLUSTER} = {value}L" for (value,) in cluster_rows]
        if len(cluster_rows) > _MAX_LISTED_CLUSTERS:
            min_cluster, max_cluster = clusters_df.agg(
                F.min(_CLUSTER), F.max(_CLUSTER)
            ).first()
            predicates = [
                f"{_CLUSTER} >= {min_cluster}L AND {_CLUSTER} <= {max_cluster}L"
            ]
        # Use OR because Parquet would prune only on the min/max range of an IN list.
        return expr(" OR ".join([f"{_CLUSTER} IS NULL", *predicates]))

    def _compact(self, version: int) -> None:
        base, *deltas = self._live()
        delta_bytes = sum(
            filesystem.size_in_bytes(self.spark, folder.path) for folder in deltas
        )
        if delta_bytes >= _COMPACTION_THRESHOLD * filesystem.size_in_bytes(
            self.spark, base.path
        ):
            self._write(self.read(), _FULL, version)
        else:
            self._write(
                self._newest(self._scan(deltas)), _MERGED, version, col(_DELETED)
            )

    def _live(self) -> list[_VersionFolder]:
        return _select_live_folders(_list_committed_folders(self.spark, self.path))

    def _scan(self, folders: list[_VersionFolder]) -> DataFrame:
        schema = StructType(list(self._schema))
        schema.add(_VERSION, LongType()).add(_DELETED, BooleanType()).add(
            _CLUSTER, LongType()
        )
        if not folders:
            return empty_table(self.spark, schema)
        return read_parquet(self.spark, schema, *(folder.path for folder in folders))

    def _newest(self, stored_df: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, _VERSION).alias(name) for name in [*self.values, _DELETED]
        ]
        return stored_df.groupBy(self.keys).agg(*latest_values)

    def _present(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter(~col(_DELETED)).select(self._schema.names)

    def _write(
        self, df: DataFrame, kind: str, version: int, delete_if: Column | None = None
    ) -> None:
        output_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema),
            lit(version).cast("long").alias(_VERSION),
            lit(delete_if).eqNullSafe(True).alias(_DELETED),
        )
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        if self._cluster_by is not None:
            output_df = output_df.withColumn(_CLUSTER, self._cluster_by.cast("long"))
            output_df = output_df.sortWithinPartitions(_CLUSTER)
            options["parquet.page.row.count.limit"] = _PAGE_ROWS
        output_df.write.options(**options).parquet(
            f"{self.path}/{kind}-{version}-{uuid.uuid4().hex}"
        )
        _log.info("%s: wrote %s-%d", self.path, kind, version)
