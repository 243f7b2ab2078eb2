"""A string-keyed lookup table, sorted by the XXH64 of the key and memory-mapped on executors.

A binary search touches only a few pages of digests, and all workers on a machine share those
pages, so per-task memory overhead is negligible even with many millions of keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from notegauge.llm.workers import distribute_file
from notegauge.sources.scratch import materialize_with_metric

# The whole table is copied to every executor's local disk, one segment at a time.
MAX_TABLE_BYTES = 16 << 30
SEGMENT_BYTES = 64 << 20

# Must match the seed of Spark's xxhash64, which hashes the stored keys.
_SEED = 42


def hash_keys(keys: pa.Array) -> np.ndarray:
    """Return the XXH64 of each key as a signed 64-bit integer, matching Spark's ``xxhash64``."""
    encoded = keys.cast(pa.binary()).to_pylist()
    return np.fromiter(map(xxh64_intdigest, encoded, repeat(_SEED)), np.uint64).view(
        np.int64
    )


def search(segment: pa.RecordBatch, keys: pa.Array, digests: np.ndarray) -> np.ndarray:
    """Return each key's row index in a segment, or -1, comparing keys to resolve hash collisions."""
    stored_digests = segment["digest"].to_numpy()
    matched_rows = np.full(len(keys), -1)
    pending = np.arange(len(keys))
    rows = np.searchsorted(stored_digests, digests)
    while len(pending):
        same_digest = (rows < len(stored_digests)) & (
            stored_digests.take(rows, mode="clip") == digests[pending]
        )
        pending = pending[same_digest]
        rows = rows[same_digest]
        same_key = np.asarray(
            pc.equal(segment["key"].take(rows), keys.take(pending)), bool
        )
        matched_rows[pending[same_key]] = rows[same_key]
        pending = pending[~same_key]
        rows = rows[~same_key] + 1
    return matched_rows


@dataclass(frozen=True)
class DigestArray:
    """Handle to a table's segment files, partitioned by key digest modulo the segment count."""

    files: tuple[str | None, ...]
    value_type: pa.DataType

    @classmethod
    def build(
        cls, entries: DataFrame, segment_bytes: int = SEGMENT_BYTES
    ) -> DigestArray:
        """Sort rows of a unique ``key`` and a ``value`` by digest and distribute them to executors."""
        entries, total_bytes = materialize_with_metric(
            entries.select(xxhash64("key").alias("digest"), "key", "value"),
            coalesce(F.sum(octet_length(to_json(struct("key", "value")))), lit(1)),
        )
        if total_bytes > MAX_TABLE_BYTES:
            raise ValueError(
                f"{total_bytes} bytes of keys are too many to copy to every executor"
            )
        num_segments = math.ceil(total_bytes / segment_bytes)
        files = []
        for segment_id in range(num_segments):
            segment_df = entries.filter(pmod("digest", lit(num_segments)) == segment_id)
            table = segment_df.orderBy("digest").toArrow().combine_chunks()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_file(sink, table.schema) as writer:
                writer.write_table(table)
            payload = memoryview(sink.getvalue())
            files.append(
                distribute_file(entries.sparkSession, "digests", payload)
                if len(table)
                else None
            )
        return cls(tuple(files), table["value"].type)

    def lookup(self, keys: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the input positions and values of the keys found in the table."""
        digests = hash_keys(keys)
        segment_ids = digests % len(self.files)
        positions = [np.zeros(0, np.int64)]
        values = [pa.array([], self.value_type)]
        for segment_id in np.unique(segment_ids):
            if self.files[segment_id] is None:
                continue
            mapped_file = pa.memory_map(SparkFiles.get(self.files[segment_id]))
            segment = pa.ipc.open_file(mapped_file).get_batch(0)
            key_indices = np.flatnonzero(segment_ids == segment_id)
            rows = search(segment, keys.take(key_indices), digests[key_indices])
            positions.append(key_indices[rows >= 0])
            values.append(segment["value"].take(rows[rows >= 0]))
        return np.concatenate(positions), pa.concat_arrays(values)
