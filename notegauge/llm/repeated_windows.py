"""Find the windows in each segment that exactly duplicate a window in an earlier document.

Identical windows have the same anchor, so segments are sorted by anchor and document, and
duplicates within a batch are resolved locally. A batch's first and last anchors may span many other
batches, each holding one chunk (``piece``) of that anchor. Each chunk shuffles its distinct windows
once, packed as binary, to partitions (``part``) chosen by window hash, and receives those that
occur in an earlier document. This keeps chunks and partitions small no matter how many documents
share an anchor or a window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType

from notegauge.llm.workers import (
    unpack_binary,
    offsets_from_sizes,
    ship_library,
    text_slices,
    pack_binary,
)
from notegauge.operators.skew import shuffle_partitions
from notegauge.sources.scratch import (
    discard_materialized,
    materialize,
    materialize_with_metric,
)

# "owner" is the first document in the chunk that contains the window.
_ENTRY_DTYPE = np.dtype(
    [("window", "<i8"), ("anchor", "<i8"), ("piece", "<i8"), ("owner", "<i8")]
)
_SEGMENT_COLUMNS = ["content", "place", "anchor", "owner"]

_WINDOWS_PER_PART = 1 << 17
# Chunks are processed in one pass per this many windows, up to _PASSES. Passes reuse disk space.
_WINDOWS_PER_PASS = 1 << 21
_PASSES = 4


def _find_duplicate_positions(
    windows: np.ndarray, anchors: np.ndarray, owners: np.ndarray
) -> np.ndarray:
    """Return the positions of windows that also occur in an earlier document.

    The inputs must be sorted by anchor and document.
    """
    order = windows.argsort(kind="stable")
    window = windows[order]
    anchor = anchors[order]
    owner = owners[order]
    is_group_start = np.append(
        True, (window[1:] != window[:-1]) | (anchor[1:] != anchor[:-1])
    )
    return np.sort(order[owner != owner[is_group_start][np.cumsum(is_group_start) - 1]])


def _to_segment_offsets(positions: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Convert sorted positions in the flattened windows to offsets within segments of ``sizes``."""
    starts = offsets_from_sizes(sizes)
    bounds = np.searchsorted(positions, starts)
    offsets = positions - np.repeat(starts[:-1], np.diff(bounds))
    return pa.ListArray.from_arrays(bounds, offsets.astype(np.int32))


def _find_local_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the segments of a sorted batch with duplicate ``offsets`` or unresolved ``windows``."""
    anchors = batch["anchor"].to_numpy()
    owners = batch["owner"].to_numpy()
    windows = batch["windows"].flatten().to_numpy()
    sizes = batch["windows"].value_lengths().to_numpy()
    duplicate_positions = _find_duplicate_positions(
        windows, np.repeat(anchors, sizes), np.repeat(owners, sizes)
    )
    offsets = _to_segment_offsets(duplicate_positions, sizes)
    duplicate_counts = offsets.value_lengths().to_numpy()
    is_resolved = ((anchors != anchors[0]) & (anchors != anchors[-1])) | (
        duplicate_counts == sizes
    )
    # Replace duplicates with nulls so the remaining windows keep their offsets.
    masked_windows = pa.array(
        windows, mask=np.bincount(duplicate_positions, minlength=len(windows)) > 0
    )
    unresolved_indices = pa.array(np.arange(len(batch)), mask=is_resolved)
    unresolved_windows = pa.ListArray.from_arrays(
        offsets_from_sizes(sizes), masked_windows
    ).take(unresolved_indices)
    return (
        batch.select(_SEGMENT_COLUMNS)
        .append_column("piece", batch["number"].take(np.searchsorted(anchors, anchors)))
        .append_column("windows", unresolved_windows)
        .append_column("offsets", offsets)
        .filter(~is_resolved | (duplicate_counts > 0))
    )


def _find_local_duplicates_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["windows"]):
            yield _find_local_duplicates(batch[row_slice])


def _build_window_entries(batch: pa.RecordBatch) -> np.ndarray:
    """Build one entry per distinct unresolved window in each chunk."""
    windows = batch["windows"].flatten()
    row_indices = np.repeat(np.arange(len(batch)), batch["windows"].value_lengths())
    row_indices = row_indices[np.asarray(windows.is_valid())]
    entries = np.empty(len(row_indices), _ENTRY_DTYPE)
    entries["window"] = windows.drop_null().to_numpy()
    for name in ("anchor", "piece", "owner"):
        entries[name] = batch[name].to_numpy()[row_indices]
    entries = entries.take(np.lexsort([entries["window"], entries["piece"]]))
    return entries.compress(np.append(True, entries[1:] != entries[:-1]))


def _partition_entries(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["windows"]):
            entries = _build_window_entries(batch[row_slice])
            partition_ids = entries["window"] % parts
            nonempty_partitions, sizes = np.unique(partition_ids, return_counts=True)
            packed_entries = pack_binary(
                entries.take(partition_ids.argsort(kind="stable")),
                offsets_from_sizes(sizes),
            )
            yield pa.record_batch(
                {"part": nonempty_partitions, "entries": packed_entries}
            )


def _find_duplicate_windows(part: pa.Table) -> pa.Table:
    """Return (``piece``, ``window``) pairs for windows in an earlier document of another chunk."""
    entries, _ = unpack_binary(part["entries"].combine_chunks(), _ENTRY_DTYPE)
    entries = entries.take(entries["piece"].argsort())
    duplicate_positions = _find_duplicate_positions(
        entries["window"], entries["anchor"], entries["owner"]
    )
    return pa.table(
        {name: entries[name][duplicate_positions] for name in ("piece", "window")}
    )


def _locate_duplicate_windows(piece: pa.Table, met: pa.Table) -> pa.Table:
    """Return a chunk's segments containing duplicate windows from ``met``, with their ``offsets``."""
    windows = piece["windows"].combine_chunks()
    duplicate_positions = np.flatnonzero(pc.is_in(windows.flatten(), met["window"]))
    offsets = _to_segment_offsets(
        duplicate_positions, windows.value_lengths().to_numpy()
    )
    segments = piece.select(["content", "place"]).append_column("offsets", offsets)
    return segments.filter(offsets.value_lengths().to_numpy() > 0)


def _find_cross_chunk_duplicates(segments: DataFrame, parts: int) -> DataFrame:
    duplicate_windows = (
        segments.select("anchor", "piece", "owner", "windows")
        .mapInArrow(
            partial(_partition_entries, parts=parts), "part long, entries binary"
        )
        .groupBy("part")
        .applyInArrow(_find_duplicate_windows, "piece long, window long")
    )
    return (
        segments.select("piece", "content", "place", "windows")
        .groupBy("piece")
        .cogroup(duplicate_windows.groupBy("piece"))
        .applyInArrow(
            _locate_duplicate_windows,
            segments.select("content", "place", "offsets").schema,
        )
    )


def repeated_windows(segments: DataFrame) -> DataFrame:
    """Return ``content``, ``place`` and ``offsets`` for each segment with duplicate windows.

    The result is materialized and has one or two rows per such segment. ``segments`` has one row
    per ``content``, with its first occurrence in ``place`` and its ordered ``windows``.
    """
    ship_library(segments.sparkSession)
    sort_keys = ["anchor", "place.document"]
    sorted_segments = (
        segments.select("content", "place", "windows", "content.anchor")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("owner", xxhash64("place.document"))
        .withColumn("number", monotonically_increasing_id())
    )
    # A chunk's ID is the number of its first segment, so chunks also sort by anchor and document.
    schema = sorted_segments.select(
        *_SEGMENT_COLUMNS, col("number").alias("piece"), "windows"
    ).schema
    local_results, num_unresolved_windows = materialize_with_metric(
        sorted_segments.mapInArrow(
            _find_local_duplicates_in_batches,
            schema.add("offsets", ArrayType(IntegerType())),
        ),
        coalesce(F.sum(array_size("windows")), lit(0)),
    )
    num_passes = min(_PASSES, 1 + num_unresolved_windows // _WINDOWS_PER_PASS)
    # Size partitions from the total: one skewed anchor can put nearly all windows in a single pass.
    num_partitions = max(
        shuffle_partitions(local_results),
        math.ceil(num_unresolved_windows / _WINDOWS_PER_PART),
    )
    unresolved = local_results.filter(isnotnull("windows"))
    pass_id = pmod("anchor", lit(num_passes))
    cross_chunk_duplicates = [
        materialize(
            _find_cross_chunk_duplicates(
                unresolved.filter(pass_id == i), num_partitions
            )
        )
        for i in range(num_passes)
    ]
    local_duplicates = local_results.filter(size("offsets") > 0).select(
        "content", "place", "offsets"
    )
    duplicates = materialize(
        reduce(DataFrame.union, cross_chunk_duplicates, local_duplicates)
    )
    discard_materialized(local_results, *cross_chunk_duplicates)
    return duplicates
