"""Find the few text units that share a bucket, without exploding to one row per unit and bucket.

Nearly every bucket holds a single unit, or only overlapping passages of one text, and so cannot
contain duplicates. Bucket entries are therefore shuffled as packed binary arrays, one per document
block and bucket partition (``part``), and only colliding entries are expanded into rows.

A bucket is flagged ``apart`` if two of its units do not overlap, and ``mixed`` if two of them
differ. If both hold within a block, a single flagged entry goes to the bucket's partition and the
rest are partitioned by unit digest. Exact duplicates within a block are also reduced to one entry.
This keeps partitions small no matter how many units share a bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit
from pyspark.sql.pandas.types import from_arrow_type

from notegauge.llm.text_units import DedupConfig, find_units
from notegauge.llm.workers import (
    get_bytes_and_offsets,
    unpack_binary,
    map_texts,
    offsets_from_sizes,
    text_slices,
    pack_binary,
)
from notegauge.operators.skew import shuffle_partitions
from notegauge.sources.scratch import materialize_with_metric

# ``anchor`` is a unit's first bucket, and ``bands`` is the number of its remaining buckets.
_UNIT_DTYPE = np.dtype(
    {
        "names": "digest anchor first_word end_word is_paragraph is_passage bands".split(),
        "formats": ["<i8", "<i8", "<i4", "<i4", "?", "?", "<i4"],
    }
)
_ENTRY_DTYPE = np.dtype(
    [
        ("bucket", "<i8"),
        ("digest", "<i8"),
        ("is_anchor", "?"),
        ("apart", "?"),
        ("mixed", "?"),
    ]
)

_BLOCK_BYTES = 4 << 20
_PART_BYTES = 4 << 20
# Number of passes used to shuffle the buckets. The passes reuse the same disk space.
_PASSES = 2


def _pack_units(texts: pa.Array, rule: DedupConfig) -> pa.StructArray:
    unit_lists = find_units(texts, rule)
    text_offsets = unit_lists.offsets.to_numpy()
    field = unit_lists.values.field
    buckets = field("buckets").values.to_numpy()
    unit_offsets = field("buckets").offsets.to_numpy()
    units = np.empty(text_offsets[-1], _UNIT_DTYPE)
    for name in ("first_word", "end_word", "is_paragraph", "is_passage"):
        units[name] = np.asarray(field(name))
    units["anchor"], units["bands"] = (
        buckets[unit_offsets[:-1]],
        np.diff(unit_offsets) - 1,
    )
    # A line and a passage with the same words share a fingerprint but have different anchors.
    units["digest"] = field("fingerprint").to_numpy() ^ units["anchor"]
    bands = pack_binary(
        np.delete(buckets, unit_offsets[:-1]), unit_offsets[text_offsets] - text_offsets
    )
    return pa.StructArray.from_arrays(
        [pack_binary(units, text_offsets), bands], ["units", "bands"]
    )


def scan_units(texts: DataFrame, rule: DedupConfig) -> tuple[DataFrame, int]:
    """Materialize one row of packed ``units`` and ``bands`` per ``document``.

    Return the DataFrame and the total size of the packed data in bytes.
    """
    pack = partial(_pack_units, rule=rule)
    packed = map_texts(
        texts.sparkSession, pack, col("text"), "units binary, bands binary"
    )
    return materialize_with_metric(
        texts.select("document", packed.alias("packed")).select("document", "packed.*"),
        coalesce(F.sum(length("units")) + F.sum(length("bands")), lit(0)),
    )


def unpack_units(packed_df: DataFrame) -> DataFrame:
    """Unpack ``scan_units`` output to one row per unit. Identical units share digest and anchor."""
    names = [name for name in _UNIT_DTYPE.names if name != "bands"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["units"], _BLOCK_BYTES):
                units, doc_indices = unpack_binary(batch["units"][rows], _UNIT_DTYPE)
                columns = {name: np.ascontiguousarray(units[name]) for name in names}
                yield pa.record_batch(
                    {"document": batch["document"][rows].take(doc_indices), **columns}
                )

    schema = packed_df.select("document").schema
    for name in names:
        schema = schema.add(
            name, from_arrow_type(pa.from_numpy_dtype(_UNIT_DTYPE[name]))
        )
    return packed_df.select("document", "units").mapInArrow(unpack, schema)


def _label_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each sorted key, return whether it starts a run of equal keys, and the id of its run."""
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return is_start, np.cumsum(is_start) - 1


def _any_in_run(mask: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    has_match = np.zeros(len(run_ids), bool)
    has_match[run_ids[mask]] = True
    return has_match[run_ids]


def _deduplicate_entries(entries: np.ndarray) -> np.ndarray:
    entries = entries.take(np.lexsort([entries["digest"], entries["bucket"]]))
    return entries.compress(
        _label_runs(entries["bucket"])[0] | _label_runs(entries["digest"])[0]
    )


def _build_bucket_entries(block: pa.RecordBatch, share: int) -> np.ndarray:
    """Build the entries for pass ``share``, sorted by bucket, with block-local bucket flags."""
    units, doc_indices = unpack_binary(block["units"], _UNIT_DTYPE)
    buckets = np.append(
        units["anchor"], get_bytes_and_offsets(block["bands"])[0].view(np.int64)
    )
    selected = np.flatnonzero(buckets % _PASSES == share)
    selected = selected[buckets[selected].argsort()]
    unit_ids = np.arange(len(units))
    entry_unit_ids = np.append(unit_ids, np.repeat(unit_ids, units["bands"]))[selected]
    buckets = buckets[selected]
    digests = units["digest"].take(entry_unit_ids)
    is_start, run_ids = _label_runs(buckets)
    starts, ends = (
        ((doc_indices << 32) + units[field])[entry_unit_ids]
        for field in ("first_word", "end_word")
    )
    min_ends = ends[is_start]
    np.minimum.at(min_ends, run_ids, ends)

    entries = np.empty(len(selected), _ENTRY_DTYPE)
    entries["bucket"], entries["digest"] = buckets, digests
    entries["is_anchor"] = selected < len(units)
    entries["apart"] = _any_in_run(min_ends[run_ids] <= starts, run_ids)
    entries["mixed"] = _any_in_run(
        ~is_start & (digests != np.roll(digests, 1)), run_ids
    )
    return entries


def _partition_entries(
    batches: Iterator[pa.RecordBatch], share: int, parts: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["units"], _BLOCK_BYTES):
            entries = _build_bucket_entries(batch[rows], share)
            is_start, _ = _label_runs(entries["bucket"])
            candidates = entries.compress(is_start | ~entries["apart"])
            confirmed = _deduplicate_entries(
                entries.compress(~is_start & entries["apart"] & entries["mixed"])
            )
            part_ids = (
                np.append(candidates["bucket"] // _PASSES, confirmed["digest"]) % parts
            )
            order = part_ids.astype(np.min_scalar_type(parts)).argsort(kind="stable")
            sizes = np.bincount(part_ids)
            nonempty_parts = np.flatnonzero(sizes)
            packed = pack_binary(
                np.append(candidates, confirmed).take(order),
                offsets_from_sizes(sizes[nonempty_parts]),
            )
            yield pa.record_batch({"part": nonempty_parts, "entries": packed})


def _find_bucket_collisions(part: pa.Table) -> pa.Table:
    entries, block_ids = unpack_binary(part["entries"].combine_chunks(), _ENTRY_DTYPE)
    order = entries["bucket"].argsort()
    entries, block_ids = entries.take(order), block_ids[order]
    is_start, run_ids = _label_runs(entries["bucket"])
    apart, mixed = (
        _any_in_run(
            entries[flag] | (~is_start & (values != np.roll(values, 1))), run_ids
        )
        for flag, values in [("apart", block_ids), ("mixed", entries["digest"])]
    )
    entries["mixed"] = mixed
    collisions = _deduplicate_entries(
        entries.compress(apart & (mixed | entries["is_anchor"]))
    )
    digests, buckets = (
        np.ascontiguousarray(collisions[name]) for name in ("digest", "bucket")
    )
    return pa.table(
        {"digest": digests, "bucket": pa.array(buckets, mask=~collisions["mixed"])}
    )


def find_shared_buckets(packed_df: DataFrame, total_bytes: int) -> Iterator[DataFrame]:
    """For each pass, yield every ``digest`` in a ``bucket`` flagged both ``apart`` and ``mixed``.

    A unit that shares its anchor only with exact duplicates gets a row with a null bucket. Output
    rows may be duplicated. ``packed_df`` and ``total_bytes`` are the result of ``scan_units``.
    """
    parts = max(
        shuffle_partitions(packed_df), math.ceil(total_bytes / _PASSES / _PART_BYTES)
    )
    for pass_index in range(_PASSES):
        yield (
            packed_df.select("units", "bands")
            .mapInArrow(
                partial(_partition_entries, share=pass_index, parts=parts),
                "part long, entries binary",
            )
            .groupBy("part")
            .applyInArrow(_find_bucket_collisions, "digest long, bucket long")
        )
