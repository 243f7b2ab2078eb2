"""Split pairwise comparisons within buckets into tiles of bounded size.

Each bucket is split into slices, and each pair of slices to compare becomes one row (a tile) that
any task can process. A task holds at most two slices of a bucket at once, regardless of its size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from notegauge.operators.skew import join_splittable, shuffle_partitions
from notegauge.workers import offsets_from_sizes

_ELEMENT_BATCH_SIZE = 2048


def jaccard_matrix(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise Jaccard similarity by multiplying the sets' incidence matrices."""
    sides = [left] if right is left else [left, right]
    sizes = np.concatenate([side.value_lengths().to_numpy() for side in sides])
    elements = pa.concat_arrays([side.flatten() for side in sides])
    codes = elements.dictionary_encode().indices.to_numpy()
    counts = np.bincount(codes)
    is_shared = counts[codes] > 1
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    batches, columns = np.divmod(
        np.cumsum(counts > 1)[codes[is_shared]] - 1, _ELEMENT_BATCH_SIZE
    )
    intersections = np.zeros((len(left), len(right)))
    for batch in range(batches.max(initial=-1) + 1):
        in_batch = batches == batch
        incidence = np.zeros((len(sizes), columns[in_batch].max() + 1), np.float32)
        incidence[set_ids[in_batch], columns[in_batch]] = 1
        intersections += incidence[: len(left)] @ incidence[-len(right) :].T
    if right is left:
        np.fill_diagonal(intersections, sizes)
    return intersections / (
        sizes[: len(left), None] + sizes[-len(right) :] - intersections
    )


def slice_buckets(
    members: DataFrame, capacity: int, weight: Column | None = None
) -> DataFrame:
    """Hash each ``bucket`` into slices of about ``capacity`` rows, or total ``weight`` if given.

    A ``node`` with ``probes`` set must be compared with its whole bucket; pairs of passive nodes
    are skipped. Probing slices are numbered first. Buckets with nothing to compare are dropped.
    """
    row_weight = lit(1) if weight is None else least(weight, lit(capacity))

    def count_slices(condition: Column) -> Column:
        return ceil(F.sum(when(condition, row_weight).otherwise(0)) / capacity).cast(
            "int"
        )

    bucket_sizes = (
        members.groupBy("bucket")
        .agg(
            count_slices(col("probes")).alias("probing"),
            count_slices(~col("probes")).alias("passive"),
            count("*").alias("members"),
        )
        .filter((col("probing") > 0) & (col("members") > 1))
    )
    node_hash = xxhash64("bucket", "node")
    slice_id = when(col("probes"), pmod(node_hash, "probing")).otherwise(
        col("probing") + pmod(node_hash, "passive")
    )
    # Force a sort-merge join: the planner ignores rows added by explode and would broadcast
    # millions of members.
    return join_splittable(members, bucket_sizes.hint("merge"), ["bucket"]).select(
        "bucket", "probing", "passive", slice_id.cast("int").alias("slice"), "node"
    )


def unpack_tiles(tiles: pa.ListArray) -> tuple[pa.Array, pa.Array, list[list[int]]]:
    """Flatten tiles into nodes, data and per-tile offsets (start, end of first slice, end)."""
    slices = tiles.flatten()
    nodes, data = slices.flatten().flatten()
    slice_offsets = offsets_from_sizes(slices.value_lengths().to_numpy())
    tile_offsets = offsets_from_sizes(tiles.value_lengths().to_numpy())
    bounds = slice_offsets[
        np.stack([tile_offsets[:-1], tile_offsets[:-1] + 1, tile_offsets[1:]])
    ]
    return nodes, data, bounds.T.tolist()


def tiles_of(sliced_members: DataFrame) -> DataFrame:
    """Build one row per tile, containing one or two ``slices`` of ``node`` and ``data``.

    ``sliced_members`` is the output of ``slice_buckets`` with each node's ``data`` added.
    """
    n_partners = col("probing") + when(
        col("slice") < col("probing"), col("passive")
    ).otherwise(0)
    tile_key = struct("bucket", least("slice", "partner"), greatest("slice", "partner"))
    return (
        sliced_members.groupBy("bucket", "probing", "passive", "slice")
        .agg(collect_list(struct("node", "data")).alias("members"))
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .filter((col("partner") != col("slice")) | (size("members") > 1))
        .select(tile_key.alias("tile"), "members")
        # Tiles are compute-heavy for their byte size, so AQE must not coalesce these partitions.
        .repartition(shuffle_partitions(sliced_members), "tile")
        .groupBy("tile")
        .agg(collect_list("members").alias("slices"))
        .select("slices")
    )
