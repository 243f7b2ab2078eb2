"""Compare bucket members exactly, in tiles of bounded size, without emitting all pairs.

Each tile emits a spanning forest of its links, which has fewer rows than the tile has members and
preserves the connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from notegauge.operators.tiles import (
    jaccard_matrix,
    slice_buckets,
    tiles_of,
    unpack_tiles,
)
from notegauge.workers import ship_library

__all__ = [
    "jaccard_matrix",
    "slice_buckets",
    "spanning_links",
    "tile_links",
    "tiles_of",
]

# Takes the data of two slices (or the same object twice) and returns their adjacency matrix.
Comparison = Callable[[pa.Array, pa.Array], np.ndarray]


def spanning_links(
    sources: np.ndarray, targets: np.ndarray, node_count: int
) -> np.ndarray:
    """Link each component's smallest node to its other nodes. Node ids are below ``node_count``."""
    nodes = np.arange(node_count)
    roots = nodes.copy()
    while (is_unmerged := roots[sources] != roots[targets]).any():
        sources = roots[sources[is_unmerged]]
        targets = roots[targets[is_unmerged]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return np.stack([roots, nodes])[:, roots != nodes]


def _link_tiles(tiles: pa.ListArray, compare: Comparison) -> pa.RecordBatch:
    nodes, data, bounds = unpack_tiles(tiles)
    links = [np.zeros((2, 0), np.int64)]
    for start, middle, end in bounds:
        left = data[start:middle]
        right = data[middle:end] if end > middle else left
        rows, columns = compare(left, right).nonzero()
        if len(rows):
            size = end - start
            links.append(
                start + spanning_links(rows, columns + size - len(right), size)
            )
    return pa.record_batch(
        [nodes.take(endpoints) for endpoints in np.hstack(links)], ["source", "target"]
    )


def tile_links(sliced_buckets: DataFrame, compare: Comparison) -> DataFrame:
    """Return ``source``/``target`` links connecting the nodes ``compare`` matches in each bucket.

    ``sliced_buckets`` is the output of ``slice_buckets`` with each node's ``data`` added.
    """
    ship_library(sliced_buckets.sparkSession)

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _link_tiles(batch["slices"], compare)

    node_type = sliced_buckets.schema["node"].dataType
    schema = StructType().add("source", node_type).add("target", node_type)
    return tiles_of(sliced_buckets).mapInArrow(link_partition, schema)
