"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Candidates are hash-partitioned into shards and queries into groups, both of bounded size, and each
(group, shard) pair is processed in one task; nothing is broadcast or collected. The task splits its
shard into small blocks and records each block's maximum weight per term, where a term is one sign
of one dimension. A query scans blocks in descending order of the upper bound given by those maxima
and stops when the bound falls below its k-th score. Spark then merges the top k hits of each shard.

Bounds are tight for sparse or clustered vectors. For dense, unstructured vectors nearly all blocks
are scored, and the cost is proportional to queries times candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from notegauge.llm.workers import ship_library
from notegauge.operators.skew import shuffle_partitions, top_n_per_group
from notegauge.sources.scratch import materialize_with_metric

BLOCK_ROWS = 16

# Below this squared norm, no score or bound can overflow 64 bits.
_MAX_SQUARED_LENGTH = 2.0**60
_NO_SCORE = np.iinfo(np.int64).min + 1
_QUERY_BATCH_SIZE = 256


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to ``floor(scale * x)``, or null if it is null or not finite."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


def _kd_tree_order(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order rows by recursive splits on the highest-variance dimension to tighten block bounds."""
    if len(rows) <= BLOCK_ROWS:
        return rows
    subset = vectors[rows]
    rows = rows[np.argsort(subset[:, subset.var(axis=0).argmax()], kind="stable")]
    mid = math.ceil(len(rows) / BLOCK_ROWS / 2) * BLOCK_ROWS
    return np.concatenate(
        [_kd_tree_order(vectors, part) for part in (rows[:mid], rows[mid:])]
    )


class BlockIndex:
    """Block-max index of one shard, storing each block's vectors and per-term maximum weights."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = _kd_tree_order(vectors, np.argsort(ids))
        blocks = np.pad(order, (0, -len(order) % BLOCK_ROWS), "edge").reshape(
            -1, BLOCK_ROWS
        )
        self.is_padding = np.arange(blocks.size).reshape(blocks.shape) >= len(order)
        self.ids = ids[blocks]
        self.forward = vectors[blocks]
        self.maxima = np.hstack([self.forward.max(axis=1), (-self.forward).max(axis=1)])
        self.blocks_scored = 0

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top k hits per query as arrays of query row index, candidate id and score."""
        bounds = (
            np.hstack([queries.clip(min=0), (-queries).clip(min=0)]) @ self.maxima.T
        )
        best_scores = np.full((len(queries), k), _NO_SCORE)
        best_ids = np.zeros((len(queries), k), np.int64)
        active = np.arange(len(queries))
        for next_blocks in np.argsort(-bounds, axis=1).T:
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            active = active[
                bounds[active, next_blocks[active]] >= best_scores[active, -1]
            ]
            if not len(active):
                break
            blocks = next_blocks[active]
            self.blocks_scored += len(blocks)
            scores = np.einsum("qrd,qd->qr", self.forward[blocks], queries[active])
            scores[self.is_padding[blocks]] = _NO_SCORE
            if excluded_ids is not None:
                scores[self.ids[blocks] == excluded_ids[active, None]] = _NO_SCORE
            needs_update = scores.max(axis=1) >= best_scores[active, -1]
            update_rows = active[needs_update]
            scores = np.hstack([best_scores[update_rows], scores[needs_update]])
            ids = np.hstack([best_ids[update_rows], self.ids[blocks[needs_update]]])
            top_indices = np.lexsort((ids, -scores))[:, :k]
            best_scores[update_rows] = np.take_along_axis(scores, top_indices, axis=1)
            best_ids[update_rows] = np.take_along_axis(ids, top_indices, axis=1)
        is_hit = best_scores != _NO_SCORE
        return np.nonzero(is_hit)[0], best_ids[is_hit], best_scores[is_hit]


def _to_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    has_value = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def _prepare_vectors(df: DataFrame, id_column: str) -> tuple[DataFrame, int, int]:
    """Materialize one valid ``vector`` per ``id``; also return the row count and max dimensions."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    vectors, stats = materialize_with_metric(
        df.select(
            col(id_column).cast("long").alias("id"), col("vector").cast("array<long>")
        )
        .filter(col("id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH))
        .groupBy("id")
        .agg(F.max("vector").alias("vector")),
        struct(count("id").alias("rows"), F.max(size("vector")).alias("dimensions")),
    )
    return vectors, stats.rows, stats.dimensions or 1


def _partition_and_replicate(
    df: DataFrame,
    partition_column: str,
    partition_count: int,
    replica_column: str,
    replica_count: int,
) -> DataFrame:
    """Assign ``partition_column`` by id hash and replicate rows per ``replica_column`` value."""
    task_count = min(partition_count * replica_count, shuffle_partitions(df)) * 2
    return (
        df.withColumn(
            partition_column, pmod(xxhash64("id"), lit(partition_count)).cast("int")
        )
        .withColumn(replica_column, explode(sequence(lit(0), lit(replica_count - 1))))
        .repartition(task_count, "group", "shard")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    shard_rows: int = 4096,
    group_rows: int = 32768,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top k hits.

    ``queries`` has a ``query_id`` and ``candidates`` a ``vec_id``; both have an integer ``vector``,
    as produced by ``quantize``. Other columns are ignored. Ties go to the smaller ``vec_id``, and a
    query with fewer than k candidates returns all of them. Shorter vectors are zero-padded.

    A row is dropped if its id, its vector or any component is null, or if its L2 norm is 2**30 or
    more, since scores could overflow. Rows are deduplicated by id, keeping the lexicographically
    greatest vector. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(queries.sparkSession)
    queries, query_count, query_dimensions = _prepare_vectors(queries, "query_id")
    candidates, candidate_count, dimensions = _prepare_vectors(candidates, "vec_id")
    dimensions = max(dimensions, query_dimensions)
    group_count = max(1, math.ceil(query_count / group_rows))
    shard_count = max(1, math.ceil(candidate_count / shard_rows))

    def search_shard(group: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [np.zeros((3, 0), np.int64)]
        if len(shard):
            index = BlockIndex(shard["id"].to_numpy(), _to_matrix(shard, dimensions))
            for start in range(0, len(group), _QUERY_BATCH_SIZE):
                batch = group.slice(start, _QUERY_BATCH_SIZE)
                query_ids = batch["id"].to_numpy()
                excluded_ids = query_ids if skip_own_id else None
                rows, ids, scores = index.search(
                    _to_matrix(batch, dimensions), k, excluded_ids
                )
                hits.append(np.stack([query_ids[rows], ids, scores]))
        return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])

    hits = (
        _partition_and_replicate(queries, "group", group_count, "shard", shard_count)
        .groupBy("group", "shard")
        .cogroup(
            _partition_and_replicate(
                candidates, "shard", shard_count, "group", group_count
            ).groupBy("group", "shard")
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    top_hits = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")
