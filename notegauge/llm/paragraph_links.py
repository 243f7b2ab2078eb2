"""Exact Jaccard verification of candidate paragraphs that collide in a MinHash band.

Only connected components matter, so a bucket does not need an all-pairs comparison. Its members are
joined to one representative, the hub, and those that match it are already connected. This resolves
a cluster of near-duplicates in linear time. Unmatched members are then compared with their whole
bucket in bounded-size tiles.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    count,
    explode,
    first,
    isnull,
    lit,
    size,
    struct,
    when,
)

from notegauge.llm.tiles import jaccard_matrix, slice_buckets, tile_links
from notegauge.operators.skew import join_splittable
from notegauge.sources.scratch import discard_materialized, materialize

SLICE_WORDS = 1 << 15

# Up to this bucket size, pairwise comparison is cheaper than counting shingle frequencies.
_SMALL_BUCKET = 64


def _similarity_mask(
    left: pa.ListArray, right: pa.ListArray, similarity: float
) -> np.ndarray:
    return jaccard_matrix(left, right) >= similarity


def find_hub_matches(
    members: DataFrame, shingles: DataFrame, similarity: float
) -> DataFrame:
    """Return the (``hub``, ``node``) pairs that meet the Jaccard similarity threshold."""
    pairs = members.filter(col("node") != col("hub")).select("hub", "node").distinct()
    hub_shingles = shingles.select(
        col("node").alias("hub"), col("data").alias("hub_data")
    )
    overlap = size(array_intersect("data", "hub_data"))
    return (
        join_splittable(
            join_splittable(pairs, shingles, ["node"]), hub_shingles, ["hub"]
        )
        .filter(overlap / (size("data") + size("hub_data") - overlap) >= similarity)
        .select("hub", "node")
    )


def _find_unmatchable_nodes(
    members: DataFrame, shingles: DataFrame, similarity: float
) -> DataFrame:
    """Return the nodes in large buckets that have too many unique shingles to match another node.

    This prunes paragraphs that share a bucket only because they contain a widely quoted passage.
    Shingles that a member shares with its hub are counted only for the hub, so hubs are never pruned.
    """
    is_hub = F.max(col("node") == col("hub")).alias("is_hub")
    node_shingles = (
        members.groupBy("node")
        .agg(F.min("hub").alias("hub"), is_hub)
        .join(shingles, "node")
    )
    hub_shingles = (
        node_shingles.filter("is_hub").select("node", "data").toDF("hub", "hub_data")
    )
    shingles_to_count = when(col("is_hub"), col("data")).otherwise(
        array_except("data", "hub_data")
    )
    node_info = struct("node", size("data").alias("size"), "is_hub")
    return (
        join_splittable(node_shingles, hub_shingles, ["hub"])
        .select(node_info.alias("set"), explode(shingles_to_count))
        .groupBy("col")
        .agg(count("*").alias("uses"), first("set").alias("set"))
        .filter((col("uses") == 1) & ~col("set.is_hub"))
        .groupBy("set")
        .count()
        .filter((col("set.size") - col("count")) / col("set.size") < similarity)
        .select("set.node")
    )


def link_similar_paragraphs(
    members: DataFrame,
    shingles: DataFrame,
    similarity: float,
    slice_words: int = SLICE_WORDS,
) -> DataFrame:
    """Return (``source``, ``target``) edges connecting all candidates that meet ``similarity``.

    ``members`` has one row per ``node`` and ``bucket``, with the node's ``words`` and the bucket's
    ``hub`` and ``size``. ``shingles`` holds each node's set of shingle hashes in ``data``.
    """
    hub_matches = materialize(find_hub_matches(members, shingles, similarity))
    # Buckets of two are fully covered by the hub comparison.
    members = members.filter(col("size") > 2)
    is_large_bucket = col("size") > _SMALL_BUCKET
    large_buckets = materialize(members.filter(is_large_bucket))
    candidates = materialize(
        large_buckets.join(
            _find_unmatchable_nodes(large_buckets, shingles, similarity),
            "node",
            "left_anti",
        )
        .unionByName(members.filter(~is_large_bucket))
        .join(hub_matches.withColumn("matched", lit(True)), ["hub", "node"], "left")
        .withColumn("probes", isnull("matched") & (col("node") != col("hub")))
        .select("bucket", "node", "words", "probes")
    )
    discard_materialized(large_buckets)
    bucket_slices = slice_buckets(candidates, slice_words, col("words")).join(
        shingles, "node"
    )
    tile_matches = tile_links(
        bucket_slices, partial(_similarity_mask, similarity=similarity)
    )
    return hub_matches.toDF("source", "target").unionByName(tile_matches)
