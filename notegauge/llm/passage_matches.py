"""Exact Jaccard verification of MinHash buckets that contain a multi-line passage.

Passages within a text overlap, so connected components would chain from duplicate lines into new
ones. A unit is therefore a duplicate only if it directly matches an earlier, non-overlapping unit.
Each bucket's earliest member is its hub, which resolves a cluster of near-duplicates in linear
time. Unmatched members are then compared with their whole bucket in bounded-size tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    col,
    flatten,
    isnull,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from notegauge.llm.paragraph_links import SLICE_WORDS, find_hub_matches
from notegauge.llm.text_units import DedupConfig
from notegauge.llm.tiles import jaccard_matrix, slice_buckets, tiles_of
from notegauge.llm.workers import offsets_from_sizes, ship_library
from notegauge.operators.skew import join_splittable
from notegauge.sources.scratch import discard_materialized, materialize


def position(location_col: str, word_field: str) -> Column:
    """Build a cross-document sort key from a location's ``first_word`` or ``end_word``."""
    return struct(
        col(location_col)["document"].alias("document"),
        col(location_col)[word_field].alias("word"),
    )


def _find_matchable_nodes(
    members: DataFrame, units: DataFrame, similarity: float
) -> DataFrame:
    """Return the nodes with enough shingles recurring among ``members`` to possibly match another.

    This prunes passages that share a large bucket only because they contain a very common line.
    """
    shingles = (
        units.join(members.select("node"), "node", "left_semi")
        .select("node", "place", size("data").alias("size"), posexplode("hashes"))
        .withColumn(
            "spot", xxhash64("place.document", col("place.first_word") + col("pos"))
        )
    )
    recurring_shingles = (
        shingles.groupBy("col")
        .agg((F.min("spot") != F.max("spot")).alias("recurs"))
        .filter("recurs")
    )
    return (
        join_splittable(shingles, recurring_shingles, ["col"], "left_semi")
        .groupBy("node", "size")
        .count()
        .filter(col("count") / col("size") >= similarity)
        .select("node")
    )


def _first_matches_in_tiles(tiles: pa.ListArray, similarity: float) -> pa.RecordBatch:
    """Return each member's first match per tile. Members must be sorted by end position."""
    nodes, shingles, *location_fields = tiles.flatten().flatten()
    documents, starts, ends = (column.to_numpy() for column in location_fields)
    offsets = offsets_from_sizes(tiles.value_lengths().to_numpy()).tolist()
    pairs = [np.zeros((2, 0), np.int64)]
    for tile in map(slice, offsets, offsets[1:]):
        shingle_sets = shingles[tile]
        is_disjoint = (documents[tile, None] != documents[tile]) | (
            starts[tile, None] >= ends[tile]
        )
        matches = np.tril(
            is_disjoint & (jaccard_matrix(shingle_sets, shingle_sets) >= similarity), -1
        )
        matched_rows = np.flatnonzero(matches.any(1))
        pairs.append(
            tile.start + np.stack([matches[matched_rows].argmax(1), matched_rows])
        )
    return pa.record_batch(
        [nodes.take(indices) for indices in np.hstack(pairs)], ["partner", "node"]
    )


def _find_tile_matches(
    bucket_slices: DataFrame, units: DataFrame, similarity: float
) -> DataFrame:
    ship_library(units.sparkSession)
    unit = struct(
        "node", "data", xxhash64("place.document"), "place.first_word", "place.end_word"
    )
    sortable_unit = struct(
        position("place", "end_word"), "place.first_word", unit.alias("unit")
    )
    tiles = tiles_of(
        bucket_slices.join(units.select("node", sortable_unit.alias("data")), "node")
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _first_matches_in_tiles(batch["units"], similarity)

    node_type = units.schema["node"].dataType
    schema = StructType().add("partner", node_type).add("node", node_type)
    sorted_units = sort_array(flatten("slices")["data"])["unit"]
    return tiles.select(sorted_units.alias("units")).mapInArrow(match_batches, schema)


def find_matching_spans(
    members: DataFrame,
    units: DataFrame,
    rule: DedupConfig,
    slice_words: int = SLICE_WORDS,
) -> DataFrame:
    """Return each ``node`` that matches an earlier one, with its ``place`` and the shared ``span``.

    The span is given as word offsets within the node, from the first to the last shingle shared
    with its earliest match. ``members`` has one row per ``node`` and ``bucket``, with the node's
    ``words`` and ``follows_hub`` flag and the bucket's ``hub`` and ``size``. ``units`` holds each
    node's location in ``place``, its ordered shingles in ``hashes`` and its shingle set in ``data``.
    """
    hub_matches = materialize(
        find_hub_matches(members.filter("follows_hub"), units, rule.similarity)
    )
    # Buckets of two are fully covered by the hub comparison.
    members = members.filter(col("size") > 2)
    is_large_bucket = col("size") * rule.min_words > slice_words
    large_buckets = materialize(members.filter(is_large_bucket))
    candidates = materialize(
        large_buckets.join(
            _find_matchable_nodes(large_buckets, units, rule.similarity),
            "node",
            "left_semi",
        )
        .unionByName(members.filter(~is_large_bucket))
        .join(hub_matches.withColumn("matched", lit(True)), ["hub", "node"], "left")
        .withColumn("probes", isnull("matched") & col("follows_hub"))
        .select("bucket", "node", "words", "probes")
    )
    bucket_slices = slice_buckets(candidates, slice_words, col("words"))
    pairs = hub_matches.toDF("partner", "node").union(
        _find_tile_matches(bucket_slices, units, rule.similarity)
    )
    partners = units.withColumnRenamed("node", "partner")
    sort_key = struct(position("place", "end_word"), "place.first_word", "partner")
    earliest_matches = (
        join_splittable(pairs, partners.select("partner", "place"), ["partner"])
        .groupBy("node")
        .agg(F.min(sort_key)["partner"].alias("partner"))
    )

    def count_leading_unmatched(hashes: Column) -> Column:
        return (
            array_position(hashes, array_intersect(hashes, "data")[0]).cast("int") - 1
        )

    word_count = col("place.end_word") - col("place.first_word")
    span = struct(
        count_leading_unmatched(col("hashes")).alias("first"),
        (word_count - count_leading_unmatched(reverse("hashes"))).alias("end"),
    )
    spans = materialize(
        join_splittable(
            earliest_matches, partners.select("partner", "data"), ["partner"]
        )
        .join(units.drop("data"), "node")
        .select("node", "place", span.alias("span"))
    )
    discard_materialized(hub_matches, large_buckets, candidates)
    return spans
