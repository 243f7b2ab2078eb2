"""Each note's most similar notes by the Jaccard index of their tags, found exactly.

The search runs on distinct tag sets, each represented by just enough of its notes.

* Two sets of up to twelve tags meet under the subset that they share. Of the sets containing a
  subset the smallest are the most similar, so a few per subset give the exact result.
* A larger set has too many subsets. Two similar sets share one of the rarest tags of each (prefix
  filtering; Chaudhuri, Ganti and Kaushik, 2006), so it is scored against all sets under those tags,
  or against its whole collection where that is less work. This happens in bounded tiles, which
  report only each set's best partners. The work is quadratic where even the rarest tags are common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    bit_count,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    get,
    getbit,
    greatest,
    inline,
    lit,
    md5,
    posexplode,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
)

from notegauge.operators.skew import join_splittable, top_n_per_group
from notegauge.operators.tiles import (
    jaccard_matrix,
    slice_buckets,
    tiles_of,
    unpack_tiles,
)
from notegauge.sources.parquet import repartition_small_scan
from notegauge.sources.scratch import materialize
from notegauge.workers import ship_library

# The largest set that is searched by its subsets.
_SMALL_SET = 12

# A side of a tile holds about so many sets, or fewer with about so many tags.
_SLICE_SETS, _SLICE_TAGS = 1 << 10, 1 << 15

# Sending a set to a bucket is reckoned as so many comparisons. It steers only the cost.
_COPY_COST = 256

_PAIR_KEYS = ["set_id", "other_id"]


def _jaccard(shared: Column, size: Column, other_size: Column) -> Column:
    return shared / (size + other_size - shared)


def _similar_by_subset(
    sets: DataFrame, wanted: int, min_similarity: float
) -> DataFrame:
    """For each small set, candidates that include its ``wanted`` nearest small sets.

    The ``similarity`` is that of sharing just the subset under which two sets met. If they share
    more, either they meet there too or ``wanted`` better sets do, so the best values are exact.
    """
    size, mask = col("size"), col("mask")
    chosen = [
        when(getbit(mask, lit(n)) == 1, get("tags", n)) for n in range(_SMALL_SET)
    ]
    key = ["subset", "shared", "collection_id"]
    subsets = (
        repartition_small_scan(sets.filter(size <= _SMALL_SET))
        .withColumn(
            "mask", explode(sequence(lit(1), F.pow(lit(2), size).cast("int") - 1))
        )
        .withColumns({"subset": concat_ws("\n", *chosen), "shared": bit_count(mask)})
        .filter(col("shared") / size >= min_similarity)
        .select(*key, "set_id", "size")
    )
    others = subsets.toDF(*key, "other_id", "other_size")
    smallest = top_n_per_group(others, key, ["other_size", "other_id"], wanted)
    similarity = _jaccard(col("shared"), size, col("other_size")).alias("similarity")
    # The planner sizes the subsets like the sets they come from, and would broadcast far too much.
    return join_splittable(subsets.hint("merge"), smallest, key).select(
        *_PAIR_KEYS, similarity
    )


def _assign_buckets(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Buckets of sets, such that a large set shares one with every set that is similar to it."""
    size = col("size")
    key = ["collection_id", "tag"]
    with_large = sets.filter(size > _SMALL_SET).select("collection_id").distinct()
    fairly_large = sets.filter(size / (_SMALL_SET + 1) >= min_similarity)
    tags = join_splittable(
        fairly_large, with_large, ["collection_id"], "left_semi"
    ).select("collection_id", "set_id", "size", explode("tags").alias("tag"))
    rarest = materialize(
        join_splittable(tags, tags.groupBy(key).count(), key)
        .groupBy("collection_id", "set_id", "size")
        .agg(sort_array(collect_list(struct("count", "tag")))["tag"].alias("tags"))
        .select(
            "collection_id", "set_id", "size", posexplode("tags").alias("place", "tag")
        )
        .filter((size - col("place")) / size >= min_similarity)
        .withColumn("probes", size > _SMALL_SET)
    )
    once = col("place") == 0
    by_tag = col("by_tag")
    cost = (count("*") * (count_if("probes") + _COPY_COST).cast("double")).alias("cost")
    costs = (
        rarest.groupBy(key)
        .agg(cost)
        .groupBy("collection_id")
        .agg(F.sum("cost").alias("cost_by_tag"))
        .join(rarest.filter(once).groupBy("collection_id").agg(cost), "collection_id")
        .select("collection_id", (col("cost_by_tag") < col("cost")).alias("by_tag"))
    )
    bucket = struct(
        "collection_id", when(by_tag, col("tag")).otherwise("").alias("tag")
    )
    return materialize(
        join_splittable(rarest, costs, ["collection_id"])
        .filter(by_tag | once)
        .select(bucket.alias("bucket"), col("set_id").alias("node"), "size", "probes")
    )


def _top_matches_per_tile(
    tiles: pa.ListArray, wanted: int, min_similarity: float
) -> pa.RecordBatch:
    """The ``wanted`` best partners of each set in each tile; of equal ones, the smallest ids."""
    ids, tags, bounds = unpack_tiles(tiles)
    ranks = pc.rank(ids).to_numpy()

    def best(
        scores: np.ndarray, first_row: int, first_column: int
    ) -> tuple[np.ndarray, ...]:
        rows, columns = (scores >= min_similarity).nonzero()
        values = scores[rows, columns]
        order = np.lexsort((ranks[first_column + columns], -values, rows))
        kept = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < wanted]
        return first_row + rows[kept], first_column + columns[kept], values[kept]

    found = []
    for start, middle, end in bounds:
        left = tags[start:middle]
        if end > middle:
            scores = jaccard_matrix(left, tags[middle:end])
            found += [best(scores, start, middle), best(scores.T, middle, start)]
        else:
            found.append(best(jaccard_matrix(left, left), start, start))
    own, other, similarity = map(np.concatenate, zip(*found))
    return pa.record_batch(
        [ids.take(own), ids.take(other), similarity], [*_PAIR_KEYS, "similarity"]
    )


def _similar_by_tile(sets: DataFrame, wanted: int, min_similarity: float) -> DataFrame:
    """The ``wanted`` nearest sets of each large set, and the nearest large ones of the others."""
    ship_library(sets.sparkSession)
    members = _assign_buckets(sets, min_similarity)
    nodes = sets.select(col("set_id").alias("node"), col("tags").alias("data"))
    weight = greatest("size", lit(_SLICE_TAGS // _SLICE_SETS))
    sliced = slice_buckets(members, _SLICE_TAGS, weight).join(nodes, "node")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield _top_matches_per_tile(batch["slices"], wanted, min_similarity)

    id_type = sets.schema["set_id"].dataType.simpleString()
    schema = f"set_id {id_type}, other_id {id_type}, similarity double"
    met = tiles_of(sliced).mapInArrow(score, schema).distinct()
    return top_n_per_group(
        met, ["set_id"], [desc("similarity"), "other_id"], wanted
    ).drop("place")


def candidate_pairs(sets: DataFrame, wanted: int, min_similarity: float) -> DataFrame:
    """All meetings of two sets, each set with itself included, and their ``similarity``."""
    return (
        sets.select(
            "set_id", col("set_id").alias("other_id"), lit(1.0).alias("similarity")
        )
        .unionByName(_similar_by_subset(sets, wanted, min_similarity))
        .unionByName(_similar_by_tile(sets, wanted, min_similarity))
    )


def _nearest_sets(sets: DataFrame, wanted: int, min_similarity: float) -> DataFrame:
    """The ``wanted`` most similar partners of each set; a pair counts with its highest value."""
    distinct = (
        candidate_pairs(sets, wanted, min_similarity)
        .filter(col("similarity") >= min_similarity)
        .groupBy(_PAIR_KEYS)
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_n_per_group(
        distinct, ["set_id"], [desc("similarity"), "other_id"], wanted
    ).drop("place")


def related_notes(
    summaries: DataFrame, limit: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Up to ``limit`` other notes of the collection with the most similar tags, for every note."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must lie above 0 and at most at 1")
    # A note finds itself among its nearest, so one more is looked for throughout.
    wanted = limit + 1
    tag_set = ["collection_id", "tags"]
    notes = materialize(
        summaries.select("collection_id", "file_path", sort_array("tags").alias("tags"))
    ).filter(array_size("tags") > 0)
    sets = materialize(
        top_n_per_group(notes, tag_set, ["file_path"], wanted)
        .groupBy(tag_set)
        .agg(collect_list("file_path").alias("paths"))
        .withColumn("set_id", unhex(md5(array_min("paths"))))
        .withColumn("size", array_size("tags"))
    )
    paths = sets.select(col("set_id").alias("other_id"), "paths")
    offer = struct("similarity", "related_path")
    offers = (
        join_splittable(
            _nearest_sets(sets, wanted, min_similarity), paths, ["other_id"]
        )
        .withColumn("related_path", explode("paths"))
        .groupBy("set_id")
        .agg(
            F.slice(sort_array(collect_list(offer), asc=False), 1, wanted).alias(
                "offers"
            )
        )
        .join(sets, "set_id")
        .select(*tag_set, "offers")
    )
    others = F.filter(
        "offers", lambda offered: offered["related_path"] != col("file_path")
    )
    return (
        join_splittable(notes, offers, tag_set)
        .select("collection_id", "file_path", inline(F.slice(others, 1, limit)))
        .select("collection_id", "file_path", "related_path", "similarity")
    )
