"""Tag co-occurrence and frequent itemset mining."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
)

from notegauge.operators.measure import note_tags
from notegauge.operators.skew import join_splittable
from notegauge.sources.scratch import materialize, materialize_with_metric

# Leading tags per block when generating combinations. Each block can run in a separate task.
_BLOCK_SIZE = 16


def _slice_after(array_col: str, position: Column) -> Column:
    return F.slice(array_col, position + 2, array_size(array_col))


def _explode_with_suffixes(
    df: DataFrame, item: Column, scope: Sequence[str]
) -> DataFrame:
    """Explode each distinct tag list into ``item``, its suffix ``later``, and ``weight``.

    Identical lists are deduplicated, with their note count as the weight. Long lists are shuffled
    once per block to spread the combinations of a heavily tagged note across tasks.
    """
    tag_lists = (
        df.groupBy(*scope, "file_path")
        .agg(sort_array(collect_list(item)).alias("items"))
        .filter(array_size("items") > 1)
    )
    offsets = sequence(lit(0), array_size("items") - 2, lit(_BLOCK_SIZE))
    block = F.slice("items", col("offset") + 1, _BLOCK_SIZE)
    return (
        tag_lists.withColumn("offset", explode(offsets))
        .groupBy(*scope, "items", "offset")
        .agg(count("*").alias("weight"))
        .select("*", posexplode(block).alias("position", "item"))
        .withColumn("later", _slice_after("items", col("offset") + col("position")))
        .select(*scope, "item", "later", "weight")
    )


def tag_cooccurrence(summaries: DataFrame, min_notes: int = 2) -> DataFrame:
    """Return tag pairs on at least ``min_notes`` notes of a collection, with their similarity."""
    notes = materialize(summaries.select("collection_id", "file_path", "tags"))
    return count_tag_pairs(notes, ["collection_id"], min_notes)


def count_tag_pairs(
    notes: DataFrame, scope: Sequence[str], min_notes: int = 2
) -> DataFrame:
    """Return tag pairs on at least ``min_notes`` notes per scope, with their Jaccard index.

    Infrequent tags are pruned before pairs are generated. This scans ``notes`` twice, so it should
    be materialized.
    """
    tagged_notes = note_tags(notes)
    tag_counts = (
        tagged_notes.groupBy(*scope, "tag").count().filter(col("count") >= min_notes)
    )
    candidates = join_splittable(tagged_notes, tag_counts, [*scope, "tag"])
    notes_both = col("notes_both")
    notes_a = col("item.count")
    notes_b = col("partner.count")
    return (
        _explode_with_suffixes(candidates, struct("tag", "count"), scope)
        .withColumn("partner", explode("later"))
        .groupBy(*scope, "item", "partner")
        .agg(F.sum("weight").alias("notes_both"))
        .filter(notes_both >= min_notes)
        .select(
            *scope,
            col("item.tag").alias("tag_a"),
            col("partner.tag").alias("tag_b"),
            notes_both,
            notes_a.alias("notes_a"),
            notes_b.alias("notes_b"),
            (notes_both / (notes_a + notes_b - notes_both)).alias("similarity"),
        )
    )


def frequent_tag_sets(
    summaries: DataFrame,
    max_size: int = 4,
    min_notes: int = 3,
    support_divisor: int = 500,
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` tags.

    An itemset is frequent if it appears on at least ``min_notes`` notes and its support among
    tagged notes is at least ``1 / support_divisor``.

    Uses Apriori, extending only frequent itemsets by one tag at a time. MLlib's FP-growth has no
    size limit and would enumerate every subset for a few duplicate notes with dozens of tags.
    """
    if max_size < 2:
        raise ValueError("a tag set has at least two tags")
    notes, tagged_count = materialize_with_metric(
        summaries.select("file_path", "tags"), count_if(array_size("tags") > 0)
    )
    is_frequent = (col("notes") >= min_notes) & (
        col("notes") * support_divisor >= tagged_count
    )
    tagged_notes = note_tags(notes)
    frequent_tags = (
        tagged_notes.groupBy("tag").agg(count("*").alias("notes")).filter(is_frequent)
    )
    candidates = join_splittable(
        tagged_notes, materialize(frequent_tags), ["tag"], "left_semi"
    )
    prefixes = _explode_with_suffixes(candidates, col("tag"), []).select(
        array("item").alias("tag_set"), "later", "weight"
    )
    levels = []
    for _ in range(2, max_size + 1):
        candidate_sets = (
            materialize(prefixes.filter(array_size("later") > 0))
            .select("*", posexplode("later").alias("position", "tag"))
            .select(
                array_append("tag_set", col("tag")).alias("tag_set"),
                _slice_after("later", col("position")).alias("later"),
                "weight",
            )
        )
        set_counts = candidate_sets.groupBy("tag_set").agg(
            F.sum("weight").alias("notes")
        )
        levels.append(materialize(set_counts.filter(is_frequent)))
        prefixes = join_splittable(candidate_sets, levels[-1], ["tag_set"], "left_semi")
    return reduce(DataFrame.unionByName, levels).select(
        "tag_set",
        array_size("tag_set").alias("set_size"),
        "notes",
        try_divide("notes", lit(tagged_count)).alias("support"),
    )
