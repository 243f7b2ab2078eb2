"""Breakdowns of a collection's notes by type within a tag, nested tag, subfolder and age."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_remove,
    array_size,
    array_union,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    datediff,
    explode,
    flatten,
    length,
    lit,
    regexp_extract,
    rtrim,
    sequence,
    split,
    substr,
    to_date,
    transform,
    trim,
    try_divide,
    when,
)

from notegauge.functions import paths
from notegauge.operators.reports import (
    labelled_types,
    page_totals,
    tag_occurrences,
    with_reading_hours,
)
from notegauge.operators.skew import join_salted
from notegauge.settings import WORDS_PER_MINUTE

# Age buckets and their maximum days since the last save. Notes beyond the last bucket are 'older'.
_AGE_BANDS = {"week": 7, "month": 30, "quarter": 90, "year": 365}


def tag_type_breakdown(
    metrics: DataFrame, words_per_minute: int = WORDS_PER_MINUTE
) -> DataFrame:
    """Aggregate pages and hours by tag and note type, with each type's share of the tag's words."""
    keys = ["collection_id", "tag", "note_type"]
    totals = tag_occurrences(labelled_types(metrics)).groupBy(keys).agg(*page_totals())
    tag_words = F.sum("total_words").over(Window.partitionBy("collection_id", "tag"))
    return with_reading_hours(totals, words_per_minute).select(
        *keys,
        "total_pages",
        "reading_hours",
        try_divide("total_words", tag_words).alias("word_share"),
    )


def _tag_depth(tag: Column) -> Column:
    return array_size(split(tag, "/"))


def _tag_prefixes(tag: Column) -> Column:
    """Return all prefixes of a nested tag: 'a/b/c' gives 'a', 'a/b' and 'a/b/c'."""
    return transform(
        sequence(lit(1), _tag_depth(tag)),
        lambda depth: call_function("substring_index", tag, lit("/"), depth),
    )


def nested_tag_rollup(
    summaries: DataFrame, words_per_minute: int = WORDS_PER_MINUTE
) -> DataFrame:
    """Roll up notes and hours to every level of nested tags, counting a note once per branch."""
    branches = array_remove(
        array_distinct(flatten(transform("tags", _tag_prefixes))), ""
    )
    branch = col("branch")
    totals = (
        summaries.withColumn("branch", explode(branches))
        .groupBy("collection_id", "branch")
        .agg(
            count_if(array_contains("tags", branch)).alias("direct_notes"),
            *page_totals(),
        )
    )
    return with_reading_hours(totals, words_per_minute).select(
        "collection_id",
        "branch",
        _tag_depth(branch).alias("depth"),
        "direct_notes",
        col("total_pages").alias("notes"),
        "reading_hours",
    )


def subfolder_hours(
    notes: DataFrame, folders: DataFrame, words_per_minute: int = WORDS_PER_MINUTE
) -> DataFrame:
    """Roll up notes and hours for every subfolder of a collection, including its descendants.

    ``subfolder`` is encoded as in the file table and is relative to the collection root, which is
    itself '/'. If the root is unknown or does not contain the note, the full path is used.
    """
    parent = regexp_extract("file_path", "(?s)^.*/", 0).alias("parent")
    by_parent = notes.groupBy("collection_id", parent).agg(*page_totals())
    root = concat(paths.encode_path(rtrim("root_path", lit("/"))), lit("/"))
    root_length = when(col("parent").startswith(root), length(root)).otherwise(0)
    relative_path = trim(substr("parent", root_length + 1), lit("/"))
    branch = col("branch")
    direct_notes = when(branch == col("own"), col("total_pages")).otherwise(0)
    totals = (
        join_salted(
            by_parent, folders, ["collection_id"], spread_by="parent", how="left"
        )
        .withColumn("own", relative_path)
        .withColumn(
            "branch", explode(array_union(lit([""]), _tag_prefixes(col("own"))))
        )
        .groupBy("collection_id", "branch")
        .agg(
            F.sum(direct_notes).alias("direct_notes"),
            F.sum("total_pages").alias("notes"),
            F.sum("total_words").alias("total_words"),
        )
    )
    return with_reading_hours(totals, words_per_minute).select(
        "collection_id",
        concat(lit("/"), branch).alias("subfolder"),
        when(branch == "", 0).otherwise(_tag_depth(branch)).alias("depth"),
        "direct_notes",
        "notes",
        "reading_hours",
    )


def hours_by_age(
    notes: DataFrame, run_date: date, words_per_minute: int = WORDS_PER_MINUTE
) -> DataFrame:
    """Aggregate notes and hours by time since the last save, with each bucket's word share."""
    age = datediff(lit(run_date), to_date("modified_at"))
    bucket_cases = [
        when(age <= max_days, name) for name, max_days in _AGE_BANDS.items()
    ]
    age_bucket = coalesce(*bucket_cases, lit("older")).alias("saved_within")
    totals = notes.groupBy("collection_id", age_bucket).agg(*page_totals())
    collection_words = F.sum("total_words").over(Window.partitionBy("collection_id"))
    return with_reading_hours(totals, words_per_minute).select(
        "collection_id",
        "saved_within",
        col("total_pages").alias("notes"),
        "reading_hours",
        (col("total_words") / collection_words).alias("word_share"),
    )
