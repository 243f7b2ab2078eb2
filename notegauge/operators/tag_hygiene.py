"""Data quality checks for tag lines and tags that distort the reports."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    col,
    count_if,
    desc,
    explode,
    first,
    get,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from notegauge.functions import tags, text
from notegauge.functions.display import label_color, tag_label
from notegauge.operators.measure import is_note, extract_note_tag_tokens, note_tags
from notegauge.operators.reports import tag_occurrences
from notegauge.operators.skew import join_splittable
from notegauge.operators.typos import one_edit_pairs
from notegauge.settings import MIN_TYPO_LENGTH
from notegauge.sources.scratch import materialize


def lint_tag_lines(
    files: DataFrame, note_types: Sequence[str], companion_types: Collection[str]
) -> DataFrame:
    """Return one row per note and violation of the rule 'one tag line naming one type'.

    ``line_count`` is the number of offending lines. ``companion_types`` are allowed to co-occur.
    """

    def has_type_conflict(tokens: Column) -> Column:
        declared_types = tags.extract_note_types(tokens, note_types)
        exclusive_types = array_except(
            declared_types, tags.type_array(list(companion_types))
        )
        return (array_size(declared_types) > 1) & (array_size(exclusive_types) > 0)

    def is_truncated(line: Column) -> Column:
        return array_size(split(line, tags.FIELD_DELIMITER)) > 2

    def is_missing_type(tokens: Column) -> Column:
        return tags.highest_priority_type(tokens, note_types).isNull()

    def size_if_ge(minimum: int, lines: Column) -> Column:
        return when(array_size(lines) >= minimum, array_size(lines))

    line_counts = {
        "no_tag_line": when(array_size("tag_lines") == 0, 0),
        "near_miss": size_if_ge(
            1, F.filter("suspects", lambda line: ~tags.is_tag_line(line))
        ),
        "several_tag_lines": size_if_ge(2, col("tag_lines")),
        "cut_short": size_if_ge(1, F.filter("tag_lines", is_truncated)),
        "empty_tag": size_if_ge(
            1, F.filter("parsed", lambda tokens: array_contains(tokens, ""))
        ),
        "no_type": size_if_ge(1, F.filter("parsed", is_missing_type)),
        "conflicting_types": size_if_ge(1, F.filter("parsed", has_type_conflict)),
    }
    findings = array(
        *(
            struct(lit(issue).alias("issue"), count.alias("line_count"))
            for issue, count in line_counts.items()
        )
    )
    return (
        files.filter(is_note())
        .withColumn(
            "suspects", F.filter(text.lines(col("body")), tags.resembles_tag_line)
        )
        .withColumn("tag_lines", F.filter("suspects", tags.is_tag_line))
        .withColumn("parsed", transform("tag_lines", tags.parse_tag_line))
        .select("collection_id", "file_path", inline(findings))
        .filter(col("line_count").isNotNull())
    )


def case_variants(files: DataFrame, note_types: Sequence[str]) -> DataFrame:
    """List each collection's tag case variants alongside their most frequent spelling."""
    raw_tags = tags.extract_non_type_tags(col("pieces"), note_types)
    spellings = (
        extract_note_tag_tokens(files)
        .select("collection_id", explode(raw_tags).alias("spelling"))
        .groupBy("collection_id", "spelling")
        .agg(F.count("*").alias("notes"))
        .withColumn("tag", lower("spelling"))
    )
    tag_window = (
        Window.partitionBy("collection_id", "tag")
        .orderBy(desc("notes"), "spelling")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        spellings.withColumns(
            {
                "usual_spelling": first("spelling").over(tag_window),
                "spellings": F.count("*").over(tag_window),
            }
        )
        .filter(col("spellings") > 1)
        .select("collection_id", "spelling", "tag", "notes", "usual_spelling")
    )


def typo_pairs(summaries: DataFrame, min_length: int = MIN_TYPO_LENGTH) -> DataFrame:
    """Find tag pairs with a Levenshtein distance of 1 within each collection."""
    tag_counts = materialize(
        note_tags(summaries)
        .filter(length("tag") >= min_length)
        .groupBy("collection_id", "tag")
        .count()
    )
    return one_edit_pairs(tag_counts, "tag", ["collection_id"]).select(
        "collection_id",
        col("first.tag").alias("tag_a"),
        col("second.tag").alias("tag_b"),
        col("first.count").alias("notes_a"),
        col("second.count").alias("notes_b"),
    )


def _normalize_tag(tag: Column) -> Column:
    """Strip non-alphanumeric characters and lowercase the tag; return null if empty."""
    return nullif(lower(regexp_replace(tag, r"[^\p{L}\p{N}]", "")), lit(""))


def misspelt_types(files: DataFrame, note_types: Sequence[str]) -> DataFrame:
    """Find tags that match a note type only after normalizing case, emoji and spacing.

    Types require an exact match, so these tags are counted as topics. ``untyped_notes`` counts the
    affected notes that have no valid type, which the reports show under 'No type'.
    """
    type_keys = array(*(_normalize_tag(lit(name)) for name in note_types)).cast(
        "array<string>"
    )
    position = array_position(type_keys, _normalize_tag(col("spelling"))).cast("int")
    return (
        extract_note_tag_tokens(files)
        .select(
            "collection_id",
            tags.highest_priority_type(col("pieces"), note_types)
            .isNull()
            .alias("is_untyped"),
            explode(tags.extract_non_type_tags(col("pieces"), note_types)).alias(
                "spelling"
            ),
        )
        .withColumn("note_type", get(tags.type_array(note_types), position - 1))
        .filter(col("note_type").isNotNull())
        .groupBy("collection_id", "spelling", "note_type")
        .agg(F.count("*").alias("notes"), count_if("is_untyped").alias("untyped_notes"))
    )


def tag_palette(history: DataFrame) -> DataFrame:
    """Return each historical tag's label, colour and the number of tags sharing that label."""
    labelled_tags = materialize(
        tag_occurrences(history.select("tags"))
        .distinct()
        .withColumn("label", tag_label(col("tag")))
    )
    label_counts = labelled_tags.groupBy("label").agg(
        F.count("*").alias("tags_with_label")
    )
    return join_splittable(labelled_tags, label_counts, ["label"]).select(
        "tag", "label", label_color(col("label")).alias("color"), "tags_with_label"
    )
