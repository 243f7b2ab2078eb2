"""Display formatting for metrics, note types and tags in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, length, lit, md5, substring, when

from notegauge.settings import WORDS_PER_MINUTE

# Placeholder labels for a null type and an empty tag, and the maximum untruncated tag length.
NO_TYPE = "No type"
UNTAGGED = "Untagged"
LABEL_LENGTH = 20


def exact_reading_hours(
    word_count: Column, words_per_minute: int = WORDS_PER_MINUTE
) -> Column:
    """Convert a word count to unrounded reading hours."""
    if words_per_minute <= 0:
        raise ValueError(f"words_per_minute must be positive, not {words_per_minute}")
    return word_count / (words_per_minute * 60)


def reading_hours(
    word_count: Column, words_per_minute: int = WORDS_PER_MINUTE
) -> Column:
    """Convert a word count to reading hours, rounded half up to two decimal places."""
    return F.round(exact_reading_hours(word_count, words_per_minute), 2)


def type_label(note_type: Column) -> Column:
    """Return the note type, or a placeholder label if it is null."""
    return coalesce(note_type, lit(NO_TYPE))


def tag_label(tag: Column) -> Column:
    """Format a tag as a bar chart label: truncated if too long, ``UNTAGGED`` if empty."""
    truncated = concat(substring(tag, 1, LABEL_LENGTH), lit("..."))
    return (
        when(tag == "", UNTAGGED)
        .when(length(tag) > LABEL_LENGTH, truncated)
        .otherwise(tag)
    )


def label_color(label: Column) -> Column:
    """Hash a label to a hex colour, so a tag has the same colour across charts and runs."""
    return concat(lit("#"), substring(md5(label), 1, 6))
