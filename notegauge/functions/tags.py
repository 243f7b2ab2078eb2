"""Parsing of tag lines such as ``- Tags:: #📚Books, [[Some topic]], #other``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    array_size,
    coalesce,
    get,
    lit,
    lower,
    regexp_replace,
    split,
    split_part,
    transform,
    trim,
    when,
)

from notegauge.functions.text import lines

# Tag line syntax: line marker, field delimiter, tag separator and tag markup.
# The separator only matches from the start of a whitespace run, to avoid rescanning long runs.
TAG_LINE_MARKER = " Tags::"
FIELD_DELIMITER = "::"
_TAG_SEPARATOR = r"(?<!\s)\s*,\s*(?=\[\[|#)"
_TAG_MARKUP = r"\[\[|\]\]|#"
_FINAL_PUNCTUATION = r"[.,]\z"


def is_tag_line(line: Column) -> Column:
    """Check whether the line contains ' Tags::' (case-sensitive, leading space required)."""
    # Check the delimiter first: the marker starts with a space, so searching prose for it is slow.
    return line.contains(FIELD_DELIMITER) & line.contains(TAG_LINE_MARKER)


def resembles_tag_line(line: Column) -> Column:
    """Check whether the line is a tag line or looks like a malformed one."""
    return line.contains(":") & line.rlike("(?i)tags:")


def tag_lines(body: Column) -> Column:
    """Return all tag lines in a note body, in order."""
    return F.filter(lines(body), is_tag_line)


def clean_tag(tag: Column) -> Column:
    """Remove link and hash markup, trim spaces, then strip one trailing dot or comma.

    Not idempotent, as each call strips only one punctuation mark: 'c..' becomes 'c.', then 'c'.
    """
    return regexp_replace(
        trim(regexp_replace(tag, _TAG_MARKUP, "")), _FINAL_PUNCTUATION, ""
    )


def clean_stored_tag(tag: Column) -> Column:
    """Apply ``clean_tag`` only where needed; several times faster when most tags are clean."""
    needs_cleaning = (
        tag.contains("[[")
        | tag.contains("]]")
        | tag.contains("#")
        | tag.startswith(" ")
        | tag.endswith(" ")
        | tag.endswith(".")
        | tag.endswith(",")
    )
    return when(needs_cleaning, clean_tag(tag)).otherwise(tag)


def parse_tag_line(line: Column) -> Column:
    """Parse a tag line into cleaned tags, preserving note types, duplicates and empty strings."""
    tag_list = split_part(line, lit(FIELD_DELIMITER), lit(2))
    return transform(split(tag_list, _TAG_SEPARATOR), clean_tag)


def type_array(note_types: Sequence[str]) -> Column:
    """Return the note types as an array literal."""
    return lit(list(note_types)).cast("array<string>")


def extract_note_types(tags: Column, note_types: Sequence[str]) -> Column:
    """Return the distinct note types in ``tags``, highest priority first."""
    return array_intersect(type_array(note_types), tags)


def highest_priority_type(tags: Column, note_types: Sequence[str]) -> Column:
    """Return the highest-priority note type in ``tags``, or null if there is none."""
    return get(extract_note_types(tags, note_types), 0)


def extract_non_type_tags(tags: Column, note_types: Sequence[str]) -> Column:
    """Return the tags that are not note types, in order and with exact duplicates removed."""
    return array_except(tags, type_array(note_types))


def tag_set(tags: Column) -> Column:
    """Lowercase and deduplicate the tags, dropping empty strings."""
    return array_remove(array_distinct(transform(tags, lambda tag: lower(tag))), "")


def tag_entries(tags: Column) -> Column:
    """Return the size of a tag array, or 0 if it is null (the note has no tag line)."""
    return coalesce(array_size(tags), lit(0))
