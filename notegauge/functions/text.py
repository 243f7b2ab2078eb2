"""Text metrics and parsing for note bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

# Matches a wiki link and captures its target: the text before any '|display text' or '#heading'.
_WIKI_LINK = r"\[\[([^\[\]\r\n|#]*+)[^\[\]\r\n]*+\]\]"


def has_text(body: Column) -> Column:
    """Check that the body is neither null (unreadable file) nor empty."""
    return body.isNotNull() & (body != "")


def word_count(body: Column) -> Column:
    """Count words as the number of spaces plus one; newlines and tabs are not separators."""
    return octet_length(body) - octet_length(replace(body, lit(" "), lit(""))) + 1


def lines(body: Column) -> Column:
    """Split the body into lines on CRLF, CR or LF."""
    # Splitting on a single literal character bypasses the regex engine, and few notes contain a CR.
    normalized = when(
        body.contains("\r"), regexp_replace(body, r"\r\n?", "\n")
    ).otherwise(body)
    return split(normalized, "\n")


def link_targets(body: Column) -> Column:
    """Extract the lowercased, non-empty targets of all wiki links, including duplicates."""
    raw_targets = regexp_extract_all(body, lit(_WIKI_LINK), 1)
    return array_remove(transform(raw_targets, lambda target: lower(trim(target))), "")


def visible_word_count(body: Column) -> Column:
    """Count words delimited by any whitespace, including Unicode separators."""
    return regexp_count(body, lit(r"[^\s\p{Z}]+"))
