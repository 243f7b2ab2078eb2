"""Corpus preprocessing for the text models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from notegauge.functions.tags import resembles_tag_line
from notegauge.functions.text import lines
from notegauge.operators.measure import note_summaries
from notegauge.settings import NOTE_TYPES
from notegauge.sources.parquet import repartition_small_scan

_WORD = r"[\p{L}\p{M}\p{N}]+"

# Sentinel added to every note's words or tags, so its count equals the number of notes.
# It cannot collide with a real word or tag, as those are never empty.
SENTINEL_WORD = ""


def extract_prose_words(body: Column) -> Column:
    """Extract the distinct lowercased words of the body, skipping lines that resemble tag lines.

    Those lines contain the target labels, so including them would cause label leakage.
    """
    prose = array_join(
        F.filter(lines(body), lambda line: ~resembles_tag_line(line)), "\n"
    )
    return array_distinct(regexp_extract_all(lower(prose), lit(_WORD), 0))


def build_corpus(files: DataFrame, note_types: Sequence[str] = NOTE_TYPES) -> DataFrame:
    """Return ``note_summaries`` with an added ``words`` column.

    Tokenisation runs last, so it is skipped for notes excluded by a filter on type or tags.
    """
    summaries = note_summaries(
        repartition_small_scan(files).withColumn("text", col("body")), note_types
    )
    return summaries.withColumn("words", extract_prose_words(col("text"))).drop("text")


def explode_note_words(corpus: DataFrame) -> DataFrame:
    """Explode the corpus to one row per note and ``word``, including ``SENTINEL_WORD``."""
    return corpus.withColumn(
        "word", explode(array_append("words", SENTINEL_WORD))
    ).drop("words")


def modified_before(cutoff_date: date) -> Column:
    """Check whether a note was last modified before the start of ``cutoff_date``."""
    return col("modified_at") < lit(cutoff_date).cast("timestamp_ntz")
