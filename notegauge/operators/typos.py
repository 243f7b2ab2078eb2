"""Match strings with a Levenshtein distance of 1 without a cross join.

When aligned to the longer length, two such strings share the prefix and suffix around the edit.
Each string is therefore hashed with one segment masked, at every position and for both possible
alignment lengths. Joining on the hashes yields candidate pairs, which are then verified exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

# Maximum segments per string. Up to this length, single-character segments avoid false positives.
# Longer strings use wider segments, which finds the same pairs with fewer hashes.
_SEGMENTS = 64


def _wildcard_hashes(
    df: DataFrame, text: Column, spans: Column, scope: Sequence[str]
) -> DataFrame:
    span, start = col("_span"), col("_start")
    width = ceil(span / _SEGMENTS).cast("int")
    prefix = F.left(text, start)
    suffix = F.right(text, span - start - width)
    return (
        df.withColumn("_span", explode(spans))
        .withColumn("_start", explode(sequence(lit(0), span - 1, width)))
        .withColumn("_gap_hash", xxhash64(*scope, span, start, prefix, suffix))
    )


def _join_one_edit(
    longer: DataFrame, other: DataFrame, column: str, scope: Sequence[str]
) -> DataFrame:
    """Pair rows as structs, where ``longer`` inserts or substitutes one character in ``other``."""
    text, length = col(column), F.length(column)
    record = struct(
        column, *(name for name in longer.columns if name not in (column, *scope))
    )
    join_keys = ["_gap_hash", *scope]
    longer = _wildcard_hashes(longer, text, array(length), scope).select(
        *join_keys, record.alias("longer")
    )
    other = _wildcard_hashes(other, text, array(length, length + 1), scope).select(
        *join_keys, record.alias("other")
    )
    text_a = col("longer")[column]
    text_b = col("other")[column]
    # Force a sort-merge join: the planner uses pre-explode sizes and would broadcast too much data.
    candidates = longer.hint("merge").join(other, join_keys)
    return candidates.filter(
        when(text_a != text_b, levenshtein(text_a, text_b, 1)) == 1
    )


def one_edit_pairs(df: DataFrame, column: str, scope: Sequence[str]) -> DataFrame:
    """Find row pairs that match on ``scope`` and have an edit distance of 1 in ``column``.

    Each pair is returned once, as the structs ``first`` and ``second`` ordered by ``column``.
    Strings must be non-empty.
    """
    first = least("longer", "other")
    second = greatest("longer", "other")
    pairs = _join_one_edit(df, df, column, scope)
    return pairs.select(*scope, first.alias("first"), second.alias("second")).distinct()


def one_edit_matches(
    left: DataFrame, right: DataFrame, column: str, scope: Sequence[str]
) -> DataFrame:
    """Like ``one_edit_pairs``, but match across two DataFrames with the same schema."""
    forward_pairs = _join_one_edit(left, right, column, scope).select(
        *scope, "longer", "other"
    )
    reverse_pairs = _join_one_edit(right, left, column, scope).select(
        *scope, "other", "longer"
    )
    return forward_pairs.union(reverse_pairs).toDF(*scope, "first", "second").distinct()
