"""Detect and mask credentials with a broad regex and a random forest that filters false positives.

Candidate matching, feature extraction, scoring and masking are all column expressions, so a scan is
a single projection with no Python UDFs and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    floor,
    get,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from notegauge.llm.columns import let, text_or_empty, with_struct_fields
from notegauge.llm.forest import Forest
from notegauge.llm.secret_features import CANDIDATE, CONTEXT_CHARS, features_of
from notegauge.sources.scratch import materialize

MASK = "[SECRET]"


def _build_candidate(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    return struct(
        value.alias("value"),
        substring_index(right(before, lit(CONTEXT_CHARS)), "\n", -1).alias("before"),
        substring_index(left(after, lit(CONTEXT_CHARS)), "\n", 1).alias("after"),
        path.alias("path"),
    )


def finding_features() -> Column:
    """Build the feature vector from the ``value``, ``before``, ``after`` and ``path`` columns."""
    return let(
        _build_candidate(*map(text_or_empty, ("value", "before", "after", "path"))),
        features_of,
    )


def train(findings: DataFrame, max_findings: int = 200_000) -> Forest:
    """Fit a random forest to reviewed findings labelled by ``is_secret``; see ``finding_features``.

    Unlabelled rows are ignored and null strings are treated as empty. At most ``max_findings`` rows
    are used, sampled by hash. The model does not depend on the input partitioning.
    """
    training_df = (
        findings.filter(col("is_secret").isNotNull())
        .orderBy(xxhash64("value", "before", "after", "path", "is_secret"))
        .limit(max_findings)
    )
    label = col("is_secret").cast("boolean")
    return Forest.fit(
        materialize(
            training_df.select(
                finding_features().alias("features"), label.alias("label")
            )
        )
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by doubling the stride at each step, as appending would be quadratic."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    exponents = sequence(lit(0), floor(log2(size(numbers) + 1)))
    return aggregate(exponents, numbers, add_shifted)


def _score_candidates(
    values: Column, gaps: Column, path: Column, forest: Forest
) -> Column:
    """Return each value's ``start``, ``end`` and ``score``.

    ``gaps`` holds the unmatched text before, between and after the values.
    """

    def score_values(ends: Column) -> Column:
        def score_value(value: Column, i: Column) -> Column:
            before = concat_ws("", get(values, i - 1), gaps[i])
            features = let(
                _build_candidate(value, before, gaps[i + 1], path), features_of
            )
            return struct(
                (ends[i] - length(value)).alias("start"),
                ends[i].alias("end"),
                forest.score(features).alias("score"),
            )

        return transform(values, score_value)

    lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
    return let(let(lengths, _prefix_sums), score_values)


def _scan(text: Column, path: Column, forest: Forest, threshold: float) -> Column:
    def score_and_mask(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_result(scored: Column) -> Column:
            def mask_segment(gap: Column, i: Column) -> Column:
                is_secret = get(scored, i)["score"] >= threshold
                return concat_ws(
                    "", gap, when(is_secret, MASK).otherwise(get(values, i))
                )

            return struct(
                size(values).alias("n_candidates"),
                F.filter(scored, lambda finding: finding["score"] >= threshold).alias(
                    "secrets"
                ),
                array_join(transform(gaps, mask_segment), "").alias("masked_text"),
            )

        return let(_score_candidates(values, gaps, path, forest), build_result)

    def with_gaps(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, CANDIDATE)).otherwise(array(text))
        return struct(values.alias("values"), gaps.alias("gaps"))

    return let(
        let(regexp_extract_all(text, lit(CANDIDATE), 0), with_gaps), score_and_mask
    )


def scan_secrets(
    docs: DataFrame, forest: Forest, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Scan each document's full text and add ``n_candidates``, ``secrets`` and ``masked_text``.

    A secret is a candidate whose ``score`` is at least ``threshold``. Its ``start`` and ``end`` are
    zero-based character offsets; its value is omitted so that reports cannot leak it. ``path``
    names the column that holds the document's source path.

    A null text or path is treated as empty. Rows are scanned independently, including duplicates.
    Empty input gives empty output. The three output columns overwrite any with the same names.
    """
    return with_struct_fields(
        docs, _scan(text_or_empty("text"), text_or_empty(path), forest, threshold)
    )


def mask_secrets(
    docs: DataFrame, forest: Forest, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Mask the secrets that ``scan_secrets`` detects in ``text``, preserving all rows and nulls."""
    scan_result = _scan(col("text"), text_or_empty(path), forest, threshold)
    return docs.withColumn(
        "text", when(col("text").isNotNull(), scan_result["masked_text"])
    )
