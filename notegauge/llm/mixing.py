"""Sample a corpus to target weights by iterative proportional fitting (Deming and Stephan, 1940).

Spark sums token counts per cell, i.e. per combination of source, language and topic. This small
contingency table is raked until it matches all marginal targets, which yields a sampling
probability per cell. Documents are then sampled map-side, so no text is shuffled.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    broadcast,
    col,
    greatest,
    isnull,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from notegauge.llm.columns import let, row_as_struct, with_struct_fields, split_words
from notegauge.sources.scratch import materialize_with_count

# The cell table is raked on the driver and then broadcast, so its size is capped.
MAX_CELLS = 1_000_000

_TOLERANCE = 1e-9
_REPORTED_GAP = 1e-3
_CONTENT_WORD_BYTES = 6

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Margin:
    """Target distribution of sampled tokens over the values of one column.

    If ``weights`` is given, shares are proportional to it and unlisted values are excluded.
    Otherwise the corpus shares are raised to ``exponent``: 1 preserves them, 0 makes them uniform.
    """

    column: str
    weights: Mapping[object, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if not all(0 <= weight < math.inf for weight in (self.weights or {}).values()):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weigh(self, values: Sequence[object], tokens: np.ndarray) -> np.ndarray:
        """Return the relative weight of each value, given its token count in the corpus."""
        if self.weights is None:
            return np.power(
                tokens, self.exponent, out=np.zeros(len(tokens)), where=tokens > 0
            )
        return np.array([self.weights.get(value, 0.0) for value in values], float)


MARGINS = (
    Margin("source", exponent=0),
    Margin("lang", exponent=0.7),
    Margin("topic", exponent=0.8),
)


def with_tokens_and_topic(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add heuristic ``n_tokens`` and ``topic`` columns to a corpus without model-derived ones.

    Each word counts as one token. Longer words are hashed to topics and the most frequent topic is
    assigned, so texts with similar vocabulary share a topic. Ties resolve to the lowest topic
    number, and texts with no such words get topic 0.
    """

    def select_top_topic(votes: Column) -> Column:
        votes_against = array(
            *[size(array_remove(votes, topic)) for topic in range(topics)]
        )
        return let(
            votes_against, lambda counts: array_position(counts, array_min(counts)) - 1
        )

    def build_annotations(words: Column) -> Column:
        content_words = F.filter(
            words, lambda word: octet_length(word) >= _CONTENT_WORD_BYTES
        )
        votes = transform(content_words, lambda word: pmod(F.hash(word), lit(topics)))
        return struct(
            size(words).cast("long").alias("n_tokens"),
            let(votes, select_top_topic).cast("int").alias("topic"),
        )

    return with_struct_fields(docs, let(split_words("text"), build_annotations))


def _allocate_token_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget by weight, capping at the available tokens and redistributing the rest."""
    targets = np.zeros(len(weights))
    has_capacity = (weights > 0) & (available > 0)
    while has_capacity.any():
        requested = weights * (budget - targets.sum()) / weights[has_capacity].sum()
        over_capacity = has_capacity & (requested > available)
        if not over_capacity.any():
            return np.where(has_capacity, requested, targets)
        targets[over_capacity] = available[over_capacity]
        has_capacity &= ~over_capacity
    return targets


def rake(
    tokens: np.ndarray,
    margin_codes: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
) -> np.ndarray:
    """Return each cell's sampling probability: the product of one factor per margin, capped at 1.

    ``margin_codes[m]`` holds each cell's category code in margin ``m``, and ``targets[m]`` holds the
    target token count per category. Iterates until convergence. If the margins conflict, the first
    is matched most closely because it is fitted last.
    """
    log_rates = np.zeros(len(tokens))
    rates = np.ones(len(tokens))
    while True:
        previous_rates = rates
        for codes, target in zip(reversed(margin_codes), reversed(targets)):
            expected = np.bincount(codes, tokens * rates, len(target))
            factors = np.divide(
                target, expected, out=np.sign(target), where=expected > 0
            )
            with np.errstate(divide="ignore"):
                log_rates += np.log(factors)[codes]
            rates = np.exp(np.minimum(log_rates, 0))
        if tokens @ np.abs(rates - previous_rates) <= _TOLERANCE * (tokens @ rates):
            return rates


def _sampling_probabilities(
    cells: pa.Table, margins: Sequence[Margin], token_share: float
) -> np.ndarray:
    tokens = cells["tokens"].to_numpy().astype(float)
    columns = cells["cell"].combine_chunks().flatten()
    encoded = [column.dictionary_encode(null_encoding="encode") for column in columns]
    margin_codes = [column.indices.to_numpy() for column in encoded]
    weights = [
        margin.weigh(column.dictionary.to_pylist(), np.bincount(codes, tokens))
        for margin, column, codes in zip(margins, encoded, margin_codes)
    ]
    budget = token_share * tokens.sum()
    for codes, weight in zip(margin_codes, weights):
        tokens = tokens * (weight[codes] > 0)
    targets = [
        _allocate_token_budget(weight, np.bincount(codes, tokens), budget)
        for codes, weight in zip(margin_codes, weights)
    ]
    rates = rake(tokens, margin_codes, targets)
    for margin, codes, target in zip(margins, margin_codes, targets):
        gap = np.abs(np.bincount(codes, tokens * rates) - target).sum()
        if gap > _REPORTED_GAP * budget:
            _log.warning(
                "the targets conflict: %s is off by %.0f tokens", margin.column, gap
            )
    return rates


def calibrate(
    docs: DataFrame,
    margins: Sequence[Margin] = MARGINS,
    token_share: float = 0.6,
    tokens: str = "n_tokens",
    seed: int = 0,
) -> DataFrame:
    """Add each row's sampling ``probability`` and a boolean ``sampled`` flag.

    In expectation, the sample holds ``token_share`` of all tokens and matches every margin.
    Sampling is without replacement: a category with too few tokens is included in full, and the
    shortfall is redistributed. Conflicting targets are approximated and logged. ``docs`` is read
    twice.

    Null is treated as its own category, and null or negative token counts as 0. Categories with no
    tokens are excluded. Sampling uses a hash of ``doc_id`` and ``seed``, so it is stable across
    retries and duplicate rows get the same result; rows with a null id are hashed by cell and token
    count. Empty input returns an empty result. Both outputs overwrite columns of the same name.
    """
    if not margins or not 0 < token_share <= 1:
        raise ValueError(
            "give at least one margin, and a token_share above 0 and at most 1"
        )
    cell_key = struct(
        *[col(margin.column).alias(f"m{i}") for i, margin in enumerate(margins)]
    )
    keyed_docs = docs.select(
        row_as_struct(docs, "probability", "sampled").alias("row"),
        col("doc_id").alias("id"),
        cell_key.alias("cell"),
        greatest(col(tokens).cast("long"), lit(0)).alias("tokens"),
    )
    cells, num_cells = materialize_with_count(
        keyed_docs.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    )
    if num_cells > MAX_CELLS:
        raise ValueError(
            f"the margins form {num_cells} cells, more than {MAX_CELLS}; use coarser ones"
        )
    cell_table = cells.orderBy("cell").limit(MAX_CELLS).toArrow()
    rates = (
        _sampling_probabilities(cell_table, margins, token_share)
        if num_cells
        else np.zeros(0)
    )
    rates_df = docs.sparkSession.createDataFrame(
        pa.table({"cell": cell_table["cell"], "probability": rates})
    )

    fallback_key = when(isnull("id"), struct("cell", "tokens"))
    uniform_draw = shiftrightunsigned(
        xxhash64(lit(seed), "id", fallback_key), 11
    ) / float(2**53)
    return keyed_docs.join(broadcast(rates_df), "cell", "left").select(
        "row.*", "probability", (uniform_draw < col("probability")).alias("sampled")
    )


def sample_mix(
    docs: DataFrame,
    margins: Sequence[Margin] = MARGINS,
    token_share: float = 0.6,
    seed: int = 0,
) -> DataFrame:
    """Return the original rows sampled by ``calibrate``, using heuristic token counts and topics."""
    required_columns = {"doc_id", "text", *(margin.column for margin in margins)} - {
        "topic"
    }
    annotated = with_tokens_and_topic(
        docs.select(*sorted(required_columns), row_as_struct(docs).alias("given"))
    )
    return (
        calibrate(annotated, margins, token_share, seed=seed)
        .filter("sampled")
        .select("given.*")
    )
