"""Predict a type for unlabeled notes.

The model is complement naive Bayes (Rennie et al., 2003), which is robust to class imbalance: a
note is assigned the type whose complement gives its words the lowest likelihood. Training is an
aggregation and prediction is a join, so the vocabulary size does not need to be capped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    log,
    map_from_entries,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from notegauge.functions.tags import type_array
from notegauge.learning.corpus import SENTINEL_WORD, modified_before, explode_note_words
from notegauge.operators.skew import join_splittable
from notegauge.sources.scratch import materialize_with_metric

# Weights are fixed-point integers, so sums are order-independent and predictions deterministic.
_SCALE = 1_000_000


def _fit_word_weights(training_df: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the types, most frequent first, and each ``word`` with its per-type ``weights``."""
    type_note_count = when(
        col("word") == SENTINEL_WORD, struct(-col("count"), "note_type")
    )
    counts, type_totals = materialize_with_metric(
        explode_note_words(training_df).groupBy("word", "note_type").count(),
        sort_array(collect_list(type_note_count)),
    )
    types = [note_type for _, note_type in type_totals]
    word_counts = counts.groupBy("word").agg(
        F.sum("count").alias("notes"),
        map_from_entries(collect_list(struct("note_type", "count"))).alias("by_type"),
    )
    # Count the notes of other types that contain the word. Add-one smoothing prevents a zero count
    # from deciding the prediction on its own.
    complement_counts = [
        col("notes") - zeroifnull(col("by_type")[name]) + 1 for name in types
    ]
    vocabulary, totals = materialize_with_metric(
        word_counts.filter(col("word") != SENTINEL_WORD),
        array(*map(F.sum, complement_counts), F.count("*")),
    )
    weights = [
        log(lit(total) / count) * _SCALE
        for total, count in zip(totals, complement_counts)
    ]
    return types, vocabulary.select(
        "word", array(weights).cast("array<long>").alias("weights")
    )


def predict_types(corpus: DataFrame, train_before: date) -> DataFrame:
    """Train on labeled notes modified before ``train_before`` and predict a type for the rest.

    Later labeled notes keep their ``actual_type`` alongside the prediction and serve as a holdout
    set. Notes with no in-vocabulary words fall back to the most frequent type.
    """
    is_training = col("note_type").isNotNull() & modified_before(train_before)
    types, word_weights = _fit_word_weights(corpus.filter(is_training))
    scoring_df = explode_note_words(corpus.filter(~is_training)).withColumnRenamed(
        "note_type", "actual_type"
    )
    scores = array(*(F.sum(get("weights", i)) for i in range(len(types)))).cast(
        "array<long>"
    )
    best_index = coalesce(array_position(scores, array_max(scores)) - 1, lit(0)).cast(
        "int"
    )
    return (
        join_splittable(scoring_df, word_weights, ["word"], "left")
        .groupBy("file_path", "collection_id", "actual_type")
        .agg(get(type_array(types), best_index).alias("predicted_type"))
    )
