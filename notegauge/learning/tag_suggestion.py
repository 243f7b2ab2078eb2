"""Suggest tags from a note's words and its collection.

There are too many tags to train one classifier per tag. The model is instead a table of association
rules, such as '40% of notes with this word have that tag'. It is trained by aggregation and applied
with a join, so it never has to fit on one machine. Each text is read once, for either training or
inference.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    concat,
    desc,
    explode,
    lit,
    sqrt,
    xxhash64,
)

from notegauge.learning.corpus import SENTINEL_WORD, modified_before
from notegauge.operators.skew import join_splittable, top_n_per_group
from notegauge.sources.scratch import materialize, materialize_with_metric

# Minimum support (in notes) and z-score (standard deviations above the expected count) for a rule.
_MIN_NOTES = 3
_SIGNIFICANCE = 4.0
# Pseudocount of notes without the tag, added to every feature to lower the confidence of rare ones.
_CONFIDENCE_SMOOTHING = 3


def _extract_features(notes: DataFrame) -> DataFrame:
    """Return one row per note and feature (``clue``): each word, the collection and the sentinel.

    Features are never displayed, so only their hashes are shuffled.
    """
    base_features = array(
        concat(lit("collection "), "collection_id"), lit(SENTINEL_WORD)
    )
    raw_features = notes.withColumn("clue", explode(concat("words", base_features)))
    return raw_features.withColumn("clue", xxhash64("clue"))


def _learn_rules(
    training: DataFrame, num_fallback_tags: int, min_confidence: float
) -> DataFrame:
    """Learn association rules from a feature (``clue``) to a ``tag``, each with a ``weight``.

    The weight is the squared confidence, so that one strong rule outweighs many weak ones.
    The sentinel feature maps to the ``num_fallback_tags`` most frequent tags, weighted by prior.
    """
    count = col("count")
    sentinel_hash = xxhash64(lit(SENTINEL_WORD))
    is_tag_total = col("clue") == sentinel_hash
    is_feature_total = col("tag") == SENTINEL_WORD
    counts, num_notes = materialize_with_metric(
        _extract_features(training)
        .withColumn("tag", explode(array_append("tags", SENTINEL_WORD)))
        .groupBy("clue", "tag")
        .count()
        .filter((count >= _MIN_NOTES) | is_tag_total),
        coalesce(F.max(count), lit(1)),
    )
    priors = counts.filter(is_tag_total & ~is_feature_total).select(
        "tag", (count / num_notes).alias("share")
    )
    feature_counts = counts.filter(is_feature_total).select("clue", count.alias("seen"))
    confidence = count / (col("seen") + _CONFIDENCE_SMOOTHING)
    expected = col("seen") * col("share")
    candidates = join_splittable(
        counts.filter(~is_tag_total & ~is_feature_total), feature_counts, ["clue"]
    ).filter(confidence >= min_confidence)
    fallback_tags = priors.orderBy(desc("share"), "tag").limit(num_fallback_tags)
    return (
        join_splittable(candidates, priors, ["tag"])
        .filter(count - expected >= _SIGNIFICANCE * sqrt(expected))
        .select("clue", "tag", (confidence * confidence).alias("weight"))
        .union(fallback_tags.select(sentinel_hash, "tag", "share"))
    )


def suggest_tags(
    corpus: DataFrame, train_before: date, limit: int = 3, min_confidence: float = 0.1
) -> DataFrame:
    """Train on tagged notes modified before a cutoff date; suggest ``limit`` tags for all others.

    A tag's score is the total weight of its rules that match the note. Notes without predictive
    features fall back to the most frequent tags.
    """
    is_training = (array_size("tags") > 0) & modified_before(train_before)
    rules = materialize(_learn_rules(corpus.filter(is_training), limit, min_confidence))
    # Paths share a common prefix, so leading the key with a hash makes sorting much faster.
    note_key = ["path_hash", "file_path", "collection_id"]
    unseen = corpus.filter(~is_training).withColumn("path_hash", xxhash64("file_path"))
    features = _extract_features(unseen).select(*note_key, "clue")
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    score = F.sum(col("weight").cast("decimal(8,7)")).alias("score")
    scores = (
        join_splittable(features, rules, ["clue"]).groupBy(*note_key, "tag").agg(score)
    )
    return top_n_per_group(scores, note_key, [desc("score"), "tag"], limit).select(
        "file_path", "place", "collection_id", "tag"
    )
