"""Test that raked probabilities and the resulting samples match the target margins."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, pmod, when, xxhash64

from notegauge.llm import mixing
from notegauge.llm.mixing import Margin, calibrate, rake
from tests.llm.corpus import collect_by_doc_id, documents, prose


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where one source has half the rows and language and topic depend on source."""

    def hash_bucket(seed: int, n_buckets: int):
        return pmod(xxhash64(lit(seed), "id"), lit(n_buckets))

    source = greatest(hash_bucket(1, 6) - 2, lit(0))
    return spark.range(60_000).select(
        col("id").alias("doc_id"),
        source.alias("source"),
        when(hash_bucket(2, 9) + source < 6, "en")
        .when(hash_bucket(3, 2) == 0, "de")
        .alias("lang"),
        least(hash_bucket(4, 3) + source % 2, lit(2)).alias("topic"),
        (hash_bucket(5, 100) + 20 * source).alias("n_tokens"),
    )


def shares(df, column: str, weight) -> dict:
    totals = dict(df.groupBy(column).agg(F.sum(col("n_tokens") * weight)).collect())
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def test_expected_and_sampled_shares_match_all_margins(corpus):
    margins = [
        Margin("source", {0: 0.25, 1: 0.25, 2: 0.25, 3: 0.25}),
        Margin("lang", {"en": 0.4, "de": 0.4, None: 0.2}),
        Margin("topic", {0: 0.2, 1: 0.3, 2: 0.5}),
    ]
    calibrated_df = calibrate(corpus, margins, token_share=0.4)
    for margin in margins:
        expected_shares = shares(calibrated_df, margin.column, col("probability"))
        sampled_shares = shares(
            calibrated_df, margin.column, col("sampled").cast("int")
        )
        assert expected_shares == pytest.approx(margin.weights, abs=1e-6)
        assert sampled_shares == pytest.approx(margin.weights, abs=0.015)
    token_share, max_probability = calibrated_df.agg(
        F.sum(col("n_tokens") * col("probability")) / F.sum("n_tokens"),
        F.max("probability"),
    ).first()
    assert token_share == pytest.approx(0.4) and max_probability <= 1


def test_fully_samples_scarce_source_and_excludes_unlisted_sources(corpus):
    calibrated_df = calibrate(corpus, [Margin("source", {0: 1, 1: 9})], token_share=0.3)
    rates = dict(calibrated_df.select("source", "probability").distinct().collect())
    input_shares = shares(calibrated_df, "source", 1)
    assert rates == pytest.approx(
        {0: (0.3 - input_shares[1]) / input_shares[0], 1: 1, 2: 0, 3: 0}
    )


def test_raking_preserves_cell_odds_ratio():
    values = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    rates = rake(np.array([400.0, 100, 100, 100]), values, [np.array([30.0, 30])] * 2)
    assert rates == pytest.approx([0.05, 0.1, 0.1, 0.2])


def test_conflicting_margins_prioritize_first_and_log_warning(spark, caplog):
    docs = documents(spark, [(1, "a" * 50, "en", "x"), (2, "a" * 50, "de", "y")])
    margins = [Margin("source", {"x": 1, "y": 3}), Margin("lang", {"en": 3, "de": 1})]
    calibrated_df = calibrate(docs, margins, 0.4, tokens="n_chars")
    assert collect_by_doc_id(calibrated_df, "probability") == pytest.approx(
        {1: 0.2, 2: 0.6}
    )
    assert "lang is off" in caplog.text


def test_sampling_depends_on_seed_but_not_partitioning(corpus):
    baseline = collect_by_doc_id(calibrate(corpus), "sampled")
    assert collect_by_doc_id(calibrate(corpus.repartition(5)), "sampled") == baseline
    assert collect_by_doc_id(calibrate(corpus, seed=1), "sampled") != baseline


def test_rejects_too_many_cells_before_collecting(corpus, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_CELLS", 100)
    with pytest.raises(ValueError, match="cells"):
        calibrate(corpus, [Margin("doc_id")])


def test_texts_with_similar_vocabulary_share_a_topic(spark):
    subjects = ["gardening", "astronomy", "carpentry", "medicine", "sailing", "history"]
    rows = [(k, f"{prose(k, 20)} {f'{subjects[k % 6]} ' * 12}") for k in range(60)] + [
        (60, None)
    ]
    actual = collect_by_doc_id(
        mixing.with_tokens_and_topic(documents(spark, rows)), "topic", "n_tokens"
    )
    assert actual.pop(60) == (0, 0)
    assert all(actual[k] == (actual[k % 6][0], 32) for k in actual)
    assert len(set(actual.values())) > 2
