"""Tests that block-max search matches brute force and prunes blocks for clustered vectors."""

from __future__ import annotations

import numpy as np
import pytest

from notegauge.llm.top_k import BlockIndex, quantize, top_k
from tests.comparing import assert_rows_equal, get_physical_plan


def search(spark, vectors, **options):
    candidates_df = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    queries_df = candidates_df.filter("vec_id % 10 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k(queries_df, candidates_df, **options)


@pytest.mark.parametrize(
    "spread, sizes", [(1, {}), (1, {"shard_rows": 40, "group_rows": 9}), (10**8, {})]
)
def test_top_k_matches_brute_force_and_breaks_ties_by_lowest_id(spark, spread, sizes):
    vectors = np.random.default_rng(0).integers(-spread, spread + 1, (403, 4))
    vectors[::3] = vectors[0]
    expected = [
        (query_id, rank, candidate_id, -negated_score)
        for query_id in range(0, 403, 10)
        for rank, (negated_score, candidate_id) in enumerate(
            sorted(
                (-int(v @ vectors[query_id]), k)
                for k, v in enumerate(vectors)
                if k != query_id
            )[:5],
            1,
        )
    ]
    result_df = search(spark, list(enumerate(vectors.tolist())), **sizes)
    assert_rows_equal(result_df, expected)
    assert "Broadcast" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-100, 100, (16, 32))
    vectors = centroids[rng.integers(0, 16, 4000)] + rng.integers(-5, 6, (4000, 32))
    index = BlockIndex(np.arange(4000), vectors)
    _, ids, _ = index.search(vectors[:50], 5)
    expected_ids = np.argsort(-vectors[:50] @ vectors.T, axis=1, kind="stable")[:, :5]
    assert ids.tolist() == expected_ids.ravel().tolist()
    assert index.blocks_scored < 0.2 * 50 * len(index.forward)


def test_ignores_invalid_and_duplicate_rows_and_zero_pads_short_vectors(spark):
    rows = [(0, [2, 3]), (0, [2, 3]), (1, [-1]), (1, [-1]), (2, []), (3, [0, 1, 9])]
    rows += [(None, [9, 9]), (10, None), (20, [1, None]), (4, [2**40, 0])]
    assert_rows_equal(search(spark, rows), [(0, 1, 3, 3), (0, 2, 2, 0), (0, 3, 1, -2)])
    assert_rows_equal(search(spark, rows, k=1, skip_own_id=False), [(0, 1, 0, 13)])
    assert search(spark, []).count() == search(spark, [(0, [1])]).count() == 0


def test_quantize_floors_components_and_maps_non_finite_values_to_null(spark):
    vector = [0.5, -0.001, 0.999, float("nan"), float("-inf"), None]
    df = spark.createDataFrame([(vector,)], "embedding array<float>")
    assert df.select(quantize("embedding")).first()[0] == [
        128,
        -1,
        255,
        None,
        None,
        None,
    ]
