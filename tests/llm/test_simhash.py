"""Test SimHash clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import string
from itertools import combinations

import pytest
from pyspark.sql.functions import col, countDistinct, count_if, lit, xxhash64
from xxhash import xxh64_intdigest

from notegauge.llm import simhash
from notegauge.llm.tiles import slice_buckets, tile_links
from notegauge.sources.scratch import materialize
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    find_connected_components,
    words_in,
)


def plain_fingerprint(text: str | None) -> int:
    lowercase_text = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = words_in(lowercase_text)
    shingles = [
        " ".join(words[k : k + 3]) for k in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_brute_force(fingerprints: dict, max_distance: int = 3) -> dict:
    edges = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count()
        <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def test_fingerprints_and_components_match_brute_force(spark):
    base_text = prose(1, 900)
    variants = [f"{base_text} {prose(seed, seed)}" for seed in range(2, 40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        base_text,
        base_text.upper(),
        "a b c d",
        *(prose(k, 50) for k in range(50, 70)),
    ]
    actual = collect_by_doc_id(
        simhash.near_duplicates(documents(spark, enumerate(texts))),
        "fingerprint",
        "component_id",
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    component_ids = cluster_brute_force(fingerprints)
    assert {
        k: (fingerprint % 2**64, component_id)
        for k, (fingerprint, component_id) in actual.items()
    } == {k: (fingerprints[k], component_ids[k]) for k in fingerprints}
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize(
    "distance, slice_rows", [(3, 1024), (3, 4), (1, 1024), (4, 1024)]
)
def test_finds_all_near_duplicates_regardless_of_which_bits_differ(
    spark, distance, slice_rows
):
    rng = random.Random(distance)

    def flip_random_bits(fingerprint: int, n_bits: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(300)]
    fingerprints = {*centres, centres[1] ^ (1 << 63 | 1 << 31)}
    fingerprints |= {
        flip_random_bits(centre, rng.randint(distance, distance + 1))
        for centre in centres
    }
    fingerprints |= {
        flip_random_bits(centres[0], rng.randint(1, 5)) for _ in range(150)
    }
    signed_fingerprints = {value - 2**64 * (value >> 63) for value in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint long"
    )
    labels = simhash.label_fingerprint_components(
        fingerprints_df, distance, slice_rows
    ).collect()
    assert find_connected_components(
        signed_fingerprints, labels
    ) == cluster_brute_force({v: v for v in signed_fingerprints}, distance)


def test_each_fingerprint_probes_two_of_at_most_32_anchor_buckets(spark):
    replicated_df = simhash.replicate_to_anchor_buckets(
        spark.range(500).select(xxhash64("id").alias("fingerprint"))
    )
    counts_df = replicated_df.groupBy("node").agg(
        countDistinct("bucket"), count_if("probes")
    )
    # Each fingerprint half maps to one anchor if it is itself a codeword, and to 16 otherwise.
    assert {tuple(row[1:]) for row in counts_df.collect()} <= {(32, 2), (17, 2), (2, 2)}


def test_skewed_bucket_is_compared_in_small_tiles_without_emitting_all_pairs(spark):
    def match_all_pairs(left, right):
        assert max(len(left), len(right)) < 200
        return left.to_numpy()[:, None] + right.to_numpy() >= 0

    members_df = spark.range(1000).select(
        lit(7).alias("bucket"), col("id").alias("node"), lit(True).alias("probes")
    )
    sliced_df = slice_buckets(members_df, capacity=125).withColumn("data", col("node"))
    edges = tile_links(sliced_df, match_all_pairs).collect()
    assert len(edges) < 8 * 1000
    assert set(find_connected_components(range(1000), edges).values()) == {0}


def test_keeps_one_row_per_component_with_duplicate_rows_and_null_ids(spark):
    text_a, text_b, text_c, text_d = (prose(seed, 300) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (2, text_a.upper()),
        (None, text_a),
        (7, text_b),
        (7, text_b),
    ]
    rows += [(7, text_c), (None, text_d), (None, text_d), (8, None), (9, "")]
    docs = documents(spark, rows)
    actual = simhash.drop_near_duplicates(docs).select("doc_id", "text").collect()
    expected = {
        (2, text_a.upper()),
        (7, text_b),
        (7, text_c),
        (None, text_d),
        (8, None),
    }
    assert len(actual) == 5 and set(map(tuple, actual)) == expected
    component_ids = [
        row.component_id for row in simhash.near_duplicates(docs).collect()
    ]
    assert sorted(component_ids, key=str) == [2, 2, 2, 2, 7, 7, 7, 8, 8, None, None]


def test_drop_near_duplicates_shuffles_text_only_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = materialize(documents(spark, [(seed, prose(seed, 30)) for seed in range(5)]))
    plan = (
        simhash.drop_near_duplicates(docs)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    # One shuffle moves the text; the other two select the keys to keep and join them back.
    assert plan.count("Exchange hashpartitioning") == 3


def test_replicas_of_materialized_fingerprints_are_not_broadcast(spark):
    fingerprints_df = materialize(
        spark.range(500).select(xxhash64("id").alias("fingerprint"))
    )
    assert "Broadcast" not in get_physical_plan(
        slice_buckets(simhash.replicate_to_anchor_buckets(fingerprints_df), 1024)
    )


def test_drop_near_duplicates_does_not_broadcast(spark):
    docs = documents(spark, [(seed, prose(seed, 30)) for seed in range(5)])
    assert "Broadcast" not in get_physical_plan(simhash.drop_near_duplicates(docs))


def test_near_duplicates_does_not_broadcast(spark):
    docs = documents(spark, [(seed, prose(seed, 30)) for seed in range(5)])
    assert "Broadcast" not in get_physical_plan(simhash.near_duplicates(docs))
