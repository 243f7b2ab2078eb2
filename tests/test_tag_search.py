"""Tests comparing optimized tag searches with brute-force, all-pairs implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from notegauge.operators.related_notes import candidate_pairs, related_notes
from notegauge.operators.tag_hygiene import typo_pairs
from notegauge.operators.tag_sets import frequent_tag_sets, tag_cooccurrence
from notegauge.queries import library, library_sql
from tests.building import create_df
from tests.comparing import assert_rows_equal, rows_of, run_sql


def create_summaries_df(spark, tag_sets):
    rows = [(1, str(i), list(tags)) for i, tags in enumerate(tag_sets)]
    return create_df(
        spark, rows, "collection_id long, file_path string, tags array<string>"
    )


def assert_top_k_selected(
    selected: list[tuple], candidates: list[tuple], k: int
) -> None:
    def group_similarities_by_note(rows):
        by_note = defaultdict(list)
        for _, path, _, similarity in rows:
            by_note[path].append(similarity)
        return {path: sorted(scores, reverse=True) for path, scores in by_note.items()}

    assert len(set(selected)) == len(selected)
    assert set(selected) <= set(candidates)
    top_k_scores = {
        path: scores[:k]
        for path, scores in group_similarities_by_note(candidates).items()
    }
    assert group_similarities_by_note(selected) == top_k_scores


@pytest.mark.parametrize("data_dir", ["sample_dir", "awkward_dir"])
def test_related_notes_match_exact_top_k(spark, request, data_dir):
    dataset_dir = request.getfixturevalue(data_dir)
    candidates = rows_of(run_sql(library_sql.RELATED_NOTE_CANDIDATES, dataset_dir))
    assert_top_k_selected(
        rows_of(library.related_notes_by_tags(spark, dataset_dir)), candidates, 5
    )


@pytest.mark.parametrize(("limit", "min_similarity"), [(5, 0.5), (2, 0.3), (3, 0.7)])
def test_related_notes_are_exact_for_large_overlapping_tag_sets(
    spark, limit, min_similarity
):
    rng = Random(5)
    template_tags = [f"default{n}" for n in range(8)]
    tag_sets = [
        set(rng.sample("abcdefghijklmn", rng.randrange(13))) for _ in range(400)
    ]
    tag_sets += [{*template_tags, f"own{n}"} for n in range(40)] + [{"a"}] * 30
    candidates = [
        (1, str(i), str(j), len(a & b) / len(a | b))
        for i, a in enumerate(tag_sets)
        for j, b in enumerate(tag_sets)
        if i != j and a & b and len(a & b) / len(a | b) >= min_similarity
    ]
    result_df = related_notes(
        create_summaries_df(spark, tag_sets), limit, min_similarity
    )
    assert_top_k_selected(rows_of(result_df), candidates, limit)


@pytest.mark.parametrize(
    ("sizes", "tags"), [((8,), 40), ((14,), 34), ((9, 13, 16, 20), 36)]
)
def test_related_notes_reach_90_percent_of_optimal_score_with_dense_tags(
    spark, sizes, tags
):
    rng = Random(6)
    tag_sets = [rng.sample(range(tags), rng.choice(sizes)) for _ in range(1500)]
    tag_matrix = np.array(
        [np.isin(range(tags), tag_set) for tag_set in tag_sets], float
    )
    overlap = tag_matrix @ tag_matrix.T
    similarity = overlap / (
        tag_matrix.sum(1) + tag_matrix.sum(1)[:, None] - overlap
    ) - np.eye(len(tag_sets))
    optimal_score = np.sort(similarity * (similarity >= 0.5))[:, -5:].sum()
    selected = rows_of(
        related_notes(
            create_summaries_df(spark, [map(str, tag_set) for tag_set in tag_sets])
        )
    )
    assert all(
        score == similarity[int(path), int(related_path)]
        for _, path, related_path, score in selected
    )
    assert sum(row[-1] for row in selected) >= 0.9 * optimal_score > 0


def assert_top_k_for_first_notes(
    spark, tag_sets: list[list[int]], num_notes: int
) -> None:
    tag_matrix = np.zeros((len(tag_sets), max(map(max, tag_sets)) + 1))
    for note_index, tag_set in enumerate(tag_sets):
        tag_matrix[note_index, tag_set] = 1
    overlap = tag_matrix[:num_notes] @ tag_matrix.T
    similarity = overlap / (
        tag_matrix.sum(1) + tag_matrix[:num_notes].sum(1)[:, None] - overlap
    )
    np.fill_diagonal(similarity, 0)
    optimal_score = np.sort(similarity * (similarity >= 0.5))[:, -5:].sum()
    result_rows = rows_of(
        related_notes(
            create_summaries_df(spark, [map(str, tag_set) for tag_set in tag_sets])
        )
    )
    selected = [row for row in result_rows if int(row[1]) < num_notes]
    assert sum(row[-1] for row in selected) / optimal_score == pytest.approx(1)
    candidates = [
        (1, str(i), str(j), similarity[i, j]) for i, j in np.argwhere(similarity >= 0.5)
    ]
    assert_top_k_selected(selected, candidates, 5)


def test_related_notes_are_exact_for_large_collection_with_many_tags(spark):
    rng = Random(8)
    assert_top_k_for_first_notes(
        spark, [rng.sample(range(70), 24) for _ in range(20_000)], 400
    )


def test_related_notes_are_exact_when_matched_on_rarest_tags(spark):
    rng = Random(8)
    topics = [rng.sample(range(4000), 24) for _ in range(500)]
    tag_sets = [rng.sample(rng.choice(topics), rng.randint(7, 20)) for _ in range(6000)]
    assert_top_k_for_first_notes(spark, tag_sets, 1000)


@pytest.mark.parametrize(("size", "tags"), [(8, 16), (14, 24)])
def test_candidates_per_set_stay_bounded_as_collection_grows(spark, size, tags):
    def get_avg_candidates_per_set(num_sets: int) -> float:
        rng = Random(num_sets)
        rows = [
            (1, n, sorted(map(str, rng.sample(range(tags), size))), size)
            for n in range(num_sets)
        ]
        tag_sets_df = create_df(
            spark, rows, "collection_id long, set_id long, tags array<string>, size int"
        )
        return candidate_pairs(tag_sets_df, 6, 0.5).count() / num_sets

    assert get_avg_candidates_per_set(4000) < 1.5 * get_avg_candidates_per_set(1000)


def is_one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_typos_are_found_in_tags_of_any_length(spark):
    rng, tags = Random(7), set()
    for length in (4, 5, 6, 63, 64, 65, 127, 128, 129, 1000):
        base_tag = "".join(rng.choices("ab🌱", k=length))
        tags.add(base_tag)
        for position in (0, length - 1, length, *rng.sample(range(length), 4)):
            prefix = base_tag[:position]
            suffix = base_tag[position + 1 :]
            tags |= {
                prefix + suffix,
                prefix + "é" + suffix,
                prefix + "a" + base_tag[position:],
            }
    expected = [
        (a, b)
        for a, b in combinations(sorted(tags), 2)
        if min(len(a), len(b)) >= 5
        and abs(len(a) - len(b)) <= 1
        and is_one_edit_apart(a, b)
    ]
    assert_rows_equal(
        typo_pairs(create_summaries_df(spark, [tags])).select("tag_a", "tag_b"),
        expected,
    )


def make_long_tag_lists():
    rng = Random(9)
    tags = [f"t{n:02}" for n in range(60)]
    return [rng.sample(tags, size) for size in (1, 2, 16, 17, 18, 33, 34, 50)]


def test_cooccurrence_counts_all_pairs_in_long_tag_lists(spark):
    counts = Counter(
        pair for tags in make_long_tag_lists() for pair in combinations(sorted(tags), 2)
    )
    result_df = tag_cooccurrence(create_summaries_df(spark, make_long_tag_lists()))
    expected = [
        (*pair, num_notes) for pair, num_notes in counts.items() if num_notes >= 2
    ]
    assert_rows_equal(result_df.select("tag_a", "tag_b", "notes_both"), expected)


def test_frequent_tag_sets_support_threshold_scales_with_note_count(spark):
    tag_lists = make_long_tag_lists() + [["alone"]] * 1992 + [[]] * 50
    counts = Counter(
        subset
        for tags in tag_lists
        for size in (2, 3, 4)
        for subset in combinations(sorted(tags), size)
    )
    expected = [
        (list(subset), len(subset), num_notes, num_notes / 2000)
        for subset, num_notes in counts.items()
        if num_notes >= 4
    ]
    assert {len(row[0]) for row in expected} == {2, 3, 4}
    assert_rows_equal(
        frequent_tag_sets(create_summaries_df(spark, tag_lists)), expected
    )
