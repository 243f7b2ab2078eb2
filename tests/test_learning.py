"""Tests for the ML models: held-out accuracy, label leakage and insufficient training data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import lit, sort_array

from notegauge.learning import themes
from notegauge.learning.corpus import build_corpus
from notegauge.learning.topics import assign_topics, hours_by_topic
from notegauge.operators.measure import note_summaries
from notegauge.queries import models
from notegauge.sources.dataset import Dataset
from tests.building import (
    ARTICLES,
    BOOKS,
    OLD_TIMESTAMP,
    create_files_df,
    make_tagged_body,
    write_tables,
)
from tests.comparing import assert_rows_equal, rows_of

RECENT_TIMESTAMP = datetime(2024, 1, 1)


def write_notes_dataset(
    folder, old_bodies: list[str], recent_bodies: list[str] = ()
) -> str:
    rows = [(f"/old{n}", 1, body, OLD_TIMESTAMP) for n, body in enumerate(old_bodies)]
    rows += [
        (f"/new{n}", 1, body, RECENT_TIMESTAMP) for n, body in enumerate(recent_bodies)
    ]
    return write_tables(folder, note_files=rows)


def collect_note_summaries(spark, folder):
    return note_summaries(Dataset(spark, folder).files()).collect()


def test_type_prediction_outperforms_majority_class_baseline(spark, sample_dir):
    notes = collect_note_summaries(spark, sample_dir)
    training_notes = [
        note for note in notes if note.note_type and note.modified_at < RECENT_TIMESTAMP
    ]
    ((majority_type, _),) = Counter(
        note.note_type for note in training_notes
    ).most_common(1)
    predictions = models.note_type_prediction(spark, sample_dir).collect()
    assert (
        len({row.file_path for row in predictions})
        == len(predictions)
        == len(notes) - len(training_notes)
    )
    held_out = [row for row in predictions if row.actual_type]
    model_correct = sum(row.predicted_type == row.actual_type for row in held_out)
    baseline_correct = sum(majority_type == row.actual_type for row in held_out)
    assert (model_correct - baseline_correct) / len(held_out) > 0.25


def test_tag_suggestions_outperform_most_frequent_tags_baseline(spark, sample_dir):
    notes = collect_note_summaries(spark, sample_dir)
    training_notes = [
        note for note in notes if note.tags and note.modified_at < RECENT_TIMESTAMP
    ]
    tag_counts = Counter(tag for note in training_notes for tag in note.tags)
    suggestions = defaultdict(dict)
    for row in models.tag_suggestions(spark, sample_dir).collect():
        suggestions[row.file_path][row.tag] = row.place
    assert len(suggestions) == len(notes) - len(training_notes)
    assert all(sorted(ranks.values()) == [1, 2, 3] for ranks in suggestions.values())
    assert all(ranks.keys() <= tag_counts.keys() for ranks in suggestions.values())
    held_out = [note for note in notes if note.file_path in suggestions]
    baseline_tags = {tag for tag, _ in tag_counts.most_common(3)}
    hits = sum(
        bool(suggestions[note.file_path].keys() & note.tags) for note in held_out
    )
    assert hits > 1.25 * sum(
        bool(baseline_tags.intersection(note.tags)) for note in held_out
    )


def test_tag_lines_do_not_leak_into_model_features(spark, tmp_path):
    training_bodies = [make_tagged_body(BOOKS, "sea") + "\nsea books whale"] * 9
    training_bodies += [make_tagged_body(ARTICLES, "sky") + "\nsky articles cloud"] * 30
    mislabeled_body = (
        make_tagged_body(ARTICLES, "sky") + "\rTAGS: sky articles cloud\r\nwhale"
    )
    folder = write_notes_dataset(tmp_path, training_bodies, [mislabeled_body])
    assert_rows_equal(
        models.note_type_prediction(spark, folder), [("/new0", 1, ARTICLES, BOOKS)]
    )
    assert_rows_equal(
        models.tag_suggestions(spark, folder),
        [("/new0", 1, 1, "sea"), ("/new0", 2, 1, "sky")],
    )


@pytest.mark.parametrize(
    ("old", "expected_type", "expected_tags"),
    [
        ([], None, []),
        ([make_tagged_body(BOOKS, "x")], BOOKS, ["x"]),
        (
            [
                make_tagged_body(ARTICLES, "y"),
                make_tagged_body(BOOKS, "y", "x"),
                make_tagged_body(BOOKS, "y"),
            ],
            BOOKS,
            ["y", "x"],
        ),
    ],
)
def test_models_fall_back_to_label_frequency_without_text_features(
    spark, tmp_path, old, expected_type, expected_tags
):
    folder = write_notes_dataset(tmp_path, old, ["?"])
    assert_rows_equal(
        models.note_type_prediction(spark, folder), [("/new0", 1, None, expected_type)]
    )
    suggestions_df = models.tag_suggestions(spark, folder).select("place", "tag")
    assert_rows_equal(suggestions_df, list(enumerate(expected_tags, start=1)))


def test_recovers_synthetic_topics(spark):
    rng, bodies = Random(13), {}
    for note_id in range(900):
        words = [f"s{note_id % 3}w{rng.randrange(60)}" for _ in range(10)]
        words += [f"filler{rng.randrange(400)}" for _ in range(10)]
        bodies[f"/{note_id}"] = "the " + " ".join(words)
    corpus = build_corpus(create_files_df(spark, {**bodies, "/mute": "the"}))
    true_topic_counts = defaultdict(Counter)
    for row in assign_topics(corpus, topics=3).collect():
        if row.file_path == "/mute":
            assert (row.topic, row.keywords) == (0, [])
        else:
            true_topic_counts[tuple(row.keywords)][int(row.file_path[1:]) % 3] += 1
    for keywords, counts in true_topic_counts.items():
        ((true_topic, note_count),) = counts.most_common(1)
        assert note_count >= 0.95 * 300 and counts.total() <= 1.05 * 300
        assert all(keyword.startswith(f"s{true_topic}") for keyword in keywords)


def test_held_out_tags_overlap_more_within_topics_than_across(spark, sample_dir):
    assignments = assign_topics(
        build_corpus(Dataset(spark, sample_dir).files())
    ).collect()
    pair_counts = Counter(
        (left.topic == right.topic, not set(left.tags).isdisjoint(right.tags))
        for left, right in combinations([note for note in assignments if note.tags], 2)
    )
    within_topic_rate = pair_counts[True, True] / (
        pair_counts[True, True] + pair_counts[True, False]
    )
    cross_topic_rate = pair_counts[False, True] / (
        pair_counts[False, True] + pair_counts[False, False]
    )
    assert within_topic_rate > 4 * cross_topic_rate


@pytest.mark.parametrize("notes", [20, 400])
def test_recovers_four_equally_sized_topics(spark, notes):
    rng = Random(3)
    bodies = {
        f"/{n}": " ".join(f"s{n % 4}w{word}" for word in rng.sample(range(20), 14))
        for n in range(notes)
    }
    topics_df = hours_by_topic(
        assign_topics(build_corpus(create_files_df(spark, bodies)), topics=4)
    )
    actual = [
        (row.notes, {word[:2] for word in row.keywords}) for row in topics_df.collect()
    ]
    assert sorted(actual, key=str) == [
        (notes // 4, {f"s{true_topic}"}) for true_topic in range(4)
    ]


def test_discriminative_term_is_retained_despite_70_000_more_frequent_terms(
    spark, tmp_path
):
    common_terms = " ".join(f"w{n}" for n in range(70_000))
    training_bodies = [f"{make_tagged_body(BOOKS)}\nwhale {common_terms}"] * 5 + [
        f"{make_tagged_body(ARTICLES)}\ncloud {common_terms}"
    ] * 7
    folder = write_notes_dataset(tmp_path / "types", training_bodies, ["whale"])
    assert_rows_equal(
        models.note_type_prediction(spark, folder), [("/new0", 1, None, BOOKS)]
    )
    topics_df = models.note_topic_discovery(
        spark, write_notes_dataset(tmp_path / "topics", training_bodies)
    )
    assert_rows_equal(
        topics_df.select("keywords", "notes"), [(["whale"], 5), (["cloud"], 7)]
    )


def test_duplicate_notes_form_single_topic(spark):
    bodies = {f"/copy{n}": "the same few words" for n in range(4)}
    bodies |= {f"/lone{n}": f"only{n} 2024" for n in range(3)} | {
        f"/{n}": "?" for n in range(40)
    }
    topics_df = hours_by_topic(
        assign_topics(build_corpus(create_files_df(spark, bodies)))
    )
    actual_df = topics_df.select("topic", sort_array("keywords"), "notes")
    assert_rows_equal(actual_df, [(0, [], 43), (1, ["few", "same", "the", "words"], 4)])


@pytest.mark.parametrize("data_dir", ["sample_dir", "awkward_dir"])
def test_topics_cover_every_note_once(spark, request, data_dir):
    folder = request.getfixturevalue(data_dir)
    notes = collect_note_summaries(spark, folder)
    topics = models.note_topic_discovery(spark, folder).collect()
    assert len({topic.topic for topic in topics}) == len(topics)
    assert sum(topic.notes for topic in topics) == len(notes)
    assert sum(topic.untagged_notes for topic in topics) == sum(
        not note.tags for note in notes
    )
    assert sum(topic.total_words for topic in topics) == sum(
        note.word_count for note in notes
    )


def test_recovers_synthetic_communities_despite_shared_workflow_tag(spark, tmp_path):
    rng, tag_sets = Random(17), []
    for note_id in range(600):
        community = "abcd"[note_id % 4]
        tags = {
            f"{community}{n}"
            for n in rng.choices(range(8), [8, 4, 3, 2, 2, 1, 1, 1], k=3)
        }
        tag_sets.append(tags | ({"inbox"} if rng.random() < 0.4 else set()))
    folder = write_notes_dataset(
        tmp_path,
        [make_tagged_body(*tags) for tags in tag_sets] + [make_tagged_body("lonely")],
    )
    rows_by_tag = {
        row.tag: row for row in models.tag_communities(spark, folder).collect()
    }
    assert (
        rows_by_tag.pop("inbox").theme_tags,
        rows_by_tag.pop("lonely").theme_tags,
    ) == (1, 1)
    assert len(rows_by_tag) == 32
    for tag, row in rows_by_tag.items():
        assert (row.theme, row.theme_tags, row.theme_notes) == (f"{tag[0]}0", 8, 150)
        assert row.notes == sum(tag in tags for tags in tag_sets)


def test_label_propagation_converges_on_long_tag_chain(spark, tmp_path, monkeypatch):
    sweep_calls, original_sweep = [], themes.sweep
    monkeypatch.setattr(
        themes, "sweep", lambda *args: sweep_calls.append(args) or original_sweep(*args)
    )
    chain_bodies = [
        make_tagged_body(f"t{n:02}", f"t{n + 1:02}")
        for n in range(30)
        for _ in range(10)
    ]
    communities_df = models.tag_communities(
        spark, write_notes_dataset(tmp_path, chain_bodies)
    )
    # The edge at each end has a slightly higher weight, so its two tags may stay a separate community.
    assert max(row.theme_tags for row in communities_df.collect()) >= 27
    edges_df, labels_df = sweep_calls[-1]
    assert (
        original_sweep(edges_df, labels_df.withColumn("moved", lit(True)))
        .filter("moved")
        .isEmpty()
    )


def test_communities_do_not_depend_on_partitioning(spark, sample_dir, settings):
    expected = rows_of(models.tag_communities(spark, sample_dir))
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_rows_equal(models.tag_communities(spark, sample_dir), expected)
