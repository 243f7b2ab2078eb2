"""Tests for substring deduplication against a brute-force paragraph and window comparison."""

from __future__ import annotations

import random
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from notegauge.llm import substring_dedup
from notegauge.llm.paragraph_links import link_similar_paragraphs
from notegauge.llm.passage_matches import find_matching_spans
from notegauge.llm.repeated_windows import repeated_windows
from notegauge.llm.shared_buckets import scan_units, find_shared_buckets
from notegauge.llm.substring_dedup import remove_repeats
from notegauge.llm.text_units import (
    DedupConfig,
    WordIndex,
    remove_word_ranges,
    find_units,
    resolve_removal_ranges,
)
from notegauge.sources.scratch import materialize
from tests.comparing import tasks_run
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    find_connected_components,
    words_in,
)


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def make_shingles(words: list[str]) -> list[tuple]:
    return list(zip(*(words[k:] for k in range(5)))) or [tuple(words)]


def find_duplicate_spans(lines: list[tuple]) -> set[tuple]:
    spans = set()
    for is_short, block in groupby(lines, lambda line: 0 < line[2] - line[1] < 50):
        block = list(block)
        if is_short:
            spans.add((*block[0][:2], block[-1][2]))
    non_empty_lines = [line for line in lines if line[2] > line[1]]
    for is_short, block in groupby(
        non_empty_lines, lambda line: line[2] - line[1] < 50
    ):
        for (doc, start, first_end), (_, last_start, end) in combinations(block, 2):
            if is_short and min(last_start - start, end - first_end) < 50:
                spans.add((doc, start, end))
    return {(doc, start, end) for doc, start, end in spans if end - start >= 50}


def deduplicate_substrings_brute_force(texts: list[str | None]) -> dict[int, list[str]]:
    removed, first_doc_by_window, paragraphs, passages = set(), {}, {}, {}
    for doc, text in enumerate(texts):
        words, start, lines = words_in(text), 0, []
        for k in range(len(words) - 49):
            if first_doc_by_window.setdefault(tuple(words[k : k + 50]), doc) != doc:
                removed.update((doc, word) for word in range(k, k + 50))
        for line in map(words_in, (text or "").split("\n")):
            lines.append((doc, start, start + len(line)))
            if line:
                paragraphs[lines[-1]] = set(make_shingles(line))
            start += len(line)
        passages |= {
            span: set(make_shingles(words[span[1] : span[2]]))
            for span in find_duplicate_spans(lines)
        }
    links = [
        pair
        for pair in combinations(paragraphs, 2)
        if jaccard(*map(paragraphs.get, pair)) >= 0.8
    ]
    spans = [
        span
        for span, root in find_connected_components(paragraphs, links).items()
        if span != root
    ]
    units = sorted(
        (doc, end, k, shingles)
        for (doc, k, end), shingles in (paragraphs | passages).items()
    )
    for doc, end, start, shingles in units:
        earlier = (unit[3] for unit in units if unit[:2] <= (doc, start))
        if match := next(
            (other for other in earlier if jaccard(shingles, other) >= 0.8), None
        ):
            ordered_shingles = make_shingles(words_in(texts[doc])[start:end])
            is_exact_match = any(
                unit[:2] <= (doc, start) and unit[3] == shingles for unit in units
            )
            shared = [
                k
                for k, shingle in enumerate(ordered_shingles)
                if is_exact_match or shingle in match
            ]
            spans.append((doc, start + shared[0], min(start + shared[-1] + 5, end)))

    def group_key(line: tuple) -> tuple[int, bool]:
        doc, start, end = line
        return doc, any(
            span[0] == doc and span[1] < end and start < span[2] for span in spans
        )

    for (doc, is_duplicate), lines in groupby(paragraphs, group_key):
        run = [(doc, word) for _, start, end in lines for word in range(start, end)]
        if is_duplicate and len(run) >= 50:
            removed.update(run)
    return {
        doc: [word for k, word in enumerate(words_in(text)) if (doc, k) not in removed]
        for doc, text in enumerate(texts)
    }


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def wrap_text(text: str, width: int) -> str:
    words = text.split()
    return "\n".join(
        " ".join(words[k : k + width]) for k in range(0, len(words), width)
    )


def test_deduplication_matches_brute_force(spark):
    rng = random.Random(0)
    base_texts = [
        prose(seed, size) for seed, size in enumerate([49, 50, 51, 70, 120, 200, 400])
    ]
    base_texts += ["ha " * 70 + "ho", "tick tock " * 40 + "end"]

    def make_fragment(seed: int) -> str:
        shared = apply_random_edits(
            rng.choice(base_texts), rng, rng.choice([0, 0, 1, 2, 5])
        )
        return rng.choice([shared, prose(seed, rng.randint(1, 90))]) + rng.choice(
            "\n\n \t"
        )

    texts = [
        "".join(make_fragment(100 + 9 * doc + k) for k in range(rng.randint(1, 5)))
        for doc in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[3],
        prose(7777, 30_000),
        "intro " + prose(7777, 30_000),
    ]
    for seed in range(40):
        lines = wrap_text(
            apply_random_edits(rng.choice(base_texts), rng, seed % 3),
            rng.choice([3, 12, 30]),
        )
        texts.append(
            f"{prose(8000 + seed, seed % 7)}\n{lines}\n{prose(9000 + seed, seed % 5)}"
        )
    result_df = remove_repeats(documents(spark, enumerate(texts)))
    actual = collect_by_doc_id(result_df, "text", "removed_words", "removed_spans")

    expected = deduplicate_substrings_brute_force(texts)
    assert {doc: words_in(text) for doc, (text, _, _) in actual.items()} == expected
    for doc, (text, count, spans) in actual.items():
        assert count == len(words_in(texts[doc])) - len(expected[doc])
        remaining = texts[doc]
        for start, end in reversed(spans):
            remaining = remaining[:start] + remaining[end:]
        assert remaining == text


def test_removes_near_duplicate_paragraph_without_exact_window_match(spark):
    words = prose(1, 98).split()
    reworded = " ".join([*words[:49], "instead", *words[50:]])
    docs_df = documents(
        spark, [(1, " ".join(words)), (2, f"Title\n\n{reworded}\nThe end")]
    )
    assert collect_by_doc_id(remove_repeats(docs_df), "text") == {
        1: " ".join(words),
        2: "Title\n\nThe end",
    }


def test_removes_near_duplicate_multiline_passage_and_keeps_isolated_short_line(spark):
    words = prose(1, 66).split()
    licence = prose(2, 47)
    edited_middle = " ".join([*words[:33], "instead", *words[34:]])
    edited_line_ends = " ".join(
        "other" if k % 22 == 21 else word for k, word in enumerate(words)
    )
    texts = {
        1: wrap_text(" ".join(words), 22),
        2: f"Title\n{wrap_text(edited_middle, 22)}\nThe end",
        3: wrap_text(edited_line_ends, 22),
        4: f"{prose(3, 3)}\n{licence}",
        5: f"{prose(4, 3)}\n{licence}",
        6: wrap_text(prose(5, 120), 2),
    }
    actual = collect_by_doc_id(remove_repeats(documents(spark, texts.items())), "text")
    assert actual == texts | {2: "Title\nThe end", 3: ""}


def test_finds_all_passage_matches_in_large_bucket(spark):
    shingles = [
        [*range(30), *range(100 * node, 100 * node + 20)] for node in range(1, 21)
    ]
    shingles += [[-1, -2, *shingles[7][2:]], [*shingles[12][:-3], -3, -4, -5]]
    units_df = spark.createDataFrame(
        [(node, (node, 0, 54), hashes, hashes) for node, hashes in enumerate(shingles)],
        "node long, place struct<document: long, first_word: int, end_word: int>, "
        "hashes array<long>, data array<long>",
    )
    members_df = spark.createDataFrame(
        [(1, node, 54, node > 0, 0, len(shingles)) for node in range(len(shingles))],
        "bucket long, node long, words int, follows_hub boolean, hub long, size long",
    )
    actual = find_matching_spans(
        members_df, units_df, DedupConfig(), slice_words=200
    ).collect()
    assert {row.node: tuple(row.span) for row in actual} == {20: (2, 54), 21: (0, 51)}


def test_treats_duplicate_rows_as_one_document_and_orders_null_ids_last(spark):
    text, other = prose(1, 60), prose(2, 60)
    rows = [(None, text), (4, text), (4, text), (6, text), (6, text), (6, other)]
    actual = remove_repeats(documents(spark, rows)).select("doc_id", "text").collect()
    expected = [(None, ""), (4, text), (4, text), (6, ""), (6, ""), (6, other)]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_no_step_shuffles_all_lsh_bands_at_once(spark, monkeypatch):
    shuffle_counts = []

    def materialize_spy(df):
        with tasks_run(spark) as tasks:
            materialized_df = materialize(df)
        shuffle_counts.append(sum(task["shuffled"] for task in tasks))
        return materialized_df

    monkeypatch.setattr(substring_dedup, "materialize", materialize_spy)
    texts = {seed: prose(seed, 20) for seed in range(300)}
    assert (
        collect_by_doc_id(remove_repeats(documents(spark, texts.items())), "text")
        == texts
    )
    bands, _ = DedupConfig().banding()
    assert max(shuffle_counts) < bands * len(texts)


def test_does_not_shuffle_one_row_per_band_or_window(spark):
    shared = [prose(seed, 100) for seed in range(200)]
    texts = {doc: wrap_text(prose(1000 + doc, 200), 10) for doc in range(400)}
    rows = [(doc, f"{text}\n{shared[doc % 200]}") for doc, text in texts.items()]
    with tasks_run(spark) as tasks:
        actual = collect_by_doc_id(remove_repeats(documents(spark, rows)), "text")
    assert actual == texts | dict(rows[:200])
    units = find_units(pa.array([text for _, text in rows]), DedupConfig()).flatten()
    assert sum(task["shuffled"] for task in tasks) < 2 * len(units)


@pytest.mark.parametrize("batch_rows", [1, 1000])
def test_shared_buckets_require_non_overlapping_units(spark, settings, batch_rows):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(2)
    texts = [
        wrap_text(apply_random_edits(prose(doc % 7, 90), rng, doc % 3), 9)
        for doc in range(30)
    ]
    texts += ["", wrap_text(prose(50, 200), 3), wrap_text("ha ho " * 90, 6), "hi", "hi"]
    members, expected = {}, set()
    for doc, units in enumerate(find_units(pa.array(texts), DedupConfig()).to_pylist()):
        for unit in units:
            anchor = unit["buckets"][0]
            span = (doc, unit["first_word"]), (doc, unit["end_word"])
            for bucket in unit["buckets"]:
                entry = (*span, unit["fingerprint"] ^ anchor, anchor)
                members.setdefault(bucket, []).append(entry)
    for bucket, entries in members.items():
        starts, ends, digests, anchors = map(set, zip(*entries))
        if min(ends) <= max(starts) and (len(digests) > 1 or bucket in anchors):
            expected |= {
                (digest, bucket if len(digests) > 1 else None) for digest in digests
            }
    docs_df = (
        documents(spark, enumerate(texts))
        .selectExpr("doc_id AS document", "text")
        .coalesce(2)
    )
    passes = find_shared_buckets(*scan_units(docs_df, DedupConfig()))
    assert {tuple(row) for pass_df in passes for row in pass_df.collect()} == expected


@pytest.mark.parametrize("batch_rows", [7, 1000])
def test_finds_all_duplicate_windows_when_anchor_spans_batches(
    spark, settings, batch_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    rng = random.Random(3)
    rows, first_doc_by_window, expected = [], {}, []
    for digest in range(300):
        doc = digest // 3
        anchor = rng.choice([20, rng.randrange(60)])
        windows = rng.choices(range(12), k=rng.randint(1, 6))
        rows.append(((anchor, digest), (doc, 0, 49 + len(windows)), windows))
        for offset, window in enumerate(windows):
            if first_doc_by_window.setdefault((anchor, window), doc) != doc:
                expected.append((digest, offset))
    spans_df = spark.createDataFrame(
        rng.sample(rows, len(rows)),
        "content struct<anchor: long, digest: long>, "
        "place struct<document: long, first_word: int, end_word: int>, windows array<long>",
    )
    actual = repeated_windows(spans_df).collect()
    assert (
        sorted((row.content.digest, k) for row in actual for k in row.offsets)
        == expected
    )


@pytest.mark.parametrize("windows_per_pass", [10**6, 10**4])
def test_frequently_duplicated_passage_does_not_shuffle_one_row_per_window(
    spark, settings, monkeypatch, windows_per_pass
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    monkeypatch.setattr(
        "notegauge.llm.repeated_windows._WINDOWS_PER_PASS", windows_per_pass
    )
    rng = random.Random(4)
    rows, first_doc_by_window, expected = [], {}, []
    for digest in range(2000):
        doc, anchor = digest // 3, rng.choice([-7, 20])
        context = rng.choices(range(-(10**5), 10**5), k=30)
        windows = [*context[:15], 0, 1, 0, *context[15:], context[0]]
        rows.append(((anchor, digest), (doc, 0, 49 + len(windows)), windows))
        for offset, window in enumerate(windows):
            if first_doc_by_window.setdefault((anchor, window), doc) != doc:
                expected.append((digest, offset))
    spans_df = spark.createDataFrame(
        rng.sample(rows, len(rows)),
        "content struct<anchor: long, digest: long>, "
        "place struct<document: long, first_word: int, end_word: int>, windows array<long>",
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    with tasks_run(spark) as tasks:
        actual = repeated_windows(spans_df).collect()
    assert (
        sorted((row.content.digest, k) for row in actual for k in row.offsets)
        == expected
    )
    assert sum(task["shuffled"] for task in tasks) < 5 * len(rows)
    assert max(task["fetched"] for task in tasks) < len(rows)


def test_word_index_matches_words_and_lines_of_input_texts():
    texts = [*EDGE_CASE_TEXTS, "a\x0bb\x1cc\r\n\n d\xa0e", "f", "g\n", None]
    index = WordIndex(pa.array(["left out", *texts])[1:])
    encoded = [(text or "").encode() for text in texts]
    lines = [line.split() for text in encoded for line in text.split(b"\n")]
    assert index.hashes().tolist() == [
        xxh3_64_intdigest(word) for line in lines for word in line
    ]
    assert np.diff(index.line_offsets).tolist() == list(map(len, lines))
    assert np.diff(index.text_offsets).tolist() == [
        len(text.split()) for text in encoded
    ]


def test_duplicate_line_runs_do_not_cross_document_boundaries():
    texts = pa.array(["a\nb c", None, "", "d e\nf", "g h\n\ni j\nk l"])
    candidate_ranges = pa.array(
        [
            [(1, 3, True)],
            None,
            None,
            [(0, 2, True)],
            [(1, 2, True), (5, 6, False), (2, 3, True)],
        ],
        pa.list_(
            pa.struct(
                {"first": pa.int32(), "end": pa.int32(), "whole_lines": pa.bool_()}
            )
        ),
    )
    actual = [
        ranges.T.tolist()
        for ranges in resolve_removal_ranges(texts, candidate_ranges, 4)
    ]
    assert actual == [[], [], [], [], [[0, 4], [5, 6]]]


def test_lsh_banding_has_high_recall_at_similarity_threshold():
    assert DedupConfig().banding() == (14, 4)
    texts = [prose(seed, size) for seed in range(1500) for size in (104, 84)]
    units = find_units(pa.array(texts), DedupConfig()).to_pylist()
    buckets = [set(doc_units[0]["buckets"]) for doc_units in units]
    assert sum(map(set.isdisjoint, buckets[::2], buckets[1::2])) <= 5
    assert all(map(set.isdisjoint, buckets[1::2], buckets[2::2]))


@pytest.mark.parametrize("slice_words", [10**6, 150])
def test_bucket_slicing_preserves_connected_components(spark, slice_words):
    rng = random.Random(1)
    shingle_sets = {
        node: set(range(start, start + 20))
        | {-100 * node - k for k in range(rng.choice([0, 2, 9]))}
        for node, start in enumerate(rng.choices(range(1, 110), k=120))
    }
    members_df = spark.createDataFrame(
        [
            (1, node, len(shingles), 0, len(shingle_sets))
            for node, shingles in shingle_sets.items()
        ],
        "bucket long, node long, words int, hub long, size long",
    )
    shingles_df = spark.createDataFrame(
        [(k, list(v)) for k, v in shingle_sets.items()], "node long, data array<long>"
    )
    links = link_similar_paragraphs(members_df, shingles_df, 0.8, slice_words).collect()
    expected = [
        pair
        for pair in combinations(shingle_sets, 2)
        if jaccard(*map(shingle_sets.get, pair)) >= 0.8
    ]
    assert find_connected_components(shingle_sets, links) == find_connected_components(
        shingle_sets, expected
    )


def test_large_bucket_counts_shingles_shared_with_hub_once(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    common = list(range(2000))
    shingle_sets = {node: [*common, -1 - node] for node in range(70)}
    shingle_sets |= {
        node: [*common[:100], *range(5000, 5010), -1 - node] for node in (70, 71)
    }
    shingle_sets[72] = [*common[:100], *range(6000, 6050)]
    members_df = spark.createDataFrame(
        [
            (1, node, len(shingles), 0, len(shingle_sets))
            for node, shingles in shingle_sets.items()
        ],
        "bucket long, node long, words int, hub long, size long",
    )
    shingles_df = spark.createDataFrame(
        list(shingle_sets.items()), "node long, data array<long>"
    )
    with tasks_run(spark) as tasks:
        links = link_similar_paragraphs(members_df, shingles_df, 0.8).collect()
    assert find_connected_components(shingle_sets, links) == dict.fromkeys(
        range(70), 0
    ) | {70: 70, 71: 70, 72: 72}
    assert sum(task["shuffled"] for task in tasks) < 3 * len(common)


@pytest.mark.parametrize(
    "ranges, left",
    [
        ([(0, 1)], " b\nc é\n"),
        ([(1, 2)], " a\nc é\n"),
        ([(2, 3)], " a b\né\n"),
        ([(2, 4), (3, 4)], " a b\n"),
    ],
)
def test_range_removal_drops_one_separator_and_preserves_line_breaks(ranges, left):
    assert remove_word_ranges(" a b\nc é\n", *np.array(ranges).T)["text"] == left
