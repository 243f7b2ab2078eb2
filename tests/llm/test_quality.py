"""Test quality counts against a reference implementation and check what each rule flags."""

from __future__ import annotations

import random
from collections import Counter

from notegauge.llm.quality import Threshold, judge_quality, filter_by_quality
from tests.comparing import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    words_in,
)

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    ngrams = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        k + offset
        for k, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "b\r\n", "🙂#\t", "\n"]
    texts = [
        "".join(rng.choices(fragments, [9, 9, 3, 1, 1, 1], k=size))
        for size in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        "x " * 100_000,
        prose(1, 100_000) + " " + prose(1, 9),
    ]
    actual = collect_by_doc_id(
        judge_quality(documents(spark, enumerate(texts))), *BASE_COUNT_COLUMNS
    )
    assert actual == dict(enumerate(map(plain_counts, texts)))


def test_each_rule_flags_matching_low_quality_text(spark):
    # Deliberately corrupted text, made up for this test.
    lines = [prose(seed, 7) for seed in range(12)]
    cases = {
        "too_short": prose(1, 19),
        "word_length": " ".join(word * 4 for word in prose(1, 30).split()),
        "repeated_passages": f"{prose(1, 30)} {prose(1, 30)}",
        "stutter": " ".join(f"{word} {word}" for word in prose(1, 40).split()),
        "symbols": prose(1, 60).replace(" ", " | "),
        "shouting": prose(1, 60).upper(),
        "few_stop_words": " ".join(prose(1, 200).split()[::2]),
        "repeated_lines": "\nmenu\nhome\n".join(lines),
        "repeated_line_text": f"{lines[0]}\nup\n{lines[0]}\ndown\n{lines[0]}\nleft",
        "bullet_lines": "\n".join(f"  • {line}" for line in lines),
        "cut_off_lines": "...\r\n".join(lines),
    }
    actual = collect_by_doc_id(
        judge_quality(documents(spark, enumerate(cases.values()))),
        "broken_rules",
        "kept",
    )
    assert actual == {k: ([rule], False) for k, rule in enumerate(cases)}


def test_bounds_are_inclusive_and_unknown_languages_skip_stop_word_rule(spark):
    no_stop_words = " ".join(prose(1, 200).split()[::2])
    rows = [(1, prose(1, 20)), (2, f"{prose(1, 15)} {prose(2, 70)} {prose(1, 15)}")]
    rows += [
        (3, no_stop_words, "fi"),
        (4, no_stop_words, None),
        (5, no_stop_words, "en"),
    ]
    rows += [(6, f"{prose(1, 15)} {prose(2, 69)} {prose(1, 15)}"), (7, None), (8, "")]
    assert collect_by_doc_id(
        filter_by_quality(documents(spark, rows)), "lang"
    ).keys() == {1, 2, 3, 4}


def test_custom_thresholds_replace_defaults(spark):
    docs = documents(spark, [(1, "a b c"), (2, "a\nb\nc"), (3, None)])
    thresholds = [Threshold("short_lines", "n_words", per="n_lines", lowest=2)]
    assert collect_by_doc_id(judge_quality(docs, thresholds), "kept") == {
        1: True,
        2: False,
        3: True,
    }
    assert filter_by_quality(docs, []).count() == 3


def test_plan_splits_text_once_without_python_udf_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        judge_quality(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("array_remove(split(") == 1
