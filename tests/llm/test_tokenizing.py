"""Tests that token counting, encoding and decoding match the ``tokenizers`` library."""

from __future__ import annotations

import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from notegauge.llm import bpe
from notegauge.llm.pair_index import MergeTable, PairIndex
from notegauge.llm.pretokens import PreTokenizer, tokenizer_path
from notegauge.llm.token_counts import TokenCountTable, count_tokens
from tests.comparing import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = [*EDGE_CASE_TEXTS, *(prose(seed, 80) for seed in range(20)), prose(99, 200_000)]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name: str) -> bpe.Encoder:
    return bpe.Encoder(Path(tokenizer_path(name)).read_text())


def get_reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name, entries",
    [(TOKENIZER_FILES[0], 1), (TOKENIZER_FILES[0], 50_000), (TOKENIZER_FILES[1], 50)],
)
def test_token_counts_match_reference_regardless_of_lookup_table_size(
    spark, name, entries
):
    counts_df = count_tokens(
        documents(spark, enumerate(TEXTS)), tokenizer_path(name), entries
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == {
        k: len(get_reference_token_ids(name, t)) for k, t in enumerate(TEXTS)
    }


def test_token_counting_does_not_shuffle(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert "Exchange" not in get_physical_plan(
        count_tokens(docs_df, tokenizer_path(TOKENIZER_FILES[0]))
    )


def test_lookup_table_distinguishes_keys_with_common_prefix():
    keys = [
        "a",
        "a\x00",
        "abcdefgh",
        "abcdefghi",
        "abcdefghijklmno",
        *map(str, range(999)),
    ]
    counts = np.arange(len(keys)) % 200
    table = TokenCountTable(pa.array(keys), counts)
    missing = [
        "a\x00\x00",
        "abcdefg",
        "abcdefghijklmnop",
        "abcdefghijklmno" + "x" * 256,
        "1000",
    ]
    assert table.lookup(pa.array(keys + missing)).tolist() == [
        *counts,
        *[-1] * len(missing),
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("packed", [False, True])
def test_token_ids_and_decoded_text_match_reference(spark, name, packed):
    path = tokenizer_path(name)
    result_df = bpe.decode(
        bpe.encode(documents(spark, enumerate(TEXTS)), path, packed), path
    )
    actual = collect_by_doc_id(result_df, "token_ids", "decoded")
    assert len(actual) == len(TEXTS)
    for doc_id, (ids, decoded) in actual.items():
        expected = get_reference_token_ids(name, TEXTS[doc_id])
        assert (np.frombuffer(ids, "<u4").tolist() if packed else ids) == expected
        assert decoded == library(name).decode(expected, skip_special_tokens=False)
        assert name != TOKENIZER_FILES[0] or decoded == (TEXTS[doc_id] or "")


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decoding_skips_unknown_ids_and_replaces_invalid_bytes(spark, name):
    rng = random.Random(0)
    rows = [
        [rng.randrange(400) for _ in range(30)] + [70_000, 50256] for _ in range(30)
    ]
    df = spark.createDataFrame(
        [*enumerate(rows), (-1, None), (-2, [None, -7])],
        "doc_id long, token_ids array<int>",
    )
    expected = {
        k: library(name).decode(ids, skip_special_tokens=False)
        for k, ids in enumerate(rows)
    }
    assert collect_by_doc_id(bpe.decode(df, tokenizer_path(name)), "decoded") == {
        **expected,
        -1: "",
        -2: "",
    }


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("aAsl' \n1Σ\u0301<|>"), min_size=1, max_size=8))
def test_encoding_matches_reference_for_arbitrary_text(name, texts):
    expected = [get_reference_token_ids(name, text) for text in texts]
    assert encoder(name).encode(pa.array(texts)).to_pylist() == expected


def test_repeated_symbols_merge_left_to_right_within_word_boundaries():
    table = MergeTable(np.array([[0, 0, 2], [2, 0, 3], [1, 2, 4]]))
    words = [[0, 0, 0], [0], [0, 0, 0, 0, 0], [1, 0, 0], [1]]
    index = PairIndex(table, np.concatenate(words), np.cumsum([0, *map(len, words)]))
    ids, offsets = index.merge_all()
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == [
        [3],
        [0],
        [2, 3],
        [4],
        [1],
    ]


def test_rejects_tokenizer_configs_that_could_diverge_from_reference():
    with pytest.raises(ValueError, match="later merge"):
        MergeTable(np.array([[2, 0, 3], [0, 1, 2]]))
    config = json.loads(Path(tokenizer_path(TOKENIZER_FILES[0])).read_text())
    with pytest.raises(ValueError, match="normalizer"):
        PreTokenizer(json.dumps({**config, "normalizer": {"type": "NFKD"}}))
    with pytest.raises(ValueError, match="pre-tokenizer"):
        PreTokenizer(json.dumps({**config, "pre_tokenizer": {"type": "Whitespace"}}))
