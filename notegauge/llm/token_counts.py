"""Compute exact token counts with a two-tier pre-token lookup, entirely on the map side.

BPE never merges across pre-tokens, so a text's token count is the sum over its pre-tokens. Counts
for frequent pre-tokens are broadcast in a compact hash table. On a miss, the worker encodes the
pre-token and caches its count locally. Pre-tokens are never shuffled. Both tiers only affect
performance: the counts do not depend on their contents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from notegauge.llm.columns import to_valid_utf8
from notegauge.llm.pretokens import BYTE_ALPHABET, broadcast_tokenizer, splitter_of
from notegauge.llm.workers import (
    get_bytes_and_offsets,
    map_texts,
    offsets_from_sizes,
    ship_library,
)

TABLE_ENTRIES = 1 << 17
MAX_TABLE_ENTRIES = 1 << 20
WORKER_CACHE_ENTRIES = 1 << 18

_KEY_BYTES = 15
_MAX_CACHED_LENGTH = 64
_SAMPLE_TASKS = 8
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _pack_keys(pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each pre-token's first 15 bytes and its byte length into two 64-bit integers."""
    content, offsets = get_bytes_and_offsets(pre_tokens)
    starts, sizes = offsets[:-1], np.diff(offsets)
    padded = np.concatenate([content, np.zeros(16, np.uint8)])
    uint64_view = np.ndarray(len(content) + 9, "<u8", padded, strides=(1,))
    head = uint64_view[starts] & _PREFIX_BYTE_MASKS[sizes.clip(max=8)]
    tail = uint64_view[starts + 8] & _PREFIX_BYTE_MASKS[(sizes - 8).clip(0, 7)]
    return head, tail | (sizes.clip(max=255).astype(np.uint64) << np.uint64(56))


class TokenCountTable:
    """Linear-probing hash table of token counts for pre-tokens of up to 15 bytes.

    Each 17-byte slot stores the pre-token itself rather than a digest, so hash collisions cannot
    cause false hits.
    """

    def __init__(self, pre_tokens: pa.Array, token_counts: np.ndarray) -> None:
        self._bits = max(1, len(pre_tokens) - 1).bit_length() + 1
        capacity = 1 << self._bits
        head, tail = _pack_keys(pre_tokens)
        slots = self._home_slots(head, tail).tolist()
        occupied = bytearray(capacity)
        for entry, slot in enumerate(slots):
            while occupied[slot]:
                slot = (slot + 1) % capacity
            slots[entry], occupied[slot] = slot, True
        self._heads, self._tails = np.zeros((2, capacity), np.uint64)
        self._lengths = np.zeros(capacity, np.uint8)
        self._heads[slots], self._tails[slots], self._lengths[slots] = (
            head,
            tail,
            token_counts,
        )

    def _home_slots(self, head: np.ndarray, tail: np.ndarray) -> np.ndarray:
        hashes = (head * _GOLDEN_RATIO ^ tail) * _GOLDEN_RATIO
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)

    def lookup(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return each pre-token's token count, or -1 if it is not in the table."""
        head, tail = _pack_keys(pre_tokens)
        token_counts = np.full(len(pre_tokens), -1)
        pending = np.arange(len(pre_tokens))
        slots = self._home_slots(head, tail)
        while len(pending):
            stored_tails = self._tails[slots]
            is_hit = (stored_tails == tail[pending]) & (
                self._heads[slots] == head[pending]
            )
            token_counts[pending[is_hit]] = self._lengths[slots[is_hit]]
            keep_probing = ~is_hit & (stored_tails != 0)
            pending = pending[keep_probing]
            slots = (slots[keep_probing] + 1) % len(self._lengths)
        return token_counts


@lru_cache(maxsize=1)
def _get_cached_token_counter(description: str) -> Callable[[str], int]:
    """Return a function that counts a pre-token's tokens, cached across this worker's tasks."""
    splitter = splitter_of(description)
    model = splitter.library.model

    def get_token_count(pre_token: str) -> int:
        if pre_token in splitter.special_ids:
            return 1
        return len(
            model.tokenize(
                pre_token.encode().decode("latin-1").translate(BYTE_ALPHABET)
            )
        )

    get_cached_count = lru_cache(WORKER_CACHE_ENTRIES)(get_token_count)
    return lambda pre_token: (
        get_cached_count if len(pre_token) <= _MAX_CACHED_LENGTH else get_token_count
    )(pre_token)


def _build_token_count_table(
    texts: DataFrame, tokenizer: Broadcast[str], max_entries: int, sample_rows: int
) -> TokenCountTable:
    """Build a table of a sample's most frequent pre-tokens, merged from a fixed number of tasks."""

    def find_frequent_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        splitter = splitter_of(tokenizer.value)
        get_token_count = _get_cached_token_counter(tokenizer.value)
        frequencies: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                frequencies.update(splitter.split(text.as_py()))
                if len(frequencies) > 2 * max_entries:
                    frequencies = Counter(dict(frequencies.most_common(max_entries)))
        rows = [
            {
                "pre_token": pre_token,
                "length": get_token_count(pre_token),
                "uses": count,
            }
            for pre_token, count in frequencies.most_common(max_entries)
            if len(pre_token.encode()) <= _KEY_BYTES
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    ship_library(texts.sparkSession)
    sample = texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0)
    partial_counts = sample.repartition(_SAMPLE_TASKS).mapInArrow(
        find_frequent_pre_tokens, "pre_token string, length long, uses long"
    )
    totals = (
        partial_counts.toArrow()
        .group_by(["pre_token", "length"])
        .aggregate([("uses", "sum")])
    )
    most_frequent = totals.sort_by([("uses_sum", "descending")]).slice(0, max_entries)
    return TokenCountTable(
        most_frequent["pre_token"].combine_chunks(), most_frequent["length"].to_numpy()
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_entries: int = TABLE_ENTRIES,
    sample_rows: int = 4000,
) -> DataFrame:
    """Add ``n_tokens``, the number of ids the ``tokenizers`` library gives for each full ``text``.

    No special tokens are added, and a literal special token in a text counts as one token. The
    broadcast table holds the ``table_entries`` most frequent pre-tokens in a sample of about
    ``sample_rows`` documents.

    Null or empty text has 0 tokens. Each row is counted independently, including duplicates. Empty
    input gives empty output, and an existing ``n_tokens`` column is overwritten.
    """
    if not 0 < table_entries <= MAX_TABLE_ENTRIES:
        raise ValueError(f"table_entries must be from 1 to {MAX_TABLE_ENTRIES}")
    spark = docs.sparkSession
    text = to_valid_utf8("text")
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    table = spark.sparkContext.broadcast(
        _build_token_count_table(
            docs.select(text.alias("text")), tokenizer, table_entries, sample_rows
        )
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        pre_tokens = splitter_of(tokenizer.value).split_all(texts)
        token_counts = table.value.lookup(pre_tokens.values)
        miss_indices = np.flatnonzero(token_counts < 0)
        missed_pre_tokens = pre_tokens.values.take(miss_indices).to_pylist()
        token_counts[miss_indices] = list(
            map(_get_cached_token_counter(tokenizer.value), missed_pre_tokens)
        )
        return pa.array(
            np.diff(offsets_from_sizes(token_counts)[pre_tokens.offsets.to_numpy()])
        )

    return docs.withColumn(
        "n_tokens", map_texts(spark, count_batch_tokens, text, "long")
    )
