"""Extract and hash the text units that substring dedup compares, one batch of texts at a time.

A *paragraph* is a line of any length; its buckets are its MinHash bands. A single edited word can
make a line shorter than ``min_words`` dissimilar to its original, so such lines are also banded
together as *passages*: from each short line forwards and backwards just far enough to reach
``min_words``, plus each full run of short lines between blank or long lines.
A *window* is any ``min_words`` consecutive words. Its anchor is the minimum hash of its short
n-grams, so equal windows have equal anchors. Consecutive windows with the same anchor form a
*segment*, whose only bucket is that anchor (winnowing; Schleimer, Wilkerson and Aiken, 2003).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from notegauge.llm.workers import get_bytes_and_offsets, offsets_from_sizes

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


@dataclass(frozen=True)
class DedupConfig:
    """Duplicate thresholds and the required recall for paragraphs at the similarity threshold."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("shingle_words must be from 1 to min_words")
        if not (0 < self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError("similarity must be in (0, 1] and recall in (0, 1)")
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows) with the most rows (fewest false positives) that meet the recall."""
        for rows in range(self.max_hashes, 0, -1):
            miss_probability = 1 - self.similarity**rows
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - miss_probability**bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _is_space(codes: np.ndarray) -> np.ndarray:
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


class WordIndex:
    """Index of the words in a batch of texts, with the word offset of each line and text."""

    def __init__(self, texts: pa.Array) -> None:
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self._bytes, byte_offsets = get_bytes_and_offsets(terminated_texts)
        self._edges = np.flatnonzero(np.diff(_is_space(self._bytes), prepend=True))
        line_ends = np.flatnonzero(self._bytes == 0x0A)
        self.line_offsets = np.append(
            0, np.searchsorted(self._edges, line_ends, "right") // 2
        )
        self.text_offsets = np.searchsorted(self._edges, byte_offsets) // 2

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, hashing each distinct word only once."""
        buffers = map(
            pa.py_buffer, [np.append(self._edges, len(self._bytes)), self._bytes]
        )
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), [None, *buffers]
        )
        words = words_and_gaps.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64)[
            words.indices.to_numpy()
        ]


class RollingHash:
    """Polynomial 64-bit hash of any word range, computed in constant time from prefix sums."""

    def __init__(self, words: WordIndex) -> None:
        hashes = words.hashes()
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shifts = np.full(len(hashes), _HASH_BASE_INVERSE, np.uint64).cumprod()

    def between(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the hash of each word range from ``first`` (inclusive) to ``end`` (exclusive)."""
        return _splitmix64((self._sums[end] - self._sums[first]) * self._shifts[first])

    def of_length(self, words: int) -> np.ndarray:
        """Return the hashes of all n-grams of length ``words``, in order."""
        sums = self._sums[words:] - self._sums[:-words]
        return _splitmix64(sums * self._shifts[: len(sums)])


def _band_hashes(
    hasher: RollingHash, first: np.ndarray, end: np.ndarray, rule: DedupConfig
) -> np.ndarray:
    """Return one row of MinHash band hashes for each word range."""
    bands, rows = rule.banding()
    shingles = np.append(hasher.of_length(rule.shingle_words), np.uint64(0)).astype(
        np.uint32
    )
    bounds = np.stack([first, end - rule.shingle_words + 1], axis=1).ravel()
    seeds = _splitmix64(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).astype(
        np.uint32
    )
    hashes = np.zeros((len(first), bands), np.uint64)
    for i, (mask, factor) in enumerate(seeds.reshape(-1, 2)):
        minima = np.minimum.reduceat((shingles ^ mask) * (factor | 1), bounds)[::2]
        hashes[:, i // rows] = _splitmix64(hashes[:, i // rows] + minima + (i << 32))
    return hashes


def _find_segments(
    hasher: RollingHash, text_offsets: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end word offsets and the anchor of every segment."""
    covered_words = math.ceil(min_words / 3)
    anchors = hasher.of_length(covered_words)
    step = 1
    while step := min(step, min_words - covered_words):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered_words = covered_words + step
        step = 2 * step
    text_ends = np.repeat(text_offsets[1:], np.diff(text_offsets))[: len(anchors)]
    window_starts = np.flatnonzero(np.arange(len(anchors)) + min_words <= text_ends)
    anchors = anchors[window_starts]
    is_segment_start = (np.diff(window_starts, prepend=-2) > 1) | (
        anchors != np.roll(anchors, 1)
    )
    is_segment_start |= np.isin(window_starts, text_offsets)
    return (
        window_starts[is_segment_start],
        window_starts[np.roll(is_segment_start, -1)] + min_words,
        anchors[is_segment_start],
    )


def _find_passages(
    line_offsets: np.ndarray, text_offsets: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the start and end word offsets of all passages as a two-row array."""
    line_lengths = np.diff(line_offsets)
    is_short = (line_lengths > 0) & (line_lengths < min_words)
    first = line_offsets[:-1][is_short]
    end = line_offsets[1:][is_short]

    def find_enclosing_bounds(is_delimiter: np.ndarray) -> np.ndarray:
        boundaries = np.union1d(
            text_offsets,
            [line_offsets[:-1][is_delimiter], line_offsets[1:][is_delimiter]],
        )
        return boundaries[np.searchsorted(boundaries, first, "right") - [[1], [0]]]

    lower_bounds, upper_bounds = find_enclosing_bounds(line_lengths >= min_words)
    starts = first[first + min_words <= upper_bounds]
    stops = end[end - min_words >= lower_bounds]
    forward_ranges = [starts, end[np.searchsorted(end, starts + min_words)]]
    backward_ranges = [
        first[np.searchsorted(first, stops - min_words, "right") - 1],
        stops,
    ]
    ranges = np.hstack(
        [forward_ranges, backward_ranges, find_enclosing_bounds(~is_short)]
    )
    return np.unique(ranges[:, ranges[1] - ranges[0] >= min_words], axis=1)


def find_units(texts: pa.Array, rule: DedupConfig) -> pa.ListArray:
    """Return the paragraphs, passages and segments of each text as word ranges."""
    words = WordIndex(texts)
    line_offsets = words.line_offsets
    text_offsets = words.text_offsets
    hasher = RollingHash(words)

    nonblank_lines = np.flatnonzero(np.diff(line_offsets))
    passages = _find_passages(line_offsets, text_offsets, rule.min_words)
    first, end = np.hstack(
        [[line_offsets[nonblank_lines], line_offsets[nonblank_lines + 1]], passages]
    )
    # A line shorter than a shingle only matches exact copies, so its hash is its only bucket.
    is_banded = end - first >= rule.shingle_words
    bands = _band_hashes(hasher, first[is_banded], end[is_banded], rule)
    bucket_counts = np.where(is_banded, bands.shape[1], 1)
    buckets = np.repeat(_splitmix64(hasher.between(first, end)), bucket_counts)
    buckets[np.repeat(is_banded, bucket_counts)] = bands.ravel()
    segment_first, segment_end, anchors = _find_segments(
        hasher, text_offsets, rule.min_words
    )

    first = np.append(first, segment_first)
    end = np.append(end, segment_end)
    type_counts = [len(nonblank_lines), passages.shape[1], len(anchors)]
    text_indices = np.searchsorted(text_offsets, first, "right") - 1
    fields = {
        "first_word": (first - text_offsets[text_indices]).astype(np.int32),
        "end_word": (end - text_offsets[text_indices]).astype(np.int32),
        "is_paragraph": np.repeat([True, False, False], type_counts),
        "is_passage": np.repeat([False, True, False], type_counts),
        "fingerprint": hasher.between(first, end).view(np.int64),
        "buckets": pa.ListArray.from_arrays(
            offsets_from_sizes(np.append(bucket_counts, np.ones(len(anchors), int))),
            np.append(buckets, anchors).view(np.int64),
        ),
    }
    units = pa.StructArray.from_arrays(fields.values(), list(fields))
    unit_offsets = offsets_from_sizes(np.bincount(text_indices, minlength=len(texts)))
    return pa.ListArray.from_arrays(
        unit_offsets, units.take(np.argsort(text_indices, kind="stable"))
    )


def _ranges_in_block(words: WordIndex, ranges: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return each range's text index, batch-relative start and end word, and ``whole_lines``."""
    text_indices = np.repeat(
        np.arange(len(ranges)), ranges.value_lengths().fill_null(0)
    )
    first, end, whole_lines = map(np.asarray, ranges.flatten().flatten())
    return (
        text_indices,
        first + words.text_offsets[text_indices],
        end + words.text_offsets[text_indices],
        whole_lines,
    )


def inner_hashes(
    texts: pa.Array, units: pa.ListArray, rule: DedupConfig
) -> pa.ListArray:
    """Return shingle hashes for ``whole_lines`` units and window hashes for the rest, in order.

    Each unit is a start word, end word and ``whole_lines`` flag. ``is_set`` is true when all of a
    unit's hashes are distinct.
    """
    words = WordIndex(texts)
    _, first, end, whole_lines = _ranges_in_block(words, units)
    ngram_sizes = np.where(whole_lines, rule.shingle_words, rule.min_words)
    offsets = offsets_from_sizes(np.maximum(end - first - ngram_sizes + 1, 0))
    unit_indices = np.repeat(np.arange(len(first)), np.diff(offsets))
    starts = np.arange(len(unit_indices)) + (first - offsets[:-1])[unit_indices]
    hashes = (
        RollingHash(words)
        .between(starts, starts + ngram_sizes[unit_indices])
        .view(np.int64)
    )
    hash_ids = pa.array(hashes + unit_indices).dictionary_encode().indices.to_numpy()
    is_set = (
        np.bincount(
            unit_indices[np.bincount(hash_ids)[hash_ids] > 1], minlength=len(first)
        )
        == 0
    )
    unit_hashes = pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, hashes), is_set], ["hashes", "is_set"]
    )
    return pa.ListArray.from_arrays(
        offsets_from_sizes(units.value_lengths()), unit_hashes
    )


def resolve_removal_ranges(
    texts: pa.Array, cuts: pa.ListArray, min_words: int
) -> list[np.ndarray]:
    """Return the word ranges to remove from each text as a two-row array of starts and ends.

    Ranges flagged ``whole_lines`` are expanded to line boundaries and merged, and apply only if the
    merged run has at least ``min_words`` words.
    """
    words = WordIndex(texts)
    text_indices, first, end, whole_lines = _ranges_in_block(words, cuts)
    # Each text contributes its line starts and its own end offset, so no run spans two texts.
    offsets = np.unique(words.line_offsets)
    positions = np.sort(np.append(offsets, words.text_offsets[1:]))
    start_indices = (np.searchsorted(offsets, first, "right") - 1 + text_indices)[
        whole_lines
    ]
    end_indices = (np.searchsorted(offsets, end) + text_indices)[whole_lines]
    coverage = np.cumsum(
        np.bincount(start_indices, minlength=len(positions))
        - np.bincount(end_indices, minlength=len(positions))
    )
    runs = positions[np.diff(coverage > 0, prepend=False)].reshape(-1, 2).T
    ranges = np.hstack(
        [
            runs[:, runs[1] - runs[0] >= min_words],
            [first[~whole_lines], end[~whole_lines]],
        ]
    )
    ranges = ranges[:, ranges[0].argsort()]
    bounds = np.searchsorted(ranges[0], words.text_offsets)
    return np.hsplit(
        ranges - np.repeat(words.text_offsets[:-1], np.diff(bounds)), bounds[1:-1]
    )


def remove_word_ranges(text: str, first: np.ndarray, end: np.ndarray) -> dict:
    """Remove possibly overlapping word ranges from a text.

    Each run of words is removed together with one adjacent whitespace gap: the one with fewer line
    breaks, or the inner one if the run is at the start or end of the text.
    """
    is_space = _is_space(np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"))
    # These offsets delimit alternating gaps and words, starting and ending with a gap.
    offsets = np.concatenate(
        [[0], np.flatnonzero(is_space[1:] != is_space[:-1]), [len(text)]]
    )
    word_count = len(offsets) // 2 - 1

    def count_newlines(gap: int) -> int:
        return text.count("\n", offsets[2 * gap], offsets[2 * gap + 1])

    coverage = np.cumsum(
        np.bincount(first, minlength=word_count + 1)
        - np.bincount(end, minlength=word_count + 1)
    )
    run_bounds = np.flatnonzero(np.diff(coverage > 0, prepend=False)).tolist()
    bounds = [0]
    for start, stop in zip(run_bounds[::2], run_bounds[1::2]):
        drop_leading_gap = start > 0 and (
            stop == word_count or count_newlines(start) < count_newlines(stop)
        )
        bounds += [
            int(offsets[2 * word + 1 - drop_leading_gap]) for word in (start, stop)
        ]
    bounds.append(len(text))
    return {
        "text": "".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        ),
        "removed_words": int(np.count_nonzero(coverage)),
        "removed_spans": list(zip(bounds[1:-1:2], bounds[2::2])),
    }
