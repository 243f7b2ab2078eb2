"""Vectorized BPE merges over a batch of words, using an inverted index of pair positions.

Symbols are stored in one flat array, with a doubly linked list per word. Each adjacent pair with a
merge rule is indexed by that rule's rank. Each step applies the lowest pending rank at all of its
positions, then reindexes only the neighboring pairs.
"""

from __future__ import annotations

import heapq

import numpy as np

_DELETED = -1


def _pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


class MergeTable:
    """BPE merge rules as rows of (left, right, merged) token ids, ordered by rank."""

    def __init__(self, merges: np.ndarray) -> None:
        self.merges = merges
        ranks = np.arange(len(merges), dtype=np.int32)
        last_producer_rank = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(last_producer_rank, merges[:, 2], ranks)
        if (last_producer_rank[merges[:, :2]] >= ranks[:, None]).any():
            raise ValueError("a merge uses a token that a later merge makes")
        codes = _pair_codes(merges[:, 0], merges[:, 1])
        order = np.argsort(codes)
        self._codes = np.append(codes[order], np.iinfo(np.int64).max)
        self._ranks = ranks[order]

    def ranks_of(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that have a merge rule, and the ranks of those rules."""
        codes = _pair_codes(left, right)
        indices = np.searchsorted(self._codes, codes)
        has_merge = self._codes[indices] == codes
        return has_merge, self._ranks[indices[has_merge]]


class PairIndex:
    """Symbols for a batch of words, with an index from pending merge ranks to pair positions."""

    def __init__(
        self, table: MergeTable, symbols: np.ndarray, word_offsets: np.ndarray
    ) -> None:
        self._table = table
        self._word_offsets = word_offsets
        # An extra sentinel position with no symbol terminates both ends of every word's list.
        sentinel = len(symbols)
        self._symbols = np.append(symbols, _DELETED).astype(np.int32)
        self._next = np.arange(1, sentinel + 2, dtype=np.int32)
        self._previous = self._next - 2
        self._next[word_offsets - 1] = self._previous[word_offsets] = sentinel
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._list_pairs(np.arange(sentinel, dtype=np.int32))

    def _list_pairs(self, starts: np.ndarray) -> None:
        right = self._symbols[self._next[starts]]
        has_merge, ranks = self._table.ranks_of(self._symbols[starts], right)
        if not len(ranks):
            return
        order = ranks.argsort()
        ranks = ranks[order]
        starts = starts[has_merge][order]
        rank_offsets = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, begin, end in zip(
            ranks[rank_offsets].tolist(), rank_offsets, [*rank_offsets[1:], None]
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(starts[begin:end])

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of one symbol, keeping every other pair from the left."""
        starts = np.sort(starts)
        indices = np.arange(len(starts))
        is_run_start = self._previous[starts] != np.roll(starts, 1)
        return starts[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

    def _apply(self, rank: int) -> None:
        left, right, merged = self._table.merges[rank].tolist()
        starts = np.concatenate(self._positions.pop(rank))
        # Drop stale entries, where an earlier merge has consumed one of the two symbols.
        starts = starts[
            (self._symbols[starts] == left)
            & (self._symbols[self._next[starts]] == right)
        ]
        if left == right:
            starts = self._without_overlaps(starts)
        right_positions = self._next[starts]
        self._symbols[starts] = self._symbols[right_positions] = _DELETED
        self._next[starts] = self._next[right_positions]
        self._previous[self._next[starts]] = starts
        # Exclude left neighbors that were merged in this step, while they are still marked deleted.
        left_neighbors = self._previous[starts]
        left_neighbors = left_neighbors[self._symbols[left_neighbors] != _DELETED]
        self._symbols[starts] = merged
        self._list_pairs(np.concatenate([left_neighbors, starts]))

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges in ascending rank order and return the token ids and word offsets."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        remaining = np.flatnonzero(self._symbols != _DELETED)
        return self._symbols[remaining], np.searchsorted(remaining, self._word_offsets)
