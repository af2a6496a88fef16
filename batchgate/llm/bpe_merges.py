"""Applying BPE merges to many independent fragments at once, for use inside tasks."""

from __future__ import annotations

import heapq
from functools import cached_property

import numpy as np

from batchgate.llm import arrays

# Lockstep takes a pass for each merge, so a longer fragment is merged alone, with a heap.
_MAX_VECTORIZED_SYMBOLS = 48


class MergeTable:
    """A ranked list of merges, each a left id, a right id and the id that they become."""

    def __init__(self, merges: np.ndarray):
        self._merges = merges
        self._no_rank = len(merges)
        # An open-addressing table from a pair to its rank, at most an eighth full.
        self._bits = max((8 * len(merges)).bit_length(), 4)
        self._pairs = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, self._no_rank, np.int32)
        pairs = _pack_pair(merges[:, 0], merges[:, 1])
        ranks = np.arange(len(merges))
        slots = self._slot(pairs)
        while len(pairs):
            free = self._pairs[slots] < 0
            self._pairs[slots[free]] = pairs[free]
            placed = self._pairs[slots] == pairs
            self._ranks[slots[placed]] = ranks[placed]
            pairs = pairs[~placed]
            ranks = ranks[~placed]
            slots = (slots[~placed] + 1) % len(self._pairs)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each fragment, lowest rank and leftmost first, until nothing applies.

        Returns the ids that remain, and the position in ``symbols`` at which each begins.
        """
        ids = symbols.copy()
        alive = np.ones(len(symbols), bool)
        lengths = np.diff(offsets)
        short = (lengths > 1) & (lengths <= _MAX_VECTORIZED_SYMBOLS)
        self._in_lockstep(ids, alive, offsets[:-1][short], lengths[short])
        for fragment in np.flatnonzero(lengths > _MAX_VECTORIZED_SYMBOLS):
            span = slice(offsets[fragment], offsets[fragment + 1])
            self._with_heap(ids[span], alive[span])
        return ids[alive], np.flatnonzero(alive)

    def _in_lockstep(
        self,
        ids: np.ndarray,
        alive: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """In each pass every unfinished fragment makes its next merge."""
        places = arrays.concat_ranges(starts, lengths)
        # The rank of each symbol with the one after it.
        ranks = self._rank(ids[places], ids.take(places + 1, mode="clip"))
        ranks[lengths.cumsum() - 1] = self._no_rank
        while len(lengths):
            bounds = arrays.lengths_to_offsets(lengths)
            best = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ranks)), bounds[:-1]
            )
            merging = best >> 32 < self._no_rank
            left = best[merging] & 0xFFFFFFFF
            first = bounds[:-1][merging]
            end = bounds[1:][merging]
            merged = ids[places[left]] = self._merges[best[merging] >> 32, 2]
            alive[places[left + 1]] = False
            after = self._rank(merged, ids[places.take(left + 2, mode="clip")])
            ranks[left] = np.where(left + 2 < end, after, self._no_rank)
            inner = left[left > first]
            ranks[inner - 1] = self._rank(ids[places[inner - 1]], ids[places[inner]])
            stays = np.repeat(merging, lengths)
            stays[left + 1] = False
            places = places[stays]
            ranks = ranks[stays]
            lengths = lengths[merging] - 1

    def _with_heap(self, ids: np.ndarray, alive: np.ndarray) -> None:
        """One long fragment in n log n time, as a linked list whose stale heap entries are skipped."""
        symbols, size = ids.tolist(), len(ids)
        following = list(range(1, size + 1))
        preceding = list(range(-1, size))
        ranks = [*self._rank(ids[:-1], ids[1:]).tolist(), self._no_rank]
        heap = sorted(
            (rank, place) for place, rank in enumerate(ranks) if rank < self._no_rank
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if ranks[left] != rank:
                continue
            right = following[left]
            symbols[left], alive[right], ranks[right] = (
                int(self._merges[rank, 2]),
                False,
                self._no_rank,
            )
            following[left], preceding[following[right]] = following[right], left
            for place in (left, preceding[left]) if left else (left,):
                is_last = following[place] == size
                ranks[place] = (
                    self._no_rank
                    if is_last
                    else self._one_rank(symbols[place], symbols[following[place]])
                )
                if ranks[place] < self._no_rank:
                    heapq.heappush(heap, (ranks[place], place))
        ids[:] = symbols

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _pack_pair(left, right)
        slots = self._slot(pairs)
        probing = np.flatnonzero(self._is_other(slots, pairs))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._pairs)
            probing = probing[self._is_other(slots[probing], pairs[probing])]
        return self._ranks[slots]

    def _one_rank(self, left: int, right: int) -> int:
        return self._by_pair.get((left, right), self._no_rank)

    @cached_property
    def _by_pair(self) -> dict[tuple[int, int], int]:
        return {
            (left, right): rank
            for rank, (left, right, _) in enumerate(self._merges.tolist())
        }

    def _is_other(self, slots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        found = self._pairs[slots]
        return (found != pairs) & (found >= 0)

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return (
            pairs.view(np.uint64) * arrays.ODD_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)


def _pack_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
