"""Vectorised byte-pair encoding (BPE) merges over batches of words."""

import heapq
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from obsflow.llm.arrays import (
    sizes_to_offsets,
    pack_keys,
    concat_ranges,
    run_offsets,
    segment_sums,
)

_DELETED = -1


class MergeRules:
    """BPE merge rules ``(left, right, merged)`` over token ids. A rule's rank is its list index."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        for rank, (left, right, _) in enumerate(rules):
            if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) >= rank:
                raise ValueError(f"merge {rank} uses a token that a later merge makes")
        lefts, rights, self.results = np.array(rules, np.int32).reshape(-1, 3).T
        self._pairs = pd.Index(pack_keys(lefts, rights))
        # The last entry is a sentinel for rank -1 (no matching rule).
        self.levels = np.array([*_dependency_levels(rules), -1], np.int64)

    def ranks(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or -1 if no rule merges it."""
        return self._pairs.get_indexer(pack_keys(lefts, rights))

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the rules to concatenated, non-empty words; return the tokens and new offsets."""
        merged = _PairIndex(self, symbols, offsets).merge_all()
        keep_mask = merged != _DELETED
        return merged[keep_mask], sizes_to_offsets(segment_sums(keep_mask, offsets))


def _dependency_levels(rules: Sequence[tuple[int, int, int]]) -> Iterator[int]:
    """Yield a level for each rule, above that of any earlier rule it can overlap or depends on."""
    left_levels = Counter()
    right_levels = Counter()
    result_levels = Counter()
    for left, right, merged in rules:
        level = 1 + max(
            right_levels[left],
            left_levels[right],
            result_levels[left],
            result_levels[right],
        )
        for max_levels, token in (
            (left_levels, left),
            (right_levels, right),
            (result_levels, merged),
        ):
            max_levels[token] = max(max_levels[token], level)
        yield level


class _PairIndex:
    """Words stored as linked lists of symbols, with an index of mergeable pair positions.

    A merge only creates pairs of higher rank than its own, so one pass over the ranks in ascending
    order is equivalent to repeatedly merging each word's lowest-ranked pair. Order only matters
    between rules that interact, so all rules at one dependency level are applied together.
    """

    def __init__(
        self, merges: MergeRules, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._merges = merges
        # An extra sentinel position represents "no neighbour".
        self._edge = len(symbols)
        self._symbols = np.append(symbols, _DELETED).astype(np.int32)
        self._next = np.arange(1, self._edge + 2, dtype=np.int32)
        self._previous = self._next - 2
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = self._edge
        self._ranks = np.full(self._edge, -1, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        self._register(np.arange(self._edge, dtype=np.int32))

    def merge_all(self) -> np.ndarray:
        """Apply all merges and return the symbols, with ``_DELETED`` at the vacated positions."""
        while self._active:
            level = heapq.heappop(self._active)
            merged = self._merge(level, np.concatenate(self._positions.pop(level)))
            if len(merged):
                predecessors = self._previous[merged]
                is_new = predecessors != self._edge
                is_new[1:] &= predecessors[1:] != merged[:-1]
                self._register(np.concatenate([predecessors[is_new], merged]))
        return self._symbols[:-1]

    def _merge(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Apply a level's rules, skipping stale pairs, and return the sorted merge positions."""
        symbols = self._symbols
        next_pos = self._next
        ranks = self._ranks
        positions = np.sort(
            positions[self._merges.levels.take(ranks.take(positions)) == level]
        )
        # Deduplicate: a position appears twice if its pair was replaced by one of the same level.
        is_first = np.ones(len(positions), bool)
        is_first[1:] = positions[1:] != positions[:-1]
        positions = positions[is_first]
        right_pos = next_pos.take(positions)
        if (right_pos[:-1] == positions[1:]).any():
            # Pairs overlap in a run of identical symbols, so merge alternate pairs from the left.
            run_starts = np.flatnonzero(right_pos[:-1] != positions[1:]) + 1
            merge_mask = (
                concat_ranges(0, np.diff([0, *run_starts, len(positions)])) % 2 == 0
            )
            positions = positions[merge_mask]
            right_pos = right_pos[merge_mask]
        successors = next_pos.take(right_pos)
        symbols[positions] = self._merges.results[ranks.take(positions)]
        symbols[right_pos] = _DELETED
        ranks[positions] = ranks[right_pos] = -1
        next_pos[positions], self._previous[successors] = successors, positions
        return positions

    def _register(self, positions: np.ndarray) -> None:
        """Index the pairs that start at these positions by dependency level."""
        symbols = self._symbols
        positions = positions[self._next.take(positions) != self._edge]
        ranks = self._merges.ranks(
            symbols.take(positions), symbols.take(self._next[positions])
        )
        self._ranks[positions] = ranks
        entries = np.sort((self._merges.levels[ranks] << 32 | positions)[ranks >= 0])
        levels = entries >> 32
        positions = entries.astype(np.int32)
        offsets = run_offsets(levels).tolist()
        for level, start, end in zip(
            levels[offsets[:-1]].tolist(), offsets, offsets[1:]
        ):
            if level not in self._positions:
                self._positions[level] = []
                heapq.heappush(self._active, level)
            self._positions[level].append(positions[start:end])
