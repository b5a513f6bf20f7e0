"""Interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998)."""

from dataclasses import dataclass
from functools import partial

import numpy as np

from obsflow.llm.arrays import (
    find_sorted,
    owners,
    pack_keys,
    approx_argsort,
    run_offsets,
    segment_sums,
)

# Count-of-counts bins run from 0 to this value. The last bin also includes all higher counts.
NUM_COUNT_BINS = 5

# Discounts for counts of 0, 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = np.array([0.0, 0.5, 1.0, 1.5])


def estimate_discounts(histogram: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from a count-of-counts histogram."""
    if not histogram[1:5].all():
        return _FALLBACK_DISCOUNTS
    count = np.arange(1, 4)
    base_discount = histogram[1] / (histogram[1] + 2 * histogram[2])
    discounts = (
        count - (count + 1) * base_discount * histogram[count + 1] / histogram[count]
    )
    return np.append(0.0, discounts) if (discounts > 0).all() else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class SmoothingStats:
    """Global statistics needed by every shard: a count-of-counts histogram per n-gram order."""

    tallies: dict[int, np.ndarray]

    def discounts(self, order: int) -> np.ndarray:
        """Return the discounts for n-grams of the given order."""
        return estimate_discounts(self.tallies[order])

    def word_probabilities(self, continuation_counts: np.ndarray) -> np.ndarray:
        """Compute unigram probabilities from continuation counts. Unknown words have a count of 0."""
        discounts = self.discounts(1)
        histogram = self.tallies[1]
        num_bigrams = self.tallies[2].sum()
        if not num_bigrams:
            return np.ones(len(continuation_counts))
        backoff_mass = histogram @ discounts.take(
            np.arange(len(histogram)), mode="clip"
        )
        discounted_counts = continuation_counts - discounts.take(
            continuation_counts, mode="clip"
        )
        return (discounted_counts + backoff_mass / (histogram.sum() + 1)) / num_bigrams


class NgramTable:
    """N-grams of one order, sorted by context and word. Must hold all n-grams of each context."""

    def __init__(
        self,
        contexts: np.ndarray,
        words: np.ndarray,
        counts: np.ndarray,
        discounts: np.ndarray,
    ) -> None:
        offsets = run_offsets(contexts)
        self._discount = partial(discounts.take, mode="clip")
        self._contexts = contexts[offsets[:-1]]
        # The last entries are sentinels for unseen n-grams and contexts.
        self._ngrams = np.append(
            pack_keys(owners(np.diff(offsets)), words), ~np.uint64(0)
        )
        self._starts = offsets
        self._has_several = np.append(np.diff(offsets) > 1, False)
        self.counts = np.append(counts, 0)
        self._totals = np.append(segment_sums(counts, offsets), 0)
        self._freed = np.append(
            segment_sums(self._discount(counts), offsets, np.float64), 0.0
        )

    def locate(
        self, contexts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each context and n-gram, or the trailing sentinel's if unseen."""
        offsets = run_offsets(contexts)
        context_idx = find_sorted(self._contexts, contexts[offsets[:-1]]).repeat(
            np.diff(offsets)
        )
        # Only contexts with multiple n-grams need a binary search.
        ngram_idx = self._starts.take(context_idx)
        lookup_keys = pack_keys(context_idx, words)
        search_idx = np.flatnonzero(self._has_several.take(context_idx))
        search_idx = search_idx[approx_argsort(lookup_keys[search_idx])]
        ngram_idx[search_idx] = self._ngrams.searchsorted(lookup_keys[search_idx])
        return context_idx, np.where(
            self._ngrams.take(ngram_idx) == lookup_keys, ngram_idx, self._starts[-1]
        )

    def interpolate(
        self,
        context_idx: np.ndarray,
        ngram_idx: np.ndarray,
        lower_probs: np.ndarray,
        leave_one_out: np.ndarray,
    ) -> np.ndarray:
        """Return the probabilities of the indexed n-grams, interpolated with the lower order.

        Where ``leave_one_out`` is true, one occurrence of the n-gram is excluded from the counts.
        """
        stored_count = self.counts[ngram_idx]
        count = stored_count - leave_one_out
        total = self._totals[context_idx] - leave_one_out
        discount = self._discount(count)
        backoff_mass = (
            self._freed[context_idx] - self._discount(stored_count) + discount
        )
        return np.divide(
            count - discount + backoff_mass * lower_probs,
            total,
            out=lower_probs.copy(),
            where=total > 0,
        )
