"""Restore words obfuscated by look-alike characters, spacing or repetition.

Each observed word is modelled as the output of a noisy channel. Each character may be kept,
replaced by a letter it resembles, or deleted; these candidates form the arcs of a lattice. The
Viterbi algorithm finds the path with the lowest combined channel and character model cost.
Costs are negative log probabilities in hundredths of a nat.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from obsflow.llm.arrays import (
    sizes_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from obsflow.llm.text import Texts, byte_lookup_table

# Maps digits, symbols and Cyrillic homoglyphs to the letters they commonly replace.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
}
# Punctuation that can be decoded as a letter only when more of the word follows.
_NON_FINAL_CHARS = "!*("
# Characters inserted between letters to break up a word.
_SEPARATORS = " .-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"

_LOOK_ALIKE_COST = 150
_SEPARATOR_COST = 100
# Costs of deleting a repeated letter. Doubles are common in normal words, but longer runs aren't.
_DOUBLE_COST, _STRETCH_COST = 600, 30
# Cost of leaving a look-alike digit, symbol or non-Latin letter unchanged inside a word.
_LITERAL_COST = 300
# Prune paths whose cost exceeds the best path's by more than this.
_BEAM_THRESHOLD = 1500

# The model's alphabet: a word boundary, a to z, and five classes for all other letters. A state
# is the last three symbols of the current word.
_GAP, _SYMBOL_BITS, _ORDER = 0, 5, 4
_NUM_SYMBOLS = 1 << _SYMBOL_BITS
_STATE_BITS = _SYMBOL_BITS * (_ORDER - 1)
NUM_NGRAMS = _NUM_SYMBOLS**_ORDER

_EPSILON = -1
# Maximum characters per lattice (longer words are decoded in chunks), and lattices per batch.
_LATTICE_LENGTH, _LATTICES_AT_ONCE = 64, 8192


@dataclass(frozen=True)
class CharacterModel:
    """A character 4-gram model: the cost of each symbol given the previous three in the word."""

    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CharacterModel":
        """Build a model from :func:`count_char_ngrams` counts using Witten-Bell smoothing."""
        probability = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
        for order in range(1, _ORDER + 1):
            ngram_counts = counts.reshape(-1, *[_NUM_SYMBOLS] * order).sum(axis=0)
            num_types = np.maximum(
                np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
            )
            probability = (ngram_counts + num_types * probability) / (
                ngram_counts.sum(-1, keepdims=True) + num_types
            )
        costs = np.rint(-100 * np.log(probability)).astype(np.int16).ravel()
        # Consecutive word boundaries count as one, so repeats have zero cost.
        costs[_GAP] = 0
        return cls(costs)

    def restore(self, texts: Texts) -> Texts:
        """Return the most likely original texts. Unambiguous words are left unchanged."""
        units, offsets = texts.cut(_find_unit_boundaries(texts))
        dict_encoded = units.column().dictionary_encode()
        codes, code_offsets = _to_code_points(dict_encoded.dictionary)
        outputs = codes.copy()
        for positions, lattices in _build_lattices(codes, code_offsets):
            outputs[positions] = self._best_paths(lattices)
        is_emitted = outputs != _EPSILON
        restored = _from_code_points(
            outputs[is_emitted],
            sizes_to_offsets(segment_sums(is_emitted, code_offsets)),
        )
        return Texts.of(restored.take(dict_encoded.indices)).joined(offsets)

    def _best_paths(self, lattices: "_Lattices") -> np.ndarray:
        """Viterbi-decode all lattices at once and return the best output at each position."""
        starts = lattices.offsets[:-1]
        sizes = np.diff(lattices.offsets)
        lattice = np.arange(len(sizes))
        state = np.zeros_like(lattice)
        cost = np.zeros_like(lattice)
        backpointers = []
        for step in range(sizes.max()):
            active = np.flatnonzero(sizes[lattice] > step)
            position = starts[lattice[active]] + step
            fan_out = (
                lattices.arc_offsets[position + 1] - lattices.arc_offsets[position]
            )
            arc = concat_ranges(lattices.arc_offsets[position], fan_out)
            parent = np.repeat(active, fan_out)
            lattice = lattice[parent]
            state, cost = self._read(state[parent], cost[parent], lattices.symbols[arc])
            end_symbol = np.where(sizes[lattice] == step + 1, _GAP, _EPSILON)
            state, cost = self._read(state, cost + lattices.costs[arc], end_symbol)

            # Keep only the lowest-cost path per (lattice, state), as no other can be optimal.
            node = lattice << _STATE_BITS | state
            order = np.argsort(node << 24 | cost, kind="stable")
            best = order[run_offsets(node[order])[:-1]]
            beam_offsets = run_offsets(lattice[best])
            min_cost = np.repeat(
                np.minimum.reduceat(cost[best], beam_offsets[:-1]),
                np.diff(beam_offsets),
            )
            best = best[cost[best] <= min_cost + _BEAM_THRESHOLD]
            lattice = lattice[best]
            state = state[best]
            cost = cost[best]
            backpointers.append((lattice, parent[best], arc[best]))

        outputs = np.empty(lattices.offsets[-1], np.int32)
        paths = np.empty(0, np.int64)
        for step, (lattice, parent, arc) in reversed(list(enumerate(backpointers))):
            paths = np.concatenate([paths, np.flatnonzero(sizes[lattice] == step + 1)])
            outputs[starts[lattice[paths]] + step] = lattices.outputs[arc[paths]]
            paths = parent[paths]
        return outputs

    def _read(
        self, state: np.ndarray, cost: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ngram = state << _SYMBOL_BITS | np.maximum(symbol, 0)
        is_epsilon = symbol == _EPSILON
        next_state = (ngram & ((1 << _STATE_BITS) - 1)) * (symbol != _GAP)
        return (
            np.where(is_epsilon, state, next_state),
            cost + self.costs[ngram] * ~is_epsilon,
        )


@dataclass(frozen=True)
class _Lattices:
    """A batch of lattices in flat arrays. ``offsets`` groups positions by lattice, ``arc_offsets``
    groups arcs by position. Each arc has an output (a code point or epsilon), a symbol and a cost.
    """

    offsets: np.ndarray
    arc_offsets: np.ndarray
    outputs: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray


def count_char_ngrams(column: pa.Array) -> np.ndarray:
    """Count each of the :data:`NUM_NGRAMS` character n-grams in the words of the texts."""
    symbols = _symbols(_to_code_points(pc.utf8_replace_slice(column, 0, 0, " "))[0])
    symbols = np.append(symbols, _GAP)
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _ORDER):
        previous = np.roll(symbols, lag)
        in_word &= previous != _GAP
        ngrams |= previous * in_word << _SYMBOL_BITS * lag
    return np.bincount(ngrams[ngrams != _GAP], minlength=NUM_NGRAMS)


def _find_unit_boundaries(texts: Texts) -> np.ndarray:
    """Return word start offsets, treating three or more spaced-out characters as one word."""
    words = texts.words()
    size, first, last = (
        words.ends - words.starts,
        *texts.data[[words.starts, words.ends - 1]],
    )
    is_single = (
        size - (first >= 0xC0) - (byte_lookup_table(".,;:!?")[last] & (size > 1)) == 1
    )
    is_continuation = np.zeros(len(words) + 1, bool)
    is_continuation[1:-1] = (
        is_single[1:] & is_single[:-1] & (words.starts[1:] - words.ends[:-1] == 1)
    )
    is_continuation[words.offsets] = False
    is_continuation &= np.roll(is_continuation, 1) | np.roll(is_continuation, -1)
    return words.starts[~is_continuation[:-1]]


def _build_lattices(
    codes: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, _Lattices]]:
    """Yield batches of (covered positions, lattices) for the ambiguous units."""
    literal_costs, *edit_arcs = _build_channel_arcs(codes, offsets)
    starts = np.flatnonzero(concat_ranges(0, np.diff(offsets)) % _LATTICE_LENGTH == 0)
    sizes = np.diff(starts, append=len(codes))
    ambiguous = np.unique(np.searchsorted(starts, edit_arcs[0], side="right") - 1)
    starts = starts[ambiguous]
    sizes = sizes[ambiguous]
    positions = concat_ranges(starts, sizes)
    lattice_offsets = sizes_to_offsets(sizes)

    literal_arcs = (positions, codes[positions], literal_costs[positions])
    arc_positions, outputs, costs = map(np.concatenate, zip(literal_arcs, edit_arcs))
    order = np.argsort(arc_positions, kind="stable")
    arc_offsets = run_offsets(arc_positions[order])
    outputs = outputs[order]
    costs = costs[order]
    symbols = np.where(outputs == _EPSILON, _EPSILON, _symbols(outputs))
    for low, high in pairwise([*range(0, len(sizes), _LATTICES_AT_ONCE), len(sizes)]):
        start = lattice_offsets[low]
        end = lattice_offsets[high]
        batch_offsets = (
            lattice_offsets[low : high + 1] - start,
            arc_offsets[start : end + 1],
        )
        yield positions[start:end], _Lattices(*batch_offsets, outputs, symbols, costs)


def _build_channel_arcs(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the cost of keeping each character, and each edit arc's position, output and cost.

    Only units with a Latin letter get edit arcs, so numbers and other scripts are left unchanged.
    """
    unit = owners(np.diff(offsets))
    symbols = _symbols(codes)
    is_latin = (symbols != _GAP) & (codes < 128)
    in_word = (segment_sums(is_latin, offsets) > 0)[unit]
    is_look_alike = _is_any_of(codes, "".join(LOOK_ALIKES)) & in_word
    cum_word_chars = sizes_to_offsets(
        (symbols != _GAP) | is_look_alike & ~_is_any_of(codes, _NON_FINAL_CHARS)
    )
    word_continues = cum_word_chars[1:] < cum_word_chars[offsets[1:]][unit]
    is_inner = (
        word_continues
        & (cum_word_chars[:-1] > cum_word_chars[offsets[:-1]][unit])
        & in_word
    )
    is_look_alike &= word_continues | ~_is_any_of(codes, _NON_FINAL_CHARS)

    run_lengths = np.diff(run_offsets(np.where(is_latin, codes | 32, codes), unit))
    repeats = np.flatnonzero(
        (concat_ranges(0, run_lengths) > 0)
        & ((symbols != _GAP) | is_look_alike)
        & in_word
    )
    is_double = np.repeat(run_lengths, run_lengths)[repeats] == 2
    arcs = [
        (repeats, _EPSILON, np.where(is_double, _DOUBLE_COST, _STRETCH_COST)),
        (
            np.flatnonzero(_is_any_of(codes, _SEPARATORS) & is_inner),
            _EPSILON,
            _SEPARATOR_COST,
        ),
    ]
    look_alike_positions = np.flatnonzero(is_look_alike)
    for char, letters in LOOK_ALIKES.items():
        positions = look_alike_positions[codes[look_alike_positions] == ord(char)]
        arcs += [(positions, ord(letter), _LOOK_ALIKE_COST) for letter in letters]
    is_digit = _is_any_of(codes, string.digits)
    literal_costs = _LITERAL_COST * (is_look_alike & (word_continues | is_digit))
    return literal_costs, *map(
        np.concatenate, zip(*(np.broadcast_arrays(*arc) for arc in arcs))
    )


def _is_any_of(codes: np.ndarray, characters: str) -> np.ndarray:
    targets = list(map(ord, characters))
    return (np.bincount(targets, minlength=max(targets) + 2) > 0).take(
        codes, mode="clip"
    )


def _symbols(codes: np.ndarray) -> np.ndarray:
    return _build_symbol_table().take(codes, mode="clip")


@cache
def _build_symbol_table() -> np.ndarray:
    def to_symbol(char: str) -> int:
        lower_code = ord(char.lower()[0])
        return lower_code - ord("a") + 1 if char.isascii() else 27 + lower_code % 5

    return np.array(
        [
            to_symbol(char) if char.isalpha() else _GAP
            for char in map(chr, range(1 << 16))
        ]
    )


def _to_code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined = Texts.of(column).data.tobytes().decode()
    codes = np.frombuffer(joined.encode("utf-32-le"), "<i4")
    return codes, sizes_to_offsets(pc.utf8_length(column).to_numpy())


def _from_code_points(codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    data = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
    starts = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    return Texts(data, starts[offsets]).column()
