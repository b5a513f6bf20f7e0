"""Exact substring deduplication using seed-and-extend matching.

1. Every window of ``min_words`` words selects an anchor: the word n-gram in it with the minimum
   hash (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). Adjacent windows mostly share an
   anchor, so there are few seeds, and identical windows always do, so no duplicate is missed.
2. Seeds are joined on their anchor. Each is paired with one representative seed (the ``leader``)
   rather than with all the others, and the match is extended word by word in both directions.
3. Two seeds may share a window that their leader lacks. These few windows are resolved exactly by
   counting their fingerprints.
4. Overlapping matches of at least ``min_words`` words are merged into maximal duplicate spans.

Words and windows are compared by 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.arrays import (
    range_mask,
    from_list_array,
    find_duplicates,
    sizes_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_list_array,
)
from obsflow.llm.batches import (
    Columns,
    join_results,
    map_batches,
    row_keys,
    sanitized_text,
    with_batch_columns,
)
from obsflow.llm.text import Spans, Texts, rolling_hashes
from obsflow.operators.skew import join_repeated_keys
from obsflow.session import get_shuffle_partitions
from obsflow.storage.scratch import materialise

_DOC_KEY = ("doc", "edition")

# A seed spans the word range [start, end) covered by the windows that selected its anchor.
# In both tables, a row with a null hash is a span that is already known to be a duplicate.
_SEEDS_SCHEMA = (
    "doc long, edition int, start int, end int, anchor_start int, anchor long"
)
_MATCHES_SCHEMA = "doc long, edition int, start int, end int, fingerprint long"
_CLEANED_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start:int,end:int>>"

# A hot anchor's seeds are salted into groups of about this size, each with a copy of the leader.
_SEEDS_PER_GROUP = 64


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 10
) -> DataFrame:
    """Remove from each ``text`` every span of at least ``min_words`` words that occurs elsewhere.

    Words are split on ASCII whitespace and must match exactly. All occurrences are removed with
    their trailing whitespace, including those within a single document; texts without duplicates
    are unchanged. Adds ``n_words`` (before removal), ``n_removed`` and ``repeats`` (the maximal
    duplicate spans as word ranges). ``anchor_words`` affects only performance.

    Null texts become empty strings. Duplicate rows count as duplicates of each other, and rows
    with null or non-unique ids are treated like any other document.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("an anchor must have at least one word and at most min_words")
    finder = _RepeatFinder(min_words, anchor_words)
    texts = docs.select(
        *(key.alias(name) for name, key in row_keys().items()), sanitized_text()
    )
    seeds = materialise(
        map_batches(texts, finder.seed, _SEEDS_SCHEMA), "seeds", bulky=True
    )
    pairs = _pair_with_representatives(texts, seeds.filter(F.isnotnull("anchor")))
    matches = materialise(
        map_batches(pairs, finder.extend, _MATCHES_SCHEMA), "matches", bulky=True
    )
    unresolved = matches.filter(F.isnotnull("fingerprint"))

    span_cols = (*_DOC_KEY, F.struct("start", "end").alias("stretch"))
    duplicate_spans = (
        join_repeated_keys(unresolved, "fingerprint", [*_DOC_KEY, "start"])
        .select(*span_cols)
        .union(matches.filter(F.isnull("fingerprint")).select(*span_cols))
        .union(seeds.filter(F.isnull("anchor")).select(*span_cols))
    )
    spans_per_doc = (
        duplicate_spans.distinct()
        .groupBy(*_DOC_KEY)
        .agg(F.collect_list("stretch").alias("repeats"))
    )
    docs_with_spans = join_results(docs, spans_per_doc, **row_keys())
    inputs = (sanitized_text(), F.col("repeats")["start"], F.col("repeats")["end"])
    return with_batch_columns(docs_with_spans, _remove_spans, _CLEANED_SCHEMA, *inputs)


def _pair_with_representatives(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """Pair each seed that shares an anchor with that anchor's leader, including both excerpts."""
    # The seed with the lowest hash is the leader, which spreads leaders across documents.
    seed_hash = F.xxhash64(*_DOC_KEY, "anchor_start")
    candidates = join_repeated_keys(
        seeds, "anchor", [*_DOC_KEY, "start"], leader=F.min(seed_hash)
    )
    seed = F.struct("start", "end", "anchor_start", "anchor", "count", "leader")
    # Collect as a set; otherwise each duplicate row of a document would get every copy's seeds.
    seeds_per_doc = candidates.groupBy(*_DOC_KEY).agg(
        F.collect_set(seed).alias("seeds")
    )
    schema = f"{_SEEDS_SCHEMA}, count long, leader long, excerpt string"
    excerpts = map_batches(
        texts.join(seeds_per_doc, list(_DOC_KEY)), _extract_seed_texts, schema
    )

    num_partitions = F.lit(get_shuffle_partitions(texts.sparkSession))
    num_groups = F.least(F.ceil(F.col("count") / _SEEDS_PER_GROUP), num_partitions)
    leader_salts = F.when(
        seed_hash == F.col("leader"), F.sequence(F.lit(0).cast("long"), num_groups - 1)
    )
    salt = F.explode(leader_salts.otherwise(F.array(F.pmod(seed_hash, num_groups))))
    seed_record = F.struct(*_DOC_KEY, "start", "end", "anchor_start", "excerpt")
    window_spec = Window.partitionBy("anchor", "salt").orderBy(seed_hash)
    window_spec = window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paired = excerpts.withColumn("salt", salt).select(
        "count",
        seed_record.alias("seed"),
        F.first(seed_record).over(window_spec).alias("leader"),
        F.row_number().over(window_spec).alias("place"),
    )
    return paired.filter(F.col("place") > 1)


@dataclass(frozen=True)
class _RepeatFinder:
    """Vectorised seed and extend steps for a given minimum match length and anchor length."""

    min_words: int
    anchor_words: int

    def seed(self, batch: pa.RecordBatch) -> Columns:
        """Generate the seeds for a batch of texts.

        Seeds with identical windows within the batch already match in full. They are reported as
        duplicates and only one is kept, so a word repeated a million times yields a single seed.
        """
        words = Texts.of(batch["text"]).words()
        windows, _ = words.windows(self.min_words)
        anchor_hashes = rolling_hashes(words.hashes, self.anchor_words)
        anchor_starts = _sliding_argmin(
            anchor_hashes, self.min_words - self.anchor_words + 1
        )[windows]
        offsets = run_offsets(anchor_starts)
        start = windows[offsets[:-1]]
        end = windows[offsets[1:] - 1] + self.min_words
        content_hashes = segment_sums(
            rolling_hashes(words.hashes, self.min_words)[windows], offsets, np.uint64
        )
        has_duplicate, is_redundant = find_duplicates(content_hashes)
        dup_start, dup_end = _merge_spans(
            words, start[has_duplicate], end[has_duplicate]
        )

        anchor_starts = anchor_starts[offsets[:-1]][~is_redundant]
        start = np.append(start[~is_redundant], dup_start)
        end = np.append(end[~is_redundant], dup_end)
        text_idx = words.owners[start]
        word_offset = words.offsets[text_idx]
        return {name: batch[name].take(text_idx) for name in _DOC_KEY} | {
            "start": start - word_offset,
            "end": end - word_offset,
            "anchor_start": np.append(anchor_starts, dup_start) - word_offset,
            "anchor": _pad_with_nulls(anchor_hashes[anchor_starts], len(dup_start)),
        }

    def extend(self, pairs: pa.RecordBatch) -> Columns:
        """Return seed-leader matches of at least ``min_words`` words, plus unresolved windows."""
        seed = _PairSide(pairs["seed"])
        leader = _PairSide(pairs["leader"])
        left_len = np.minimum(seed.before, leader.before)
        right_len = np.minimum(seed.after, leader.after)
        pair_idx = owners(left_len + right_len)
        shift = concat_ranges(-left_len, left_len + right_len)
        mismatch = seed.word_at(pair_idx, shift) != leader.word_at(pair_idx, shift)
        pair_idx, shift, is_left = (
            pair_idx[mismatch],
            shift[mismatch],
            shift[mismatch] < 0,
        )
        np.minimum.at(left_len, pair_idx[is_left], -shift[is_left] - 1)
        np.minimum.at(right_len, pair_idx[~is_left], shift[~is_left])
        is_match = left_len + right_len >= self.min_words

        windows, counts = seed.words.windows(self.min_words)
        pair_idx = owners(counts)
        shift = windows - seed.anchor_word[pair_idx]
        is_unresolved = (shift < -left_len[pair_idx]) | (
            shift + self.min_words > right_len[pair_idx]
        )
        is_unresolved &= pairs["count"].to_numpy()[pair_idx] > 2
        windows = windows[is_unresolved]
        pair_idx = pair_idx[is_unresolved]
        shift = shift[is_unresolved]
        fingerprints = rolling_hashes(seed.words.hashes, self.min_words)[windows]

        parts = [
            seed.stretches(pair_idx, shift, shift + self.min_words),
            seed.stretches(is_match, -left_len[is_match], right_len[is_match]),
            leader.stretches(is_match, -left_len[is_match], right_len[is_match]),
        ]
        spans = {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }
        return spans | {
            "fingerprint": _pad_with_nulls(fingerprints, 2 * is_match.sum())
        }


class _PairSide:
    """One side of a batch of seed pairs. Words are indexed relative to the anchor's first word."""

    def __init__(self, seeds: pa.StructArray) -> None:
        self._column = lambda name: seeds.field(name).to_numpy().astype(np.int64)
        self.words = Texts.of(seeds.field("excerpt")).words()
        self.before = self._column("anchor_start") - self._column("start")
        self.after = self._column("end") - self._column("anchor_start")
        self.anchor_word = self.words.offsets[:-1] + self.before

    def word_at(self, pair_idx: np.ndarray, shift: np.ndarray) -> np.ndarray:
        return self.words.hashes[self.anchor_word[pair_idx] + shift]

    def stretches(
        self, pair_idx: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> Columns:
        anchor_start = self._column("anchor_start")[pair_idx]
        doc_keys = {name: self._column(name)[pair_idx] for name in _DOC_KEY}
        return doc_keys | {"start": anchor_start + start, "end": anchor_start + end}


def _extract_seed_texts(batch: pa.RecordBatch) -> Columns:
    """Explode ``seeds`` into one row per seed, with the excerpt of text that it spans."""
    texts = Texts.of(batch["text"])
    seeds = batch["seeds"].flatten()
    words = texts.words()
    text_idx = owners(batch["seeds"].value_lengths().to_numpy())
    start, end = (
        words.offsets[text_idx] + seeds.field(name).to_numpy()
        for name in ("start", "end")
    )
    excerpts = texts.excerpts(words.starts[start], words.ends[end - 1]).column()
    doc_keys = {name: batch[name].take(text_idx) for name in _DOC_KEY}
    return doc_keys | dict(zip(seeds.type.names, seeds.flatten()), excerpt=excerpts)


def _remove_spans(column: pa.Array, starts: pa.Array, ends: pa.Array) -> Columns:
    texts = Texts.of(column)
    words, (starts, sizes), (ends, _) = (
        texts.words(),
        from_list_array(starts),
        from_list_array(ends),
    )
    word_offset = words.offsets[owners(sizes)]
    start, end = _merge_spans(words, word_offset + starts, word_offset + ends)
    text_idx = words.owners[start]
    offsets = np.searchsorted(start, words.offsets)

    next_word_start = np.append(words.starts, len(texts.data))[end]
    lengths = (
        np.minimum(next_word_start, texts.offsets[text_idx + 1]) - words.starts[start]
    )
    data = np.delete(texts.data, concat_ranges(words.starts[start], lengths))
    bounds = [start - words.offsets[text_idx], end - words.offsets[text_idx]]
    return {
        "text": Texts(
            data, texts.offsets - sizes_to_offsets(segment_sums(lengths, offsets))
        ).column(),
        "n_words": words.counts,
        "n_removed": segment_sums(end - start, offsets),
        "repeats": to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), offsets
        ),
    }


def _merge_spans(
    words: Spans, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word ranges within each text."""
    mask = range_mask(len(words), starts, ends)
    offsets = run_offsets(mask, words.owners)
    return offsets[:-1][mask[offsets[:-1]]], offsets[1:][mask[offsets[:-1]]]


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` values."""
    indices, current_width = np.arange(len(values)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        right_is_smaller = values[step:] < values[:-step]
        indices = indices[:-step] + right_is_smaller * (
            indices[step:] - indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width += step
    return indices


def _pad_with_nulls(hashes: np.ndarray, num_nulls: int) -> pa.Array:
    return pa.concat_arrays(
        [pa.array(hashes.view(np.int64)), pa.nulls(num_nulls, pa.int64())]
    )
