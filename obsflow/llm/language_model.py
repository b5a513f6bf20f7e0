"""A Kneser-Ney trigram model with counts sharded across the cluster.

A trigram ``first middle last`` is sharded by its middle word. The same shard holds the bigrams that
start with that word, so a single join of the corpus with the counts covers both orders. A hot middle
word is salted across several shards by the preceding word, and its bigrams are replicated to each
of them.

Each row stores many n-grams as packed arrays, one per column. Words are represented by a 31-bit hash
of their text, with A to Z lowercased; the vocabulary is open.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.arrays import (
    look_up,
    mix64,
    owners,
    pack_keys,
    concat_ranges,
    fast_mod,
    approx_argsort,
    run_offsets,
    segment_sums,
)
from obsflow.llm.batches import (
    MEBIBYTE,
    Columns,
    rebatch_by_bytes,
    map_batches,
    map_groups,
    pack_arrays,
    runs,
    unpack_array,
    sanitized_text,
)
from obsflow.llm.kneser_ney import NUM_COUNT_BINS, NgramTable, SmoothingStats
from obsflow.llm.text import Spans, Texts, is_space
from obsflow.operators.layout import union_all
from obsflow.storage.scratch import materialise

# Boundary token: appears twice before a text's first word and once after its last.
_EDGE = 0
# Sentinel ``last`` value for a bigram entry that only stores its middle word's ``predecessors``.
_ITSELF = 1

# A bigram's ``count`` is its continuation count (distinct preceding words), and ``predecessors`` is
# the continuation count of its last word. Columns not listed here are int32.
_TYPES = dict.fromkeys(("count", "doc_id", "log_units"), np.int64) | {
    "in_model": np.bool_
}
_TRIGRAMS = "shard int, first binary, middle binary, last binary, count binary"
_PARTIAL_BIGRAMS = "shard int, middle binary, last binary, count binary"
_BIGRAMS = f"{_PARTIAL_BIGRAMS}, predecessors binary"
_QUESTIONS = "shard int, first binary, middle binary, last binary, doc_id binary, in_model binary"
_ANSWERS = "block int, doc_id binary, count binary, log_units binary"
_TOTALS = "doc_id long, count long, log_units long"

# Partitioning is planned on a 1-in-N sample of the documents. This doesn't affect the results.
_PLANNING_SHARE = 16
_MAX_SHARDS = 1 << 18
# Target lookups per task. Each task needs a replica of its shard, which must be small by comparison.
_TASK_QUESTIONS = 10_000_000
# Number of documents per block when aggregating scores.
_BLOCK_DOCS = 20_000
_BATCH_BYTES = 4 * MEBIBYTE
# Texts are tokenised in slices small enough for the working arrays to fit in the CPU cache.
_SLICE_BYTES = MEBIBYTE // 2
# Fixed-point unit for log probabilities, so that sums don't depend on the order of addition.
_LOG_UNIT = 2.0**-24


@dataclass(frozen=True)
class _Sharding:
    """Maps n-grams to shards. The frequency threshold allows at most ``4 * shards`` hot words."""

    shards: int
    busy_words: np.ndarray
    spreads: np.ndarray

    def spread(self, middle: np.ndarray) -> np.ndarray:
        return look_up(self.busy_words, self.spreads, middle, 1)

    def may_reach(self, middle: np.ndarray, shards: range) -> np.ndarray:
        """Return a mask of the middle words with trigrams in ``shards``, with a few false positives."""
        distance = (shards[-1] - self.busy_words) % self.shards
        hot_bitmap = np.zeros(1 << 16, bool)
        hot_bitmap[self.busy_words[distance < len(shards) + self.spreads - 1] >> 15] = (
            True
        )
        base_in_range = fast_mod(shards[-1] - middle, self.shards) < len(shards)
        return base_in_range | hot_bitmap.take(middle >> 15)

    def shard(self, first: np.ndarray, middle: np.ndarray) -> np.ndarray:
        # Prefilter on the high bits so that most words skip the hot-word lookup.
        hot_bitmap = np.zeros(1 << 16, bool)
        hot_bitmap[self.busy_words >> 15] = True
        shard_ids = fast_mod(middle, self.shards)
        hot_idx = np.flatnonzero(hot_bitmap.take(middle >> 15))
        shard_ids[hot_idx] = (
            shard_ids[hot_idx] + first[hot_idx] % self.spread(middle[hot_idx])
        ) % self.shards
        return shard_ids


@dataclass(frozen=True)
class LanguageModel:
    """Materialised n-gram counts with their sharding scheme and smoothing statistics."""

    trigrams: DataFrame
    bigrams: DataFrame
    sharding: _Sharding
    smoothing: SmoothingStats


def fit_language_model(
    training_docs: DataFrame, shard_words: int = 500_000
) -> LanguageModel:
    """Fit the model by counting all trigrams, with about ``shard_words`` words per shard."""
    texts = training_docs.select("doc_id", sanitized_text())
    sharding = _plan_shards(texts, shard_words)
    partial_trigrams = map_batches(
        texts, partial(_count_trigrams, sharding), _TRIGRAMS, _BATCH_BYTES
    )
    trigrams = map_groups(
        partial_trigrams, ["shard"], partial(_sum_trigrams, sharding), _TRIGRAMS
    )
    trigrams = materialise(trigrams, "trigrams", bulky=True)
    partial_bigrams = map_batches(
        trigrams, partial(_count_bigrams, sharding), _PARTIAL_BIGRAMS
    )
    bigrams = map_groups(
        partial_bigrams, ["shard"], partial(_sum_bigrams, sharding), _BIGRAMS
    )
    bigrams = materialise(bigrams, "bigrams", bulky=True)
    return LanguageModel(
        trigrams,
        bigrams,
        sharding,
        _compute_smoothing_stats(trigrams, bigrams, sharding),
    )


def log_probabilities(
    docs: DataFrame,
    model: LanguageModel,
    in_model: Column | bool = False,
    waves: int = 7,
) -> DataFrame:
    """Return ``n_predictions`` (words plus an end token) and ``log_probability`` per ``doc_id``.

    ``in_model`` flags the documents in the training set. Their words are scored leave-one-out, each
    with its own occurrence excluded from the counts, so they are comparable with unseen documents.

    The corpus's trigrams are twice the size of its text, so they are joined with the shards in
    ``waves`` passes. Each wave rescans the corpus but needs only a fraction of the scratch disk.
    """
    in_model = F.lit(in_model).eqNullSafe(True).alias("in_model")
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text(), in_model)
    texts = texts.filter(F.isnotnull("doc_id"))
    waves = min(waves, model.sharding.shards)
    replica_counts = _plan_shard_replicas(texts, model.sharding)
    num_blocks = ceil((texts.count() + 1) / _BLOCK_DOCS)
    score_fn = partial(_score_lookups, model.smoothing, num_blocks)
    wave_totals = []
    for start, stop in pairwise(
        model.sharding.shards * n // waves for n in range(waves + 1)
    ):
        wave_rows = _assign_wave_to_replicas(
            texts, model, replica_counts, range(start, stop)
        )
        scores = map_groups(
            wave_rows, ["shard", "helper"], score_fn, _ANSWERS, order=["part"]
        )
        totals = map_groups(scores, ["block"], _sum_scores, _TOTALS)
        wave_totals.append(materialise(totals, "log-probabilities", bulky=True))
    log_probability = (F.sum("log_units") * _LOG_UNIT).alias("log_probability")
    by_doc = union_all(wave_totals).groupBy("doc_id")
    return by_doc.agg(F.sum("count").alias("n_predictions"), log_probability)


def _plan_shards(texts: DataFrame, shard_words: int) -> _Sharding:
    def estimate_word_counts(batch: pa.RecordBatch) -> Columns:
        words, counts = np.unique(_trigrams(batch)["middle"], return_counts=True)
        return {"word": words, "count": counts * _PLANNING_SHARE}

    counts = map_batches(
        _sample_for_planning(texts),
        estimate_word_counts,
        "word int, count long",
        _BATCH_BYTES,
    )
    counts = materialise(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    total_words = counts.agg(F.sum("count")).first()[0] or 1
    num_shards = min(ceil(total_words / shard_words), _MAX_SHARDS)
    num_salts = F.least(
        F.ceil(F.col("count") * 4 * num_shards / total_words), F.lit(num_shards)
    ).alias("spread")
    hot_words = (
        counts.select("word", num_salts).filter("spread > 1").toArrow().sort_by("word")
    )
    return _Sharding(
        num_shards, hot_words["word"].to_numpy(), hot_words["spread"].to_numpy()
    )


def _plan_shard_replicas(texts: DataFrame, sharding: _Sharding) -> DataFrame:
    """Return the replica count for each shard that gets too many lookups for a single task."""

    def count_lookups(batch: pa.RecordBatch) -> Columns:
        trigrams = _trigrams(batch)
        shard_ids = sharding.shard(trigrams["first"], trigrams["middle"])
        return dict(zip(("shard", "count"), np.unique(shard_ids, return_counts=True)))

    lookup_counts = map_batches(
        _sample_for_planning(texts),
        count_lookups,
        "shard int, count long",
        _BATCH_BYTES,
    )
    num_replicas = F.ceil(F.sum("count") * _PLANNING_SHARE / _TASK_QUESTIONS).alias(
        "helpers"
    )
    return materialise(
        lookup_counts.groupBy("shard").agg(num_replicas).filter("helpers > 1"),
        "helpers",
    )


def _sample_for_planning(texts: DataFrame) -> DataFrame:
    return texts.filter(F.xxhash64("doc_id") % _PLANNING_SHARE == 0)


def _build_word_stream(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's word ids with boundary tokens between texts, and per-text trigram offsets."""
    lowercased = pc.ascii_lower(batch["text"]).cast(pa.string())
    # Append a space to each text so that every word ends at whitespace and one scan finds them all.
    texts = Texts.of(pc.binary_join_element_wise(lowercased, "", " "))
    ends = np.flatnonzero(is_space(texts.data))
    starts = np.append(0, ends[:-1] + 1)
    tokens = Spans(texts.data, starts, ends, ends.searchsorted(texts.offsets))
    word_ids = np.maximum((mix64(tokens.hashes) >> 33).astype(np.int32), 2)
    is_empty = starts == ends
    offsets = tokens.offsets - np.flatnonzero(is_empty).searchsorted(tokens.offsets)
    stream = np.insert(word_ids[~is_empty], np.append(0, offsets), _EDGE)
    return stream, offsets + np.arange(len(offsets))


def _to_trigrams(
    first: np.ndarray, middle: np.ndarray, last: np.ndarray
) -> dict[str, np.ndarray]:
    """Build trigrams from adjacent words in a stream, resetting the context at text boundaries."""
    return {"first": first * (middle != _EDGE), "middle": middle, "last": last}


def _trigrams(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Return the three word ids of every trigram in a batch of texts."""
    stream, _ = _build_word_stream(batch)
    return _to_trigrams(stream[:-2], stream[1:-1], stream[2:])


def _count_trigrams(sharding: _Sharding, batch: pa.RecordBatch) -> Columns:
    trigrams = _trigrams(batch)
    trigrams["count"] = np.ones(len(trigrams["last"]), np.int64)
    counts = _sum_by_key(trigrams, ("middle", "first", "last"))
    return pack_arrays(
        "shard", sharding.shard(counts["first"], counts["middle"]), **counts
    )


def _sum_trigrams(
    sharding: _Sharding, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    counts = _sum_packed_batches(slices, ("middle", "first", "last"))
    yield pack_arrays(
        "shard", sharding.shard(counts["first"], counts["middle"]), **counts
    )


def _count_bigrams(sharding: _Sharding, trigrams: pa.RecordBatch) -> Columns:
    suffixes = _unpack_batches([trigrams], ("last", "middle"))
    counts = _sum_by_key(
        suffixes | {"count": np.ones(len(suffixes["last"]), np.int64)},
        ("last", "middle"),
    )
    return pack_arrays("shard", counts["last"] % sharding.shards, **counts)


def _sum_bigrams(
    sharding: _Sharding, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Aggregate bigrams sharded by last word, add ``predecessors``, and reshard by middle word."""
    counts = _sum_packed_batches(slices, ("last", "middle"))
    offsets = run_offsets(counts["last"])
    words = counts["last"][offsets[:-1]]
    predecessors = np.diff(offsets).astype(np.int32)
    bigrams = {
        "middle": np.append(counts["middle"], words),
        "last": np.append(counts["last"], np.full_like(words, _ITSELF)),
        "count": np.append(counts["count"], np.zeros_like(words)),
        "predecessors": np.append(np.repeat(predecessors, predecessors), predecessors),
    }
    num_salts = sharding.spread(bigrams["middle"])
    replicated = {
        name: np.repeat(column, num_salts) for name, column in bigrams.items()
    }
    yield pack_arrays(
        "shard",
        concat_ranges(bigrams["middle"], num_salts) % sharding.shards,
        **replicated,
    )


def _compute_smoothing_stats(
    trigrams: DataFrame, bigrams: DataFrame, sharding: _Sharding
) -> SmoothingStats:
    width = NUM_COUNT_BINS + 1

    def build_histogram(order: np.ndarray | int, counts: np.ndarray) -> Columns:
        cells = order * width + np.minimum(counts, NUM_COUNT_BINS)
        return {
            "cell": np.arange(4 * width),
            "ngrams": np.bincount(cells, minlength=4 * width),
        }

    def bin_trigram_counts(batch: pa.RecordBatch) -> Columns:
        return build_histogram(3, unpack_array(batch["count"], np.int64)[0])

    def bin_bigram_counts(batch: pa.RecordBatch) -> Columns:
        middle, sizes = unpack_array(batch["middle"], np.int32)
        is_primary = middle % sharding.shards == np.repeat(batch["shard"], sizes)
        last, count, predecessors = _unpack_batches(
            [batch], ("last", "count", "predecessors")
        ).values()
        is_unigram = last == _ITSELF
        return build_histogram(
            2 - is_unigram[is_primary],
            np.where(is_unigram, predecessors, count)[is_primary],
        )

    schema = "cell int, ngrams long"
    cells = map_batches(trigrams.select("count"), bin_trigram_counts, schema)
    cells = (
        cells.union(map_batches(bigrams, bin_bigram_counts, schema))
        .groupBy("cell")
        .sum("ngrams")
    )
    histograms = np.bincount(*cells.toArrow().columns, 4 * width).reshape(4, width)
    return SmoothingStats({order: histograms[order] for order in (1, 2, 3)})


def _assign_wave_to_replicas(
    texts: DataFrame, model: LanguageModel, replica_counts: DataFrame, shards: range
) -> DataFrame:
    """Union a wave's n-gram counts and lookups, and assign them to shard replicas (``helper``)."""
    lookup_fn = partial(_pack_lookups, model.sharding, shards)
    # The stored counts are sorted by shard, so Parquet predicate pushdown skips the other waves.
    in_wave = F.col("shard").between(shards[0], shards[-1])
    rows = map_batches(texts, lookup_fn, _QUESTIONS, _BATCH_BYTES).withColumn(
        "part", F.lit(2)
    )
    for part, counts in enumerate((model.trigrams, model.bigrams)):
        counts = counts.filter(in_wave).withColumn("part", F.lit(part))
        rows = rows.unionByName(counts, allowMissingColumns=True)

    num_replicas = F.coalesce("helpers", F.lit(1))
    hashed_replica = F.array(F.pmod(F.hash("doc_id"), num_replicas))
    all_replicas = F.sequence(F.lit(0), num_replicas - 1)
    replica_id = F.explode(
        F.when(F.isnull("doc_id"), all_replicas).otherwise(hashed_replica)
    )
    return rows.join(F.broadcast(replica_counts), "shard", "left").withColumn(
        "helper", replica_id
    )


def _pack_lookups(sharding: _Sharding, shards: range, batch: pa.RecordBatch) -> Columns:
    chunks = [
        _build_lookups(sharding, shards, texts)
        for texts in rebatch_by_bytes([batch], _SLICE_BYTES)
    ]
    lookups = {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }
    return pack_arrays("shard", lookups.pop("shard"), **lookups)


def _build_lookups(
    sharding: _Sharding, shards: range, texts: pa.RecordBatch
) -> dict[str, np.ndarray]:
    """Return the trigrams in ``shards`` with their document columns. A prefilter skips most others."""
    stream, offsets = _build_word_stream(texts)
    positions = np.flatnonzero(sharding.may_reach(stream[1:-1], shards))
    trigrams = _to_trigrams(*(stream[shift:].take(positions) for shift in range(3)))
    shard_ids = trigrams["shard"] = sharding.shard(
        trigrams["first"], trigrams["middle"]
    )
    selected = np.flatnonzero((shard_ids >= shards.start) & (shard_ids < shards.stop))
    doc_idx = owners(np.diff(selected.searchsorted(positions.searchsorted(offsets))))
    doc_columns = {
        name: np.asarray(texts[name]).take(doc_idx) for name in ("doc_id", "in_model")
    }
    return doc_columns | {
        name: column.take(selected) for name, column in trigrams.items()
    }


def _score_lookups(
    smoothing: SmoothingStats, blocks: int, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Load a shard's counts, then score its lookups one batch at a time."""
    counts: list[list[pa.RecordBatch]] = [[], []]
    for (part,), batches in runs(slices, ["part"]):
        if part < len(counts):
            counts[part] = list(batches)
            continue
        shard = _Shard(smoothing, *counts)
        for batch in batches:
            lookups = _unpack_batches(
                [batch], ("first", "middle", "last", "in_model", "doc_id")
            )
            doc_ids = lookups.pop("doc_id")
            # Lookups are several times faster when sorted in the same order as the counts.
            order = approx_argsort(pack_keys(lookups["middle"], lookups["first"]))
            terms = shard.log_terms(
                **{name: column[order] for name, column in lookups.items()}
            )
            log_units = np.empty(len(order), np.int64)
            offsets = run_offsets(doc_ids)
            log_units[order], doc_ids = (
                np.rint(terms / _LOG_UNIT),
                doc_ids[offsets[:-1]],
            )
            totals = {
                "count": np.diff(offsets),
                "log_units": segment_sums(log_units, offsets),
            }
            yield pack_arrays(
                "block",
                mix64(doc_ids.view(np.uint64)) % blocks,
                doc_id=doc_ids,
                **totals,
            )


def _sum_scores(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    yield _sum_packed_batches(slices, ["doc_id"], ("count", "log_units"))


class _Shard:
    """In-memory lookup tables for one shard's n-gram counts."""

    def __init__(
        self,
        smoothing: SmoothingStats,
        trigrams: list[pa.RecordBatch],
        bigrams: list[pa.RecordBatch],
    ) -> None:
        keys = ("middle", "first", "last")
        middle, first, last, count = _sort_by_key(
            _unpack_batches(trigrams, (*keys, "count")), keys
        ).values()
        self._trigrams = NgramTable(
            pack_keys(middle, first), last, count, smoothing.discounts(3)
        )

        bigram_columns = _unpack_batches(
            bigrams, ("middle", "last", "count", "predecessors")
        )
        middle, last, count, predecessors = _sort_by_key(
            bigram_columns, ("middle", "last")
        ).values()
        is_bigram = last != _ITSELF
        self._bigrams = NgramTable(
            middle[is_bigram], last[is_bigram], count[is_bigram], smoothing.discounts(2)
        )
        self._predecessors_of_last = np.append(predecessors[is_bigram], 0)
        self._predecessors_of = partial(
            look_up, middle[~is_bigram], predecessors[~is_bigram], default=0
        )
        self._lowest = smoothing.word_probabilities

    def log_terms(
        self,
        first: np.ndarray,
        middle: np.ndarray,
        last: np.ndarray,
        in_model: np.ndarray,
    ) -> np.ndarray:
        """Return one term per trigram. The terms of a whole text sum to its log probability.

        The shard has the last word's unigram probability only for bigrams seen in training. For an
        unseen bigram, that probability is just a multiplicative factor. So it is always divided out
        and replaced by the middle word's: over a whole text, the last and middle words are the same.
        """
        trigram_context_idx, trigram_idx = self._trigrams.locate(
            pack_keys(middle, first), last
        )
        bigram_context_idx, bigram_idx = self._bigrams.locate(middle, last)
        # Leaving out an n-gram's only occurrence decrements the lower-order continuation count.
        trigram_removed = in_model & (self._trigrams.counts[trigram_idx] == 1)
        bigram_removed = trigram_removed & (self._bigrams.counts[bigram_idx] == 1)
        predecessors = self._predecessors_of_last[bigram_idx]
        probability = self._lowest(predecessors - bigram_removed)
        probability = self._bigrams.interpolate(
            bigram_context_idx, bigram_idx, probability, trigram_removed
        )
        probability = self._trigrams.interpolate(
            trigram_context_idx, trigram_idx, probability, in_model
        )
        offsets = run_offsets(middle)
        middle_probability = self._lowest(
            self._predecessors_of(middle[offsets[:-1]])
        ).repeat(np.diff(offsets))
        return np.log(probability * (middle_probability / self._lowest(predecessors)))


def _unpack_batches(
    batches: Sequence[pa.RecordBatch], names: Iterable[str]
) -> dict[str, np.ndarray]:
    """Unpack the named binary columns and concatenate each across batches."""
    columns = {
        n: pa.chunked_array([batch[n] for batch in batches], pa.binary()) for n in names
    }
    return {
        name: unpack_array(column, _TYPES.get(name, np.int32))[0]
        for name, column in columns.items()
    }


def _sort_by_key(
    columns: dict[str, np.ndarray], keys: Sequence[str]
) -> dict[str, np.ndarray]:
    """Sort rows by a single key of any type, or by a composite key of word ids."""
    sort_key, *secondary_keys = (columns[key] for key in keys)
    order = (
        approx_argsort(pack_keys(sort_key, secondary_keys[0]))
        if secondary_keys
        else np.argsort(sort_key)
    )
    sort_key = sort_key[order]
    for i, words in enumerate(secondary_keys):
        sort_key = pack_keys(
            owners(np.diff(run_offsets(sort_key))) if i else sort_key, words[order]
        )
        # A stable sort is fast on nearly sorted input.
        permutation = np.argsort(sort_key, kind="stable")
        order, sort_key = order[permutation], sort_key[permutation]
    return {name: column[order] for name, column in columns.items()}


def _sum_by_key(
    columns: dict[str, np.ndarray], keys: Sequence[str]
) -> dict[str, np.ndarray]:
    """Group by ``keys`` and sum the other columns. The result is sorted by key."""
    columns = _sort_by_key(columns, keys)
    offsets = run_offsets(*(columns[key] for key in keys))
    return {
        name: column[offsets[:-1]] if name in keys else segment_sums(column, offsets)
        for name, column in columns.items()
    }


def _sum_packed_batches(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    value_cols: Sequence[str] = ("count",),
) -> dict[str, np.ndarray]:
    """Stream packed batches through :func:`_sum_by_key`, so memory scales with the distinct keys."""
    totals = _unpack_batches([], (*keys, *value_cols))
    for batch in rebatch_by_bytes(batches, 4 * _BATCH_BYTES):
        unpacked = _unpack_batches([batch], totals)
        totals = _sum_by_key(
            {name: np.append(totals[name], unpacked[name]) for name in totals}, keys
        )
    return totals
