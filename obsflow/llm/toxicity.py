"""Score documents for toxicity after deobfuscating their text.

A single insult makes a text toxic regardless of its length, so the model is a noisy-OR: each
occurrence of a learnt feature (a word or word prefix, stored as a ``cue``) has an independent
probability of making the text toxic.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.arrays import (
    find_sorted,
    from_list_array,
    look_up,
    find_duplicates,
    owners,
    to_list_array,
)
from obsflow.llm.batches import (
    MEBIBYTE,
    Columns,
    map_batches,
    sanitized_text,
    with_batch_columns,
)
from obsflow.llm.deobfuscation import NUM_NGRAMS, CharacterModel, count_char_ngrams
from obsflow.llm.labelled import get_labelled_texts
from obsflow.llm.text import Texts, byte_lookup_table, salt_hashes
from obsflow.storage.scratch import materialise

# Word prefixes of these byte lengths are also features, so that inflected forms share weights.
_STEM_SIZES = (4, 5, 6, 7, 8)
_IS_LETTER = byte_lookup_table(string.ascii_letters) | (np.arange(256) >= 0x80)

# The maximum number of candidate features, and the minimum toxic document frequency of each.
_MAX_CANDIDATES, _MIN_TOXIC_DOCS = 5000, 3
# Smoothing pseudocount added to each feature's count in clean text.
_DOUBT = 0.5
_ITERATIONS = 100
# Up to this many total entries, the distinct feature lists are fitted on the driver to save jobs.
_FEW_OCCURRENCES = 1_000_000

_BATCH_BYTES = 4 * MEBIBYTE


@dataclass(frozen=True)
class ToxicityModel:
    """A character model plus sorted feature hashes and weights, with a fixed size of about 2 MB.

    Each weight is the negative log probability that one occurrence leaves a text non-toxic.
    """

    characters: CharacterModel
    cues: np.ndarray
    weights: np.ndarray
    base_weight: float

    def scores(self, restored: pa.Array) -> np.ndarray:
        """Return the probability that each deobfuscated text is toxic."""
        text_idx, word_ids, features = _extract_features(restored)
        word_weights = look_up(self.cues, self.weights, features, 0.0).sum(axis=1)
        return -np.expm1(
            -self.base_weight
            - np.bincount(text_idx, word_weights[word_ids], len(restored))
        )


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on every document that has a non-null ``toxic`` value in ``labels``.

    Character n-grams and features are counted in Spark, and only aggregates of bounded size are
    collected to the driver. Without toxic examples, every score is near 0.
    """
    examples = materialise(
        get_labelled_texts(docs, labels, "toxic"), "examples", bulky=True
    )
    char_model = _fit_character_model(examples)
    restored = restore_texts(examples, char_model).select(
        F.col("restored").alias("text"), "label"
    )
    restored = materialise(restored, "restored", bulky=True)
    features, clean_counts = _select_candidate_features(restored)

    def encode_features(batch: pa.RecordBatch) -> Columns:
        text_idx, word_ids, word_features = _extract_features(batch["text"])
        feature_idx = find_sorted(features, word_features)[word_ids]
        hits = np.nonzero(feature_idx < len(features))
        return {
            "cues": to_list_array(
                feature_idx[hits], text_idx[hits[0]].searchsorted(range(len(batch) + 1))
            )
        }

    toxic_features = map_batches(
        restored.filter("label = 1"), encode_features, "cues array<int>"
    )
    patterns = materialise(
        toxic_features.groupBy(F.sort_array("cues").alias("cues")).count(), "patterns"
    )
    weights = _fit_noisy_or(
        patterns, clean_counts, restored.filter("label = 0").count()
    )
    return ToxicityModel(char_model, features, weights[:-1], weights[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1: the probability that the deobfuscated text is toxic.

    The score depends only on the full text, so duplicate rows get the same score. Null and empty
    texts score the same as any text with no known features. No shuffle is required.
    """

    def score_batch(texts: pa.Array) -> Columns:
        return {
            "score": model.scores(model.characters.restore(Texts.of(texts)).column())
        }

    return with_batch_columns(
        docs, score_batch, "score double", sanitized_text(), batch_bytes=_BATCH_BYTES
    )


def restore_texts(docs: DataFrame, char_model: CharacterModel) -> DataFrame:
    """Add ``restored``: the text with leetspeak, spacing and repetition undone (empty if null)."""

    def restore_batch(texts: pa.Array) -> Columns:
        return {"restored": char_model.restore(Texts.of(texts)).column()}

    schema = "restored string"
    return with_batch_columns(
        docs, restore_batch, schema, sanitized_text(), batch_bytes=_BATCH_BYTES
    )


def _fit_character_model(examples: DataFrame) -> CharacterModel:
    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        counts = count_char_ngrams(batch["text"])
        return {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_batches(examples, count_ngrams, "gram int, count long")
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    return CharacterModel.from_counts(
        np.bincount(totals["gram"], totals["count"], NUM_NGRAMS)
    )


def _extract_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's text index and vocabulary id, and the features per id (0 if absent)."""
    texts = Texts.of(pc.utf8_lower(column))
    words = texts.runs(_IS_LETTER[texts.data])
    dict_encoded = pa.array(words.hashes).dictionary_encode()
    word_ids = dict_encoded.indices.to_numpy()
    occurrence_idx = np.empty(len(dict_encoded.dictionary), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    starts = words.starts[occurrence_idx]
    sizes = (words.ends - words.starts)[occurrence_idx]
    stems = [
        words.leading_bytes(starts, size) * (sizes >= size) for size in _STEM_SIZES
    ]
    return (
        words.owners,
        word_ids,
        np.column_stack([words.hashes[occurrence_idx], *stems]).view(np.int64),
    )


def _select_candidate_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Select the features with the highest ratio of toxic to clean document frequency.

    Returns their sorted hashes and the number of clean documents that contain each.
    """

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        text_idx, word_ids, features = _extract_features(batch["text"])
        features = features[word_ids]
        text_idx = text_idx[np.nonzero(features)[0]]
        features = features[features != 0]
        dedup_mask = ~find_duplicates(salt_hashes(text_idx, features.view(np.uint64)))[
            1
        ]
        features, feature_idx = np.unique(features[dedup_mask], return_inverse=True)
        label = batch["label"].to_numpy()[text_idx[dedup_mask]]
        return {
            "cue": features,
            "toxic": np.bincount(feature_idx, label),
            "clean": np.bincount(feature_idx, 1 - label),
        }

    partial_counts = map_batches(
        examples,
        count_doc_frequencies,
        "cue long, toxic long, clean long",
        _BATCH_BYTES,
    )
    totals = partial_counts.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    toxic_ratio = F.col("toxic") / (F.col("clean") + 1)
    candidates = totals.filter((F.col("toxic") >= _MIN_TOXIC_DOCS) & (toxic_ratio > 1))
    top_features = (
        candidates.orderBy(toxic_ratio.desc(), "cue")
        .limit(_MAX_CANDIDATES)
        .toArrow()
        .sort_by("cue")
    )
    return top_features["cue"].to_numpy(), top_features["clean"].to_numpy()


def _fit_noisy_or(
    patterns: DataFrame, clean_counts: np.ndarray, num_clean_docs: int
) -> np.ndarray:
    """Fit maximum-likelihood weights by expectation maximisation; the last is the base weight.

    ``patterns`` holds each distinct feature list (``cues``) and its ``count`` of toxic documents.
    Responsibility for a document's label is split among its features, so a word that merely
    co-occurs with insults ends up with no weight.
    """
    # Model the base weight as a bias feature that occurs once in every document.
    size = len(clean_counts) + 1
    patterns = patterns.withColumn("cues", F.array_append("cues", size - 1))
    entries = patterns.select(
        F.explode("cues").alias("cue"), F.col("count").alias("amount")
    )
    local_patterns = (
        patterns.orderBy("cues").toArrow()
        if entries.count() <= _FEW_OCCURRENCES
        else None
    )

    def run_e_step(probs: np.ndarray) -> np.ndarray:
        if local_patterns is not None:
            return _compute_expectation_step(local_patterns, probs)["amount"]
        partial_sums = map_batches(
            patterns,
            lambda batch: _compute_expectation_step(batch, probs),
            "cue int, amount double",
        )
        return _totals(partial_sums, size)

    occurrences = _totals(entries, size)
    trials = occurrences + np.append(clean_counts, num_clean_docs) + _DOUBT
    probs = occurrences / trials / 2
    for _ in range(_ITERATIONS):
        probs = probs * run_e_step(probs) / trials
    return -np.log1p(-probs)


def _compute_expectation_step(
    patterns: pa.RecordBatch | pa.Table, probs: np.ndarray
) -> Columns:
    """Sum the occurrences per feature, each divided by the probability its document is toxic."""
    feature_idx, sizes = from_list_array(patterns["cues"])
    pattern_idx = owners(sizes)
    toxic_probs = -np.expm1(np.bincount(pattern_idx, np.log1p(-probs)[feature_idx]))
    weighted_counts = (np.asarray(patterns["count"]) / toxic_probs)[pattern_idx]
    return {
        "cue": np.arange(len(probs)),
        "amount": np.bincount(feature_idx, weighted_counts, len(probs)),
    }


def _totals(amounts: DataFrame, size: int) -> np.ndarray:
    totals = amounts.groupBy("cue").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(totals["cue"], totals["amount"], size)
