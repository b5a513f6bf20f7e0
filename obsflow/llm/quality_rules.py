"""Quality filtering with two heuristic rules and boosted trees over per-document statistics."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from obsflow.llm.arrays import range_mask, find_duplicates, segment_sums
from obsflow.llm.batches import Columns, map_batches, sanitized_text, with_batch_columns
from obsflow.llm.boosting import BoostedTrees, fit_boosted_trees
from obsflow.llm.labelled import sample_labelled_texts
from obsflow.llm.text import Texts, byte_lookup_table, rolling_hashes, salt_hashes

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# Model features as (numerator, denominator) statistics, so that none grows with text length.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}
# The score is non-increasing in features marked -1 and non-decreasing in features marked 1.
MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "capital_share": -1,
    "digit_share": -1,
    "repeated_word_share": -1,
    "duplicate_line_share": -1,
    "distinct_word_share": 1,
}

_COUNTED_BYTES = {
    "n_symbols": byte_lookup_table("#*$%&|<>"),
    "n_capitals": byte_lookup_table(string.ascii_uppercase),
    "n_digits": byte_lookup_table(string.digits),
    "n_punctuation": byte_lookup_table(string.punctuation),
    # Count characters by excluding UTF-8 continuation bytes, whose top two bits are 10.
    "word_chars": ~byte_lookup_table(string.whitespace) & (np.arange(256) >> 6 != 0b10),
}

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, quality_score double, kept boolean"
)


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = 20_000,
    constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
) -> BoostedTrees:
    """Train a classifier on the ``quality`` labels (1 for good, 0 for bad), joined on ``doc_id``.

    Features for at most ``max_training_docs`` documents are computed in Spark and collected to the
    driver. With no labelled documents, the model accepts everything.
    """

    def extract_features(batch: pa.RecordBatch) -> Columns:
        features = _build_feature_matrix(
            compute_text_statistics(Texts.of(batch["text"]))
        )
        return dict(zip(FEATURES, features.T), label=batch["label"])

    sample = sample_labelled_texts(docs, labels, "quality", max_training_docs)
    schema = ", ".join(f"{name} double" for name in (*FEATURES, "label"))
    rows = np.column_stack(
        map_batches(sample, extract_features, schema).toArrow().columns
    )
    rows = rows[np.lexsort(rows.T)]
    return fit_boosted_trees(
        rows[:, :-1], rows[:, -1], [constraints.get(f, 0) for f in FEATURES]
    )


def score_quality(
    docs: DataFrame, trees: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Add each document's statistics, its ``quality_score`` and a ``kept`` flag.

    Words are split on ASCII whitespace. The statistics are ``n_words``; ``word_chars``, the code
    points in words; ``n_symbols``, occurrences of ``#*$%&|<>``; ``n_dup_lines``, non-blank lines
    that duplicate an earlier line; and ``n_repeat_words``, words covered by a repeated 5-gram.
    ``base_failed`` is set if a document has fewer than 10 words or over 20 percent are repeated.
    A document is kept if it passes both rules and scores at least ``min_score``. No shuffle occurs.

    Null and empty texts have all-zero statistics and fail. Each row is scored on its own text only,
    so duplicate rows get the same result.
    """

    def score_batch(texts: pa.Array) -> Columns:
        stats = compute_text_statistics(Texts.of(texts))
        n_words = stats["n_words"]
        n_repeated = stats["n_repeat_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEATED_PERCENT * n_words
        )
        score = trees.probabilities(_build_feature_matrix(stats))
        kept = ~failed & (score >= min_score)
        return stats | {"base_failed": failed, "quality_score": score, "kept": kept}

    return with_batch_columns(docs, score_batch, _QUALITY_SCHEMA, sanitized_text())


def compute_text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by :data:`FEATURES`."""
    words, lines = texts.words(), texts.lines()
    starts, _ = words.windows(REPEAT_WINDOW)
    windows = salt_hashes(
        words.owners[starts], rolling_hashes(words.hashes, REPEAT_WINDOW)[starts]
    )
    starts = starts[find_duplicates(windows)[0]]
    _, is_dup_word = find_duplicates(salt_hashes(words.owners, words.hashes))
    _, is_dup_line = find_duplicates(salt_hashes(lines.owners, lines.hashes))
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    bounds = zip(texts.offsets, texts.offsets[1:])
    byte_counts = np.array(
        [np.bincount(texts.data[a:b], minlength=256) for a, b in bounds]
    )
    return {
        name: byte_counts @ byte_mask for name, byte_mask in _COUNTED_BYTES.items()
    } | {
        "n_words": words.counts,
        "n_short_words": segment_sums(words.ends - words.starts <= 3, words.offsets),
        "n_distinct_words": segment_sums(~is_dup_word, words.offsets),
        "n_repeat_words": segment_sums(
            range_mask(len(words), starts, starts + REPEAT_WINDOW), words.offsets
        ),
        "n_lines": segment_sums(has_word, lines.offsets),
        "n_dup_lines": segment_sums(has_word & is_dup_line, lines.offsets),
    }


def _build_feature_matrix(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    ratios = [
        stats[numer] / np.maximum(stats[denom], 1) for numer, denom in FEATURES.values()
    ]
    return np.column_stack(ratios)
