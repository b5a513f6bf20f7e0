from collections import Counter

import numpy as np
import pytest

from obsflow.llm.boosting import fit_boosted_trees
from obsflow.llm.quality_rules import fit_quality_trees, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    collect_sorted,
    make_labels_df,
    generate_words,
    generate_text,
    words,
)


def make_synthetic_corpus(seeds):
    """Return texts and quality labels, with two clean and three noisy texts per five seeds."""
    formatters = [
        " ".join,
        "### ".join,
        " ".join,
        " | ".join,
        lambda tokens: "!! ".join(tokens).upper(),
    ]
    texts = [
        formatters[seed % 5](generate_words(seed, 20 + seed % 90)) for seed in seeds
    ]
    return texts, [int(seed % 5 in (0, 2)) for seed in seeds]


def reference_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = list(zip(*(tokens[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 10
        or 100 * len(repeated_positions) > 20 * len(tokens),
    }


@pytest.fixture(scope="module")
def trees(spark):
    texts, labels = make_synthetic_corpus(range(200))
    docs = make_documents_df(spark, [*texts, None, "unlabelled"])
    return fit_quality_trees(
        with_conflicting_columns(docs, "label"),
        make_labels_df(spark, "quality", [*labels, 0, None]),
    )


def test_statistics_match_reference(spark, trees):
    repeat_template = "a b c d e {} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        "x\n\nx\n \n \nx \nx",
        "w " * 6,
        "<a> | #1 & $2 * 3%",
        repeat_template.format(generate_text(1, 40)),
        repeat_template.format(generate_text(1, 39)),
        generate_text(2, 9),
        generate_text(2, 10),
        generate_text(3, 300_000),
    ]
    rows = collect_sorted(score_quality(make_documents_df(spark, texts), trees))

    for text, row in zip(texts, rows, strict=True):
        assert reference_statistics(text).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])
    assert [row["base_failed"] for row in rows[-5:]] == [
        False,
        True,
        True,
        False,
        False,
    ]


def test_classifies_unseen_documents_correctly(spark, trees):
    texts, labels = make_synthetic_corpus(range(1000, 1200))
    rows = collect_sorted(score_quality(make_documents_df(spark, texts), trees))

    assert [row["kept"] for row in rows] == labels


def test_scores_duplicates_identically_and_overwrites_conflicting_columns(spark, trees):
    docs = with_conflicting_columns(
        make_documents_df(spark, [generate_text(1, 50)] * 3, [1, 1, None]),
        "kept",
        "label",
    )
    rows = collect_sorted(score_quality(docs, trees))

    assert [(row["kept"], row["label"]) for row in rows] == [(True, "mine")] * 3


def test_applies_only_base_rules_without_training_data(spark):
    empty_df = make_documents_df(spark, [])
    untrained_model = fit_quality_trees(empty_df, make_labels_df(spark, "quality", []))
    rows = collect_sorted(
        score_quality(
            make_documents_df(spark, ["short", generate_text(1, 50)]), untrained_model
        )
    )

    assert [row["kept"] for row in rows] == [False, True]
    assert score_quality(empty_df, untrained_model).collect() == []


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_with_non_monotonic_labels(direction):
    rng = np.random.default_rng(1)
    features = rng.random((2000, 3))
    signal = np.sin(12 * features[:, 0]) + direction * features[:, 0] + features[:, 1]
    labels = (signal > np.median(signal)).astype(float)
    feature_grid = np.repeat(rng.random((50, 3)), 100, axis=0)
    feature_grid[:, 0] = np.tile(np.linspace(0, 1, 100), 50)

    def compute_score_deltas(constraints):
        scores = fit_boosted_trees(features, labels, constraints).probabilities(
            feature_grid
        )
        return direction * np.diff(scores.reshape(50, 100))

    assert compute_score_deltas([0, 0, 0]).min() < -0.1
    assert compute_score_deltas([direction, 0, 0]).min() >= -1e-12
    assert compute_score_deltas([direction, 0, 0]).max() > 0.1
