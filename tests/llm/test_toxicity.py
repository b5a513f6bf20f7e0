"""Tests for toxicity scoring. The insults and obfuscated words are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from obsflow.llm import toxicity
from obsflow.llm.deobfuscation import LOOK_ALIKES, count_char_ngrams
from obsflow.llm.text import Texts
from obsflow.llm.toxicity import fit_toxicity, restore_texts, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    collect_sorted,
    make_labels_df,
    generate_words,
    generate_text,
)

INSULTS = ["nitwit", "dolt", "blockhead", "buffoon", "scoundrel"]
OBFUSCATIONS = {
    "none": str,
    "leetspeak": lambda word: word.translate(str.maketrans("aeiost", "431057")),
    "signs": lambda word: word.translate(str.maketrans("ais", "@!$")),
    "spaces": " ".join,
    "dots": ".".join,
    "stretching": lambda word: word[:2] + word[2] * 6 + word[3:] + word[-1] * 3,
    "all at once": lambda word: " ".join(word.upper().replace("O", "0")),
}


def make_toxic_text(seed, obfuscate=str):
    tokens = generate_words(seed, 80)
    rng = random.Random(seed)
    tokens[20], tokens[50] = map(obfuscate, rng.sample(INSULTS, 2))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    labels = [int(seed % 5 == 0) for seed in range(300)]
    texts = [
        make_toxic_text(seed) if label else generate_text(seed, 80)
        for seed, label in enumerate(labels)
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*texts, None, "unlabelled"]), "label", "toxic"
    )
    return fit_toxicity(docs, make_labels_df(spark, "toxic", [*labels, 1, None]))


def restore(model, *texts):
    return model.characters.restore(Texts.of(pa.array(texts))).column().to_pylist()


def scores(spark, model, texts):
    return [
        row["score"]
        for row in collect_sorted(
            score_toxicity(make_documents_df(spark, texts), model)
        )
    ]


@pytest.mark.parametrize("disguise", OBFUSCATIONS.values(), ids=OBFUSCATIONS)
def test_restores_and_detects_obfuscated_insults(spark, model, disguise):
    restored = restore(model, *(f"ba {disguise(word)}, che" for word in INSULTS))

    assert [text.lower() for text in restored] == [
        f"ba {word}, che" for word in INSULTS
    ]
    assert (
        min(
            scores(
                spark,
                model,
                [make_toxic_text(seed, disguise) for seed in range(500, 530)],
            )
        )
        > 0.9
    )


def test_clean_text_is_unchanged_and_scores_low(spark, model):
    texts = [generate_text(seed, 200) for seed in range(600, 620)] + [
        "Gome! In 2024, $5.  Хорошо\n"
    ]
    rows = collect_sorted(
        restore_texts(make_documents_df(spark, texts), model.characters)
    )

    assert [row["restored"] for row in rows] == texts
    assert max(scores(spark, model, texts)) < 0.2


def test_decoder_selects_lowest_cost_candidate(model):
    for obfuscated in ("n1tw1t", "61ockhead", "f1e1", "6o1u", "qu1e16a"):
        candidates = map(
            "".join, product(*(LOOK_ALIKES.get(char, char) for char in obfuscated))
        )
        costs = {
            word: count_char_ngrams(pa.array([word])) @ model.characters.costs
            for word in candidates
        }

        assert restore(model, obfuscated) == [min(costs, key=costs.get)]


def test_detects_insults_at_end_of_long_text(spark, model):
    filler = "ba che " * 300_000 + "x1" * 5000
    clean_score, toxic_score = scores(
        spark, model, [filler, f"{filler} d0lt n i t w i t"]
    )

    assert clean_score < 0.2 < 0.9 < toxic_score


def test_scores_edge_case_texts_and_duplicate_rows(spark, model):
    doc_ids = [1] * (len(EDGE_CASE_TEXTS) - 1) + [None]
    docs = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS * 2, doc_ids * 2), "score", "restored"
    )
    rows = collect_sorted(score_toxicity(docs, model))

    assert [row["restored"] for row in rows] == ["mine"] * 2 * len(EDGE_CASE_TEXTS)
    assert np.allclose([row["score"] for row in rows], 0, atol=0.05)


def test_scores_are_zero_without_training_data(spark):
    empty_df = make_documents_df(spark, [])
    untrained_model = fit_toxicity(empty_df, make_labels_df(spark, "toxic", []))

    assert scores(spark, untrained_model, [make_toxic_text(1), None]) == [0, 0]
    assert score_toxicity(empty_df, untrained_model).collect() == []


def test_training_uses_all_labelled_documents(spark):
    training_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "concat('ba che ', translate(string(id), '0123456789', '()[]{}<>;:')) AS text",
        "int(id < 300) AS toxic",
    )
    fitted_model = fit_toxicity(training_df.drop("toxic"), training_df.drop("text"))

    assert -np.expm1(-fitted_model.base_weight) == pytest.approx(
        300 / 30_000.5, rel=1e-9
    )


def test_distributed_fit_matches_local_fit(spark, monkeypatch):
    pattern_rows = [([0, 0, 1], 5), ([1, 2], 2), ([0], 7), ([], 1)]
    patterns_df = spark.createDataFrame(pattern_rows, "cues array<int>, count long")
    monkeypatch.setattr(toxicity, "_ITERATIONS", 4)
    local_weights = toxicity._fit_noisy_or(patterns_df, np.array([0, 3, 1]), 50)
    monkeypatch.setattr(toxicity, "_FEW_OCCURRENCES", 0)

    assert toxicity._fit_noisy_or(
        patterns_df, np.array([0, 3, 1]), 50
    ) == pytest.approx(local_weights)
