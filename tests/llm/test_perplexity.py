import math
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsflow.llm import language_model
from obsflow.llm.language_model import fit_language_model, log_probabilities
from obsflow.llm.perplexity import filter_by_perplexity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    collect_sorted,
    generate_words,
    words,
)
from tests.support.plans import get_physical_plan

VOCABULARY = sorted(set(generate_words(0, 3000)))


def fluent(seed, size=60):
    """Generate synthetic text in which each word has a few likely successors."""
    rng = random.Random(seed)
    word_index = 0
    tokens = []
    for _ in range(size):
        next_index = (
            (word_index * 7 + 1) if rng.random() < 0.5 else int(rng.paretovariate(0.5))
        )
        word_index = next_index % len(VOCABULARY)
        tokens.append(VOCABULARY[word_index])
    return " ".join(tokens)


TRAINING_TEXTS = [*map(fluent, range(160)), None]


def trigrams(text):
    tokens = ["", "", *(word.encode().lower() for word in words(text)), ""]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceKneserNeyModel:
    """Reference implementation of modified Kneser-Ney smoothing, following its definition."""

    def __init__(self, texts):
        self.counts = {3: Counter(ngram for text in texts for ngram in trigrams(text))}
        for order in (2, 1):
            self.counts[order] = Counter(ngram[1:] for ngram in self.counts[order + 1])
        self.discounts = {}
        self.followers = defaultdict(Counter)
        for order, counts in self.counts.items():
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][count] += 1

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count_of_counts = self.followers[ngram[:-1]]
        if not count_of_counts:
            return lower_order_prob
        count = self.counts[len(ngram)][ngram]
        discounts = self.discounts[len(ngram)]
        discount_mass = sum(
            discounts[min(freq, 3)] * num_ngrams
            for freq, num_ngrams in count_of_counts.items()
        )
        total = sum(freq * num_ngrams for freq, num_ngrams in count_of_counts.items())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / total


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(make_documents_df(spark, TRAINING_TEXTS), "shard"),
        shard_words=1000,
    )


def test_sharded_model_matches_reference_probabilities(spark, model, monkeypatch):
    monkeypatch.setattr("obsflow.llm.language_model._TASK_QUESTIONS", 100)
    reference_model = ReferenceKneserNeyModel(TRAINING_TEXTS)
    texts = [
        *EDGE_CASE_TEXTS,
        TRAINING_TEXTS[0].upper(),
        *map(fluent, range(500, 520)),
        fluent(9, 20_000),
    ]
    rows = collect_sorted(
        log_probabilities(make_documents_df(spark, texts), model, waves=2)
    )

    assert model.sharding.shards > 2 and len(model.sharding.busy_words)
    unigrams = [*reference_model.counts[1], ("unknown",)]
    assert sum(
        reference_model.probability(("", "", *unigram)) for unigram in unigrams
    ) == pytest.approx(1)
    for text, row in zip(texts, rows, strict=True):
        expected = [
            math.log(reference_model.probability(ngram)) for ngram in trigrams(text)
        ]
        assert row["n_predictions"] == len(expected)
        assert row["log_probability"] == pytest.approx(sum(expected), rel=1e-7)


def test_scoring_pass_pushes_shard_filter_down_to_parquet(spark, model):
    with patch.object(
        language_model, "materialise", wraps=language_model.materialise
    ) as materialise_spy:
        log_probabilities(make_documents_df(spark, [fluent(1)]), model, waves=2)
    last_pass_plan = get_physical_plan(materialise_spy.call_args.args[0])

    assert (
        last_pass_plan.count(f"GreaterThanOrEqual(shard,{model.sharding.shards // 2})")
        == 2
    )


def test_word_ids_differing_only_in_low_bits_are_counted_separately():
    keys = ("middle", "first", "last")
    ngrams = np.random.default_rng(0).integers(2**31 - 4, 2**31, (3, 5000), np.int32)
    totals = language_model._sum_by_key(
        dict(zip(keys, ngrams), count=np.ones(5000, np.int64)), keys
    )
    actual = list(zip(zip(*(totals[key] for key in keys)), totals["count"]))

    assert actual == sorted(Counter(zip(*ngrams)).items())


def test_training_documents_score_like_held_out_documents(spark, model):
    docs_df = make_documents_df(
        spark, [*TRAINING_TEXTS[:160], *map(fluent, range(1000, 1160))]
    )
    rows = collect_sorted(
        log_probabilities(docs_df, model, in_model=F.col("doc_id") < 160, waves=1)
    )
    log_probs = [row["log_probability"] for row in rows]

    assert sum(log_probs[:160]) == pytest.approx(sum(log_probs[160:]), rel=0.04)


def test_applies_perplexity_threshold_per_language(spark, model):
    junk_texts = [" ".join(generate_words(seed, 40)) for seed in range(12)]
    texts = [*map(fluent, range(700, 718)), *junk_texts, "tie", "tie", "tie", "no id"]
    languages = ["en"] * 20 + ["xx"] * 10 + [None] * 4
    docs_df = make_documents_df(
        spark, texts, [*range(31), 31, 31, None], lang=languages
    )
    docs_df = with_conflicting_columns(docs_df, "kept", "step", "language")
    rows = collect_sorted(
        filter_by_perplexity(docs_df, model, language_quantiles={"xx": 0.5})
    )
    kept_flags = [row["kept"] for row in rows]

    assert kept_flags[:20] == [True] * 18 + [False] * 2
    assert sum(kept_flags[20:30]) == 5
    assert kept_flags[30:] == [True, True, True, False]
    assert all(
        row["kept"] == (row["perplexity"] <= row["threshold"]) for row in rows[:-1]
    )
    assert {(row["step"], row["language"]) for row in rows} == {("mine", "mine")}


def test_model_fitted_on_empty_input_keeps_all_documents(spark):
    empty_df = make_documents_df(spark, [], lang=[])
    empty_model = fit_language_model(empty_df)
    rows = collect_sorted(
        filter_by_perplexity(
            make_documents_df(spark, ["a b"], lang=["en"]), empty_model
        )
    )

    assert [(row["perplexity"], row["kept"]) for row in rows] == [(1, True)]
    assert filter_by_perplexity(empty_df, empty_model).collect() == []
