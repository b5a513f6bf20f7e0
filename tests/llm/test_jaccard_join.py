import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from obsflow.llm import linking
from obsflow.llm.jaccard_join import choose_prefix_length, jaccard_join
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    reference_components,
    make_documents_df,
    collect_sorted,
    generate_words,
    generate_text,
    words,
)


def assert_matches_brute_force(
    spark, texts, shingle_words=5, min_percent=80, count_links=False
):
    shingle_sets = []
    for text in texts:
        tokens = tuple(word.encode().lower() for word in words(text))
        starts = range(max(len(tokens) - shingle_words + 1, bool(tokens)))
        shingle_sets.append({tokens[start : start + shingle_words] for start in starts})
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= min_percent * (len(a) + len(b) - overlap)
    ]
    rows = collect_sorted(
        jaccard_join(
            make_documents_df(spark, texts), shingle_words, min_percent, count_links
        )
    )

    assert [row["n_shingles"] for row in rows] == list(map(len, shingle_sets))
    assert [row["component_id"] for row in rows] == reference_components(
        len(texts), edges
    )
    if count_links:
        degrees = Counter(node for edge in edges for node in edge)
        assert [row["n_links"] for row in rows] == [
            degrees[n] for n in range(len(texts))
        ]


def make_near_duplicate(seed, num_words, variant, num_edits):
    tokens = generate_words(seed, num_words)
    rng = random.Random(variant)
    for position in rng.sample(range(num_words), num_edits):
        tokens[position] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


@pytest.mark.parametrize("count_links", [False, True])
def test_duplicates_chains_and_dense_clusters_match_brute_force(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(linking, "CHUNK_ITEMS", 16)
    chain_words = generate_words(2, 400)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE  two",
        "two one",
        "É a",
        "é a",
        *(generate_text(3, num_words) for num_words in (12, 14, 17)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(make_near_duplicate(4, 120, variant, variant % 6) for variant in range(200)),
        *(f"{generate_text(5, 30)} {generate_text(100 + n, n)}" for n in range(40)),
        *(make_near_duplicate(6, 30_000, variant, 50) for variant in range(2)),
    ]
    assert_matches_brute_force(spark, texts, count_links=count_links)


def test_dense_random_sets_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcdefghijklmn", k=rng.randrange(12))) for _ in range(150)
    ]
    assert_matches_brute_force(
        spark, texts, shingle_words=1, min_percent=65, count_links=True
    )


def test_handles_duplicate_or_null_ids_and_conflicting_columns(spark):
    docs_df = make_documents_df(
        spark, ["b", "b", "a", "b", "b", "a"], [1, 1, 1, 2, None, 3]
    )
    rows = collect_sorted(
        jaccard_join(with_conflicting_columns(docs_df, "id", "block", "component_id"))
    )

    assert [row["component_id"] for row in rows] == [1, 1, 1, 1, 3, None]
    assert {(row["id"], row["block"]) for row in rows} == {("mine", "mine")}


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []


def test_prefix_extends_over_rare_shingles_and_stops_at_frequent_ones():
    assert choose_prefix_length(np.array([1] * 30 + [5000] * 70), 21, 100) == 30
    assert choose_prefix_length(np.array([1] * 21 + [5000] * 79), 21, 100) == 21
