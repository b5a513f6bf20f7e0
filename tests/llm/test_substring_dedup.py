import random
from collections import Counter

from obsflow.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    collect_sorted,
    generate_words,
    generate_text,
    words,
)


def assert_matches_brute_force(spark, texts, **options):
    ngram_size = options.get("min_words", 35)
    tokens_by_doc = list(map(words, texts))
    ngrams_by_doc = [
        list(zip(*(tokens[offset:] for offset in range(ngram_size))))
        for tokens in tokens_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    rows = collect_sorted(
        remove_duplicate_substrings(make_documents_df(spark, texts), **options)
    )

    for text, tokens, ngrams, row in zip(
        texts, tokens_by_doc, ngrams_by_doc, rows, strict=True
    ):
        starts = [n for n, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
        removed_positions = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        assert (row["n_words"], row["n_removed"]) == (
            len(tokens),
            len(removed_positions),
        )
        assert words(row["text"]) == [
            word for n, word in enumerate(tokens) if n not in removed_positions
        ]
        assert [r["start"] for r in row["repeats"]] == sorted(
            n for n in removed_positions if n - 1 not in removed_positions
        )
        assert removed_positions or row["text"] == (text or "")


def test_removes_only_duplicate_passages(spark):
    shared_passage = generate_text(1, 60)
    base_words = generate_words(2, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(100 + n, n % 40)}\n{shared_passage}  {generate_text(300 + n, n % 7)}"
            for n in range(150)
        ),
        *(
            f"start{n} {generate_text(size, size)} end{n}"
            for size in (34, 35, 36)
            for n in range(2)
        ),
        *(
            " ".join([*base_words[:n], f"edit{n}", *base_words[n + 1 :]])
            for n in range(0, 300, 23)
        ),
        f"{generate_text(3, 50)} between {generate_text(3, 50)} last",
        generate_text(4, 50).upper(),
        generate_text(4, 50),
        "only " * 35,
        "again " * 36,
        "tick tock " * 3000,
        f"{generate_text(5, 40_000)} {shared_passage}",
    ]
    assert_matches_brute_force(spark, texts)


def test_finds_duplicates_absent_from_anchor_representative(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(80)]
    assert_matches_brute_force(spark, texts, min_words=9, anchor_words=3)


def test_handles_null_or_duplicate_ids_and_conflicting_columns(spark):
    duplicate_text = generate_text(1, 40)
    passage = generate_text(2, 40)
    texts = [
        duplicate_text,
        duplicate_text,
        f"Before.\n{passage}\nAfter.",
        "same id",
        f"No id. {passage}",
    ]
    docs = make_documents_df(spark, texts, [1, 1, 2, 2, None])
    rows = remove_duplicate_substrings(
        with_conflicting_columns(docs, "doc", "start", "count", "repeats", "n_words")
    ).collect()

    assert sorted(row.text for row in rows) == [
        "",
        "",
        "Before.\nAfter.",
        "No id. ",
        "same id",
    ]
    assert {(row.doc, row.start, row["count"]) for row in rows} == {("mine",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
