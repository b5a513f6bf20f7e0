import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from obsflow.llm.batches import rebatch_by_bytes
from obsflow.llm.token_counts import TokenCounter, count_tokens
from obsflow.llm.tokenizer_files import read_tokenizer_file, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    collect_sorted,
    generate_text,
)

FRAGMENTS = [*"aé .\n1\xa0 ▁", "  ", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "piece_bpe_32k.model"])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def encode_whole(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    return read_tokenizer_file(path).tokenizer().encode


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(read_tokenizer_file(path))


def test_counts_match_full_text_encoding(spark, path, encode_whole):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    rows = collect_sorted(
        count_tokens(make_documents_df(spark, texts), path, batch_bytes=200)
    )

    assert [row["n_tokens"] for row in rows] == [
        len(encode_whole(text or "")) for text in texts
    ]
    assert [row["n_bytes"] for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_splitting_preserves_token_counts(counter, encode_whole, texts):
    assert counter.count(pa.array(texts)).tolist() == [
        len(encode_whole(text)) for text in texts
    ]


def test_counts_each_duplicate_row_and_overwrites_conflicting_columns(spark, path):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["a b", "a b", "a"], [1, 1, None]), "n_tokens", "piece"
    )
    rows = collect_sorted(count_tokens(docs, path))

    assert [(row["n_tokens"], row["piece"]) for row in rows] == [(2, "mine")] * 2 + [
        (1, "mine")
    ]


def test_empty_input_returns_no_rows(spark, path):
    assert count_tokens(make_documents_df(spark, []), path).collect() == []


def test_rebatching_balances_bytes_and_preserves_order():
    texts = ["x" * size for size in [5000, *[36] * 25, 5000, 1]]
    input_batches = [
        pa.record_batch({"text": chunk}) for chunk in (texts[:3], texts[3:])
    ]
    batches = list(rebatch_by_bytes(input_batches, 1000))

    assert list(map(len, batches)) == [1, 10, 10, 6, 1]
    assert pa.concat_batches(batches)["text"].to_pylist() == texts
