import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsflow.llm.bpe import codec_of, decode, encode, round_trip
from obsflow.llm.pair_index import MergeRules
from obsflow.llm.tokenizer_files import read_tokenizer_file, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    collect_sorted,
    generate_text,
)

TEXTS = [*EDGE_CASE_TEXTS, generate_text(1, 20_000), "z" * 20_000]
FRAGMENTS = [*"aAé .,'\n1\xa0́Σ", "  ", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return read_tokenizer_file(path).tokenizer()


@pytest.fixture(scope="module")
def codec(path):
    return codec_of(read_tokenizer_file(path))


def test_encode_and_decode_match_reference_tokenizer(spark, path, library):
    rows = collect_sorted(
        decode(encode(make_documents_df(spark, TEXTS), path, batch_bytes=300), path)
    )

    expected = [
        library.encode(text or "", add_special_tokens=False).ids for text in TEXTS
    ]
    assert [row["ids"] for row in rows] == expected
    assert [row["decoded"] for row in rows] == library.decode_batch(expected, False)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoding_arbitrary_batches_matches_reference_tokenizer(codec, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_encoding_latin_characters_matches_reference_tokenizer(codec, library):
    text = " ".join(f"a{chr(code_point)}b" for code_point in range(0x180))
    assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text).ids]


def test_round_trip_handles_duplicate_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, ["é a", "é a", "b"], [1, 1, None]), "decoded", "ids"
    )
    rows = collect_sorted(round_trip(docs_df, tokenizer_path("byte_bpe_50k.json")))

    assert [(row["decoded"], row["ids"]) for row in rows] == [("é a", "mine")] * 2 + [
        ("b", "mine")
    ]


def test_decode_skips_invalid_ids_and_replaces_incomplete_utf8(codec, library):
    decoded = codec.decode(pa.array([None, [], [64, None, -1, 10**6, 65], [158, 64]]))
    assert decoded.to_pylist() == ["", "", *library.decode_batch([[64, 65], [158, 64]])]


def test_empty_input_returns_no_rows(spark, path):
    assert round_trip(make_documents_df(spark, []), path).collect() == []


def test_overlapping_pairs_merge_left_to_right_within_word_boundaries():
    tokens, offsets = MergeRules([(0, 0, 1), (1, 0, 2)]).apply(
        np.zeros(6, int), np.array([0, 5, 6])
    )
    assert (tokens.tolist(), offsets.tolist()) == ([1, 2, 0], [0, 2, 3])


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        MergeRules([(1, 0, 2), (0, 0, 1)])
