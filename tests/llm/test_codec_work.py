"""Tests that the codec matches reference token IDs without redundant work. Texts are synthetic."""

from itertools import product
from unittest.mock import patch

import pyarrow as pa
import pytest

from obsflow.llm import bpe
from obsflow.llm.tokenizer_files import read_tokenizer_file, tokenizer_path
from tests.llm.support import generate_words


@pytest.fixture(params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def file(request):
    return read_tokenizer_file(tokenizer_path(request.param))


def reference_token_ids(tokenizer, texts):
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_words_around_punctuation_and_newlines_are_split_in_bulk(file):
    codec = bpe.BpeCodec(file)
    tokenizer = file.tokenizer()
    texts = [
        ".\n".join(generate_words(1, 2000)),
        "\n".join(generate_words(2, 2000)),
        "é! ".join(generate_words(3, 2000)),
    ]
    with patch.object(codec, "_bytes_of", wraps=codec._bytes_of) as slow_path_spy:
        assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
            tokenizer, texts
        )
    assert slow_path_spy.call_count < 10

    edge_cases = list(map("".join, product("sé×\n .'\r\xa01=\u0338", repeat=4)))
    assert codec.encode(pa.array(edge_cases)).to_pylist() == reference_token_ids(
        tokenizer, edge_cases
    )


def test_next_batch_encodes_only_uncached_pieces(file):
    codec = bpe.BpeCodec(file)
    next_batch = ["go ba jolu che"]
    codec.encode(pa.array(["go che ba"]))
    with patch.object(
        codec, "_encode_pieces", wraps=codec._encode_pieces
    ) as encode_spy:
        assert codec.encode(pa.array(next_batch)).to_pylist() == reference_token_ids(
            file.tokenizer(), next_batch
        )

    assert encode_spy.call_args.args[0].to_pylist() == [" jolu"]


def test_full_cache_stays_bounded_and_preserves_token_ids(file, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMORY_BYTES", 4000)
    codec = bpe.BpeCodec(file)
    tokenizer = file.tokenizer()
    for seed in range(6):
        texts = [" ".join(generate_words(seed, 300)), ""]

        assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
            tokenizer, texts
        )
        assert sum(column.nbytes for column in codec._known) <= 4000
