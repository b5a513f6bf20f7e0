"""Count the tokens in each document without returning the tokens themselves."""

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from obsflow.llm.arrays import segment_sums
from obsflow.llm.batches import (
    MEBIBYTE,
    Columns,
    rebatch_by_bytes,
    sanitized_text,
    with_batch_columns,
)
from obsflow.llm.text import Texts
from obsflow.llm.tokenizer_files import (
    TokenizerFile,
    find_safe_split_points,
    broadcast_tokenizer_file,
)

# Larger batches deduplicate better: a smaller fraction of their chunks is distinct.
BATCH_BYTES = 16 * MEBIBYTE
# The tokenizer libraries use a few hundred bytes of memory per token in each call.
_CALL_BYTES = MEBIBYTE // 8

_PROBE_TEXT = "It's  one of 2 tests,\n\n of the  naïve kind. "


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (excluding BOS/EOS tokens) for each text.

    Documents are tokenized in batches of about ``batch_bytes``, regardless of their length. They
    are split at safe boundaries and each distinct chunk is encoded once per batch, so tokenizer
    memory usage does not grow with document length. No shuffle is required.

    Both counts are 0 for null and empty texts. Each row is counted independently, including
    duplicates, and no other column is read. Special-token strings in a text are counted however
    the tokenizer library encodes them.
    """
    broadcast_file = broadcast_tokenizer_file(docs.sparkSession, tokenizer_path)

    def count_batch(texts: pa.Array) -> Columns:
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": _load_token_counter(broadcast_file.value).count(texts),
        }

    schema = "n_bytes long, n_tokens long"
    return with_batch_columns(
        docs, count_batch, schema, sanitized_text(), batch_bytes=batch_bytes
    )


class TokenCounter:
    """Counts tokens chunk by chunk. Requires a tokenizer that splits on whitespace."""

    def __init__(self, file: TokenizerFile) -> None:
        self._adds_space = file.suffix == ".model"
        self._lengths = (
            _sentencepiece_lengths(file)
            if self._adds_space
            else _load_json_length_fn(file)
        )
        if self.count(pa.array([_PROBE_TEXT])).tolist() != self._lengths([_PROBE_TEXT]):
            raise ValueError(
                "this tokenizer's tokens change when a text is cut at spaces"
            )

    def count(self, column: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if self._adds_space:
            # SentencePiece prepends a space to its input, so add one per text and strip one per chunk.
            column = pc.utf8_replace_slice(column, 0, 0, " ")
        texts = Texts.of(column)
        chunks, offsets = texts.cut(find_safe_split_points(texts))
        dict_encoded = chunks.column().dictionary_encode()
        distinct_chunks = dict_encoded.dictionary
        if self._adds_space:
            distinct_chunks = pc.utf8_slice_codeunits(distinct_chunks, 1)
        batches = rebatch_by_bytes(
            [pa.record_batch({"piece": distinct_chunks})], _CALL_BYTES
        )
        token_counts = [
            size
            for batch in batches
            for size in self._lengths(batch["piece"].to_pylist())
        ]
        return segment_sums(
            np.array(token_counts, np.int64)[dict_encoded.indices.to_numpy()], offsets
        )


@lru_cache(maxsize=2)
def _load_token_counter(file: TokenizerFile) -> TokenCounter:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenCounter(file)


def _load_json_length_fn(file: TokenizerFile) -> Callable[[list[str]], list[int]]:
    encode = file.tokenizer().encode_batch_fast
    return lambda chunks: list(map(len, encode(chunks, add_special_tokens=False)))


def _sentencepiece_lengths(file: TokenizerFile) -> Callable[[list[str]], list[int]]:
    encode = SentencePieceProcessor(model_proto=file.content).encode
    return lambda chunks: list(map(len, encode(chunks, num_threads=1)))
