"""Load tokenizer files and find split points that preserve a text's tokenization."""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from obsflow.llm.text import Texts

_MAX_FILE_BYTES = 128 << 20

# Non-ASCII Unicode whitespace, and the marker that SentencePiece uses to represent a space.
_WIDE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_SENTENCEPIECE_SPACE = 0x2581


@dataclass(frozen=True)
class TokenizerFile:
    """A Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""

    suffix: str
    content: bytes

    def tokenizer(self) -> Tokenizer:
        """Load the tokenizer from a ``.json`` file, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def tokenizer_path(name: str) -> str:
    """Resolve a file name against the directory in the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_file(path: str) -> TokenizerFile:
    """Read a tokenizer file from the local filesystem."""
    file = Path(path)
    if file.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer file")
    return TokenizerFile(file.suffix, file.read_bytes())


def broadcast_tokenizer_file(
    spark: SparkSession, path: str
) -> Broadcast[TokenizerFile]:
    """Broadcast a tokenizer file so that it only needs to exist on the driver."""
    return spark.sparkContext.broadcast(read_tokenizer_file(path))


def find_safe_split_points(texts: Texts) -> np.ndarray:
    """Return the byte positions of spaces that follow a visible character and don't end a text.

    Tokenizers that split on whitespace never merge a space with the preceding word, and how they
    tokenize a run of whitespace depends only on what follows it. Tokenizing the chunks between
    these positions therefore yields exactly the same tokens as tokenizing the whole text.
    """
    data = texts.data
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    is_split_point[texts.offsets - 1] = False
    positions = np.flatnonzero(is_split_point)

    non_ascii_idx = np.flatnonzero(data[positions - 1] >= 0x80)
    prev_bytes = np.zeros(len(non_ascii_idx), np.int64)
    for distance in (3, 2, 1):
        prev_bytes = (
            prev_bytes << 8 | data[np.maximum(positions[non_ascii_idx] - distance, 0)]
        )
    spaces = [
        int.from_bytes(chr(code).encode())
        for code in (*_WIDE_SPACES, _SENTENCEPIECE_SPACE)
    ]
    return np.delete(
        positions,
        non_ascii_idx[
            np.isin(prev_bytes, spaces) | np.isin(prev_bytes & 0xFFFF, spaces)
        ],
    )
