"""Encode and decode documents with a byte-level BPE vocabulary.

Output matches the tokenizers library. The library is only used to normalise and pre-tokenize
pieces that aren't plain Latin words; merges are applied by :mod:`obsflow.llm.pair_index`.
"""

import json
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.arrays import (
    from_list_array,
    sizes_to_offsets,
    to_bytes,
    to_list_array,
)
from obsflow.llm.batches import (
    MEBIBYTE,
    Columns,
    rebatch_by_bytes,
    sanitized_text,
    with_batch_columns,
)
from obsflow.llm.pair_index import MergeRules
from obsflow.llm.text import Texts, byte_lookup_table
from obsflow.llm.tokenizer_files import (
    TokenizerFile,
    find_safe_split_points,
    broadcast_tokenizer_file,
)

# Each batch shares one index. Larger batches save work on repeated words but use more memory.
BATCH_BYTES = 16 * MEBIBYTE
# Size limit for a codec's cache of pieces and their token ids, which is reused across batches.
_MEMORY_BYTES = 32 * MEBIBYTE

# Latin letters only: all Unicode versions normalise, classify and lowercase them the same way.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# The accented letters have one UTF-8 lead byte, shared only with the multiply and divide signs.
_ACCENTED_LEAD = "é".encode()[0]
_SIGN_TAILS = ["×".encode()[1], "÷".encode()[1]]
# Characters that delimit a word, unless they appear in a special token.
_MARKS = set(string.punctuation + "\n") - set("'_")

_PROBE = "It's  one of 20 Tests,\n\n of the  naïve camelCase KIND. "


def encode(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text, without BOS or EOS tokens.

    Null and empty texts produce an empty list, and special tokens in a text map to their ids. Rows
    are encoded independently, including duplicates. Reads only the text column and doesn't shuffle.
    """
    file = broadcast_tokenizer_file(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> Columns:
        return {"ids": codec_of(file.value).encode(texts)}

    schema = "ids array<int>"
    return with_batch_columns(
        docs, encode_batch, schema, sanitized_text(), batch_bytes=batch_bytes
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text for each row's ``ids``, including special tokens.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    file = broadcast_tokenizer_file(encoded_df.sparkSession, tokenizer_path)

    def decode_batch(ids: pa.Array) -> Columns:
        return {"decoded": codec_of(file.value).decode(ids)}

    return with_batch_columns(encoded_df, decode_batch, "decoded string", F.col("ids"))


def round_trip(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass to show each text as a model will see it.

    Adds ``decoded`` and ``id_bytes``, which holds the token ids in the format a training job
    reads: little-endian 32-bit integers.
    """
    file = broadcast_tokenizer_file(docs.sparkSession, tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> Columns:
        codec = codec_of(file.value)
        encoded = codec.encode(texts)
        batches = rebatch_by_bytes([pa.record_batch({"ids": encoded})], MEBIBYTE)
        decoded = pa.concat_arrays([codec.decode(batch["ids"]) for batch in batches])
        ids, sizes = from_list_array(encoded)
        return {"id_bytes": to_bytes(ids.view("<u4"), sizes), "decoded": decoded}

    schema = "id_bytes binary, decoded string"
    return with_batch_columns(
        docs, round_trip_batch, schema, sanitized_text(), batch_bytes=batch_bytes
    )


class BpeCodec:
    """Byte-level BPE codec loaded from a ``.json`` file, with an optional end-of-word suffix."""

    def __init__(self, file: TokenizerFile) -> None:
        spec = json.loads(file.content)
        self._library = file.tokenizer()
        model = spec["model"]
        self._decoder = (spec["decoder"] or {}).get("type")
        if model["type"] != "BPE" or self._decoder not in (None, "ByteLevel"):
            raise ValueError("only byte-level BPE vocabularies are supported")
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )

        alphabet = _byte_alphabet()
        self._to_bytes = {ord(char): byte for byte, char in enumerate(alphabet)}
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )

        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._is_mark = byte_lookup_table(
            "".join(_MARKS.difference(*self._special_ids))
        )
        self._spellings = self._spell(vocab)
        self._known = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

        expected = self._library.encode(_PROBE, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE])).to_pylist() != [expected]:
            raise ValueError("this tokenizer doesn't split texts into runs of letters")

    @property
    def size(self) -> int:
        """Vocabulary size, defined as the maximum token id plus one."""
        return len(self._spellings) - 1

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Return each text's token ids, encoding each distinct piece in the batch at most once."""
        texts = Texts.of(column)
        boundaries = _find_word_boundaries(texts.data, self._is_mark)
        pieces, offsets = texts.cut(
            np.concatenate([find_safe_split_points(texts), boundaries])
        )
        dict_encoded = pieces.column().dictionary_encode()
        tokens = self._recall_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(tokens.values, tokens.offsets.to_numpy()[offsets])

    def decode(self, column: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = pc.list_flatten(column).fill_null(-1).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < self.size), ids, self.size)
        offsets = sizes_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy())
        texts = (
            Texts.of(self._spellings.take(lookup_ids))
            .joined(offsets)
            .column()
            .view(pa.binary())
        )
        if self._decoder is None:
            return pc.binary_replace_slice(texts, 0, 1, b"").view(pa.string())
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _recall_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids for distinct pieces, encoding only the cache misses."""
        cached_pieces, tokens = self._known
        input_indices = (
            pc.index_in(cached_pieces, pieces).fill_null(len(pieces)).to_numpy()
        )
        cache_indices = np.full(len(pieces) + 1, -1)
        cache_indices[input_indices] = np.arange(len(cached_pieces))
        if len(misses := np.flatnonzero(cache_indices[:-1] < 0)):
            cache_indices[misses] = len(cached_pieces) + np.arange(len(misses))
            new_pieces = pieces.take(misses)
            cached_pieces = pa.concat_arrays([cached_pieces, new_pieces])
            tokens = pa.concat_arrays([tokens, self._encode_pieces(new_pieces)])
        # Frequent pieces tend to be cached early, so evict the newest entries first.
        num_entries = len(cached_pieces)
        while (
            num_entries
            and cached_pieces[:num_entries].nbytes + tokens[:num_entries].nbytes
            > _MEMORY_BYTES
        ):
            num_entries = num_entries * 3 // 4
        self._known = cached_pieces[:num_entries], tokens[:num_entries]
        return tokens.take(cache_indices[:-1])

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        is_plain = np.asarray(pc.match_substring_regex(pieces, _PLAIN_WORD))
        plain_words = self._plain_words(pieces.filter(is_plain))
        pretokenized = [
            self._words(piece) for piece in pieces.filter(~is_plain).to_pylist()
        ]
        other_words = [word for words in pretokenized for word in words]
        special_ids = {
            i: word
            for i, word in enumerate(other_words, len(plain_words))
            if isinstance(word, int)
        }
        other_bytes = pa.array(
            [b"?" if isinstance(word, int) else word for word in other_words],
            pa.binary(),
        )
        words = Texts.of(pa.concat_arrays([plain_words.view(pa.binary()), other_bytes]))

        symbols = self._inner_ids[words.data]
        ends = words.offsets[1:] - 1
        symbols[ends] = self._final_ids[words.data[ends]]
        symbols[ends[list(special_ids)]] = list(special_ids.values())
        tokens, offsets = self._merges.apply(symbols, words.offsets)

        word_counts = np.array(
            [1] * len(plain_words) + list(map(len, pretokenized)), np.int64
        )
        plain_first = to_list_array(tokens, offsets[sizes_to_offsets(word_counts)])
        input_order = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return plain_first.take(input_order)

    def _plain_words(self, pieces: pa.Array) -> pa.Array:
        """Apply the tokenizer's leading-space and case handling to an array of plain words."""
        (example,) = self._words(" Word")
        if not example.startswith(b" "):
            pieces = pc.ascii_ltrim(pieces, " ")
        return pc.utf8_lower(pieces) if example.islower() else pieces

    def _words(self, piece: str) -> list[bytes | int]:
        """Normalise and pre-tokenize a piece into words for BPE, with special tokens as ids."""
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        words = []
        for i, part in enumerate(self._special.split(piece)):
            if i % 2:
                words.append(self._special_ids[part])
            else:
                normalized = normalizer.normalize_str(part) if normalizer else part
                words += [
                    self._bytes_of(word)
                    for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    def _bytes_of(self, token: str) -> bytes:
        return token.translate(self._to_bytes).encode("latin-1")

    def _spell(self, ids: dict[str, int]) -> pa.Array:
        """Build the id-to-bytes lookup table, with a final empty entry for invalid ids.

        Without a decoder, each token is prefixed with a space as a separator.
        """
        ids = ids | self._special_ids
        token_bytes = [b""] * (max(ids.values()) + 2)
        for token, token_id in ids.items():
            if self._decoder is None:
                token_bytes[token_id] = f" {token}".encode()
            elif token in self._special_ids:
                token_bytes[token_id] = token.encode()
            else:
                token_bytes[token_id] = self._bytes_of(token)
        return pa.array(token_bytes, pa.binary())


@lru_cache(maxsize=2)
def codec_of(file: TokenizerFile) -> BpeCodec:
    """Return the codec for a tokenizer file, cached on each worker across tasks."""
    return BpeCodec(file)


def _find_word_boundaries(data: np.ndarray, is_delimiter: np.ndarray) -> np.ndarray:
    """Return byte offsets where Latin words end at a delimiter or start after a single newline."""
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    accented = np.flatnonzero(data[:-1] == _ACCENTED_LEAD)
    accented = accented[~np.isin(data[accented + 1], _SIGN_TAILS)]
    is_letter[accented] = is_letter[accented + 1] = True
    ends = np.flatnonzero((is_letter[:-1] > is_letter[1:]) & (data[1:] != ord(" "))) + 1
    newlines = np.flatnonzero(data[:-1] == ord("\n"))
    single_newlines = newlines[
        (data[newlines - 1] > ord(" ")) & (data[newlines - 1] < 0x7F)
    ]
    return np.concatenate(
        [
            ends[is_delimiter[data[ends]]],
            single_newlines[is_letter[single_newlines + 1]] + 1,
        ]
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, otherwise the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in characters
    ]
