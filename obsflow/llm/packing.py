"""Packing tokenised documents into training sequences, keeping similar documents adjacent.

Each document's tokens are feature-hashed into a vector and randomly projected to a few dimensions.
Documents are sorted along a Hilbert curve through that space, and the concatenated token stream is
split into fixed-length sequences. Only the last sequence can be partially filled.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.arrays import (
    from_list_array,
    mix64,
    owners,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_bytes,
)
from obsflow.llm.batches import (
    MEBIBYTE,
    Columns,
    rebatch_by_bytes,
    map_batches,
    sanitized_text,
)
from obsflow.llm.bpe import BATCH_BYTES, codec_of
from obsflow.llm.hilbert import hilbert_keys
from obsflow.llm.text import Texts
from obsflow.llm.tokenizer_files import broadcast_tokenizer_file
from obsflow.storage.scratch import materialise

_FEATURE_BITS = 18
_DIMENSIONS, _BITS_PER_DIMENSION = 6, 10

_ENCODED_SCHEMA = "doc_id long, curve_key long, doc_tokens long, ids binary"
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    separator_id: int = 0,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Pack documents into sequences, one row per document piece. Other columns are dropped.

    A document is encoded as its token ids followed by ``separator_id``, ``doc_tokens`` in total. A
    piece holds ``length`` tokens from ``start``, as little-endian 32-bit ``ids``, and begins at
    ``offset`` in its sequence. Sequences have no gaps, and ``sequence_id`` counts from 0 in Hilbert
    curve order.

    Null or empty text encodes to just the separator, and long text can span multiple sequences.
    Every row is packed, including duplicates and rows with a null id. Curve key ties are broken by
    id, so heavily duplicated text is still spread across tasks. ``batch_bytes`` trades memory for
    speed.
    """
    encoded = _encode_documents(docs, tokenizer_path, separator_id, batch_bytes)
    encoded = encoded.withColumn("row", F.monotonically_increasing_id())
    encoded = materialise(encoded, "tokens", bulky=True)

    def split_into_pieces(batch: pa.RecordBatch) -> Columns:
        position = batch["position"].to_numpy()
        size = batch["doc_tokens"].to_numpy()
        first = position // sequence_length
        last = (position + size - 1) // sequence_length
        doc_idx = owners(last - first + 1)
        sequence = concat_ranges(first, last - first + 1)
        begin = np.maximum(position[doc_idx], sequence * sequence_length)
        length = (
            np.minimum((position + size)[doc_idx], (sequence + 1) * sequence_length)
            - begin
        )
        id_bytes = Texts.of(batch["ids"]).data
        ids = id_bytes.view(f"<u{len(id_bytes) // size.sum()}").astype("<u4")
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": begin - position[doc_idx],
            "length": length,
            "doc_tokens": size[doc_idx],
            "sequence_id": sequence,
            "offset": begin % sequence_length,
            "ids": to_bytes(ids, length),
        }

    return map_batches(
        encoded.join(_compute_token_offsets(encoded), "row"),
        split_into_pieces,
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Concatenate each sequence's ``ids``, padding them unless ``n_tokens`` is a power of two."""
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(ordered_ids, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
    )
    padded = F.rpad("ids", 4 * sequence_length, F.lit(padding_id.to_bytes(4, "little")))
    needs_padding = F.bit_count("n_tokens") > 1
    return sequences.withColumn(
        "ids", F.when(needs_padding, padded).otherwise(F.col("ids"))
    )


def curve_keys(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the Hilbert curve key of each token id list. A key depends only on its own list."""
    feature = (
        mix64(np.arange(ids.max(initial=0) + 1, dtype=np.uint64)) >> 64 - _FEATURE_BITS
    )[ids]
    entries = np.sort(owners(sizes) << _FEATURE_BITS | feature.view(np.int64))
    runs = run_offsets(entries)
    doc_idx, feature = np.divmod(entries[runs[:-1]], 1 << _FEATURE_BITS)
    weights = np.sqrt(np.diff(runs))
    offsets = np.searchsorted(doc_idx, np.arange(len(sizes) + 1))
    points = [
        segment_sums(axis[feature] * weights, offsets, np.float64)
        for axis in _projection_matrix()
    ]
    # The square roots of a document's relative token frequencies form a unit vector, so each
    # projected coordinate is roughly standard normal. The tanh approximates the normal CDF, which
    # spreads the points uniformly over the grid.
    uniform = (1 + np.tanh(0.85 * np.array(points) / np.sqrt(np.maximum(sizes, 1)))) / 2
    return hilbert_keys(
        uniform.T * ((1 << _BITS_PER_DIMENSION) - 1), _BITS_PER_DIMENSION
    )


@cache
def _projection_matrix() -> np.ndarray:
    return np.random.default_rng(0).standard_normal(
        (_DIMENSIONS, 1 << _FEATURE_BITS), np.float32
    )


def _encode_documents(
    docs: DataFrame, tokenizer_path: str, separator_id: int, batch_bytes: int
) -> DataFrame:
    """Tokenise documents and compute curve keys, using 16-bit ids if the vocabulary allows."""
    tokenizer_file = broadcast_tokenizer_file(docs.sparkSession, tokenizer_path)

    def encode(batch: pa.RecordBatch) -> Columns:
        codec = codec_of(tokenizer_file.value)
        encoded = codec.encode(batch["text"])
        parts = rebatch_by_bytes([pa.record_batch({"ids": encoded})], MEBIBYTE // 2)
        keys = np.concatenate(
            [curve_keys(*from_list_array(part["ids"])) for part in parts]
        )
        ids, sizes = from_list_array(encoded)
        compact_ids = ids.astype(
            "<u2" if max(codec.size - 1, separator_id) < 1 << 16 else "<u4"
        )
        id_bytes = to_bytes(
            np.insert(compact_ids, np.cumsum(sizes), separator_id), sizes + 1
        )
        return dict(
            doc_id=batch["doc_id"], curve_key=keys, doc_tokens=sizes + 1, ids=id_bytes
        )

    return map_batches(
        docs.select("doc_id", sanitized_text()), encode, _ENCODED_SCHEMA, batch_bytes
    )


def _compute_token_offsets(encoded: DataFrame) -> DataFrame:
    """Return the number of tokens preceding each ``row`` in curve order.

    This is a distributed prefix sum: rows are range-partitioned, and each partition's running total
    is offset by the total of earlier partitions. The offset table has one row per shuffle partition.
    """
    sort_keys = ("curve_key", "doc_id", "doc_tokens", "row")
    partitioned = encoded.select(*sort_keys).repartitionByRange(*sort_keys)
    partitioned = materialise(
        partitioned.withColumn("range", F.spark_partition_id()), "curve-ranges"
    )
    totals = partitioned.groupBy("range").agg(F.sum("doc_tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(Window.orderBy("range")) - F.col("tokens")
    partition_offsets = F.broadcast(
        totals.select("range", preceding_tokens.alias("shift"))
    )
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("range").orderBy(*sort_keys)
    )
    position = F.col("shift") + running_total - F.col("doc_tokens")
    return partitioned.join(partition_offsets, "range").select(
        "row", position.alias("position")
    )
