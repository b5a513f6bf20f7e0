"""Exact Jaccard similarity self-join on the word shingles of documents.

Each document's shingles are sorted by ascending document frequency. At threshold ``t``, a document
with ``n`` shingles shares at least ``t * n`` with any match, so its first ``n - t * n + k`` include
at least ``k`` shared shingles. A longer prefix costs more to probe but yields fewer false
positives, so ``k`` is chosen per document (Wang, Li and Feng, "Can we beat the prefix filtering?",
SIGMOD 2012).

1. Count shingles per block of documents, aggregate by shard, and join the totals back to the blocks.
2. Prune documents whose minimum prefix has only unique shingles. This eliminates most documents.
3. Bucket the rest. A prefix shingle's bucket is the smallest id with that shingle in its prefix, so
   near-duplicates are shuffled to a few buckets instead of one per shingle.
4. Verify pairs with enough prefix overlap against their full shingle sets.

Shingles are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.arrays import (
    GOLDEN_GAMMA,
    from_list_array,
    look_up,
    mix64,
    find_duplicates,
    sizes_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    segment_sums,
    to_bytes,
    to_list_array,
)
from obsflow.llm.batches import (
    MEBIBYTE,
    Columns,
    join_results,
    map_groups,
    pack_arrays,
    unpack_array,
    sanitized_text,
)
from obsflow.llm.linking import (
    Sets,
    collapse_exact_duplicates,
    find_connected_components,
    intersection_sizes,
    sets_of,
)
from obsflow.llm.text import Texts, rolling_hashes, salt_hashes
from obsflow.operators.skew import join_repeated_keys
from obsflow.session import get_shuffle_partitions
from obsflow.storage.scratch import materialise

# Target text size per block. A shard holds about as many shingles as a block.
_BLOCK_BYTES = 6 * MEBIBYTE

# Packed arrays of 32-bit keys and 16-bit counts.
_COUNTS_SCHEMA = "block int, shard int, keys binary, counts binary"
# ``shingles`` holds the sorted shingles, excluding the leading ones that are unique to the document.
# Prefix lengths are relative to that list.
_SETS_SCHEMA = (
    "id long, n_shingles long, shingles array<long>, least_prefix int, prefix int"
)
# Counts are capped here: more frequent shingles are too common to be useful for filtering.
_MAX_COUNT = (1 << 15) - 1


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingles are its distinct
    n-grams of ``shingle_words`` words; a shorter document is a single shingle. Two documents are
    linked if their Jaccard similarity is at least ``min_percent``. There are no false negatives.

    ``count_links`` adds ``n_links``, the number of directly linked documents. This compares all
    pairs in a near-duplicate cluster, whereas finding the components alone is linear in their size.

    Null and empty texts have no shingles and no links. Rows with the same id are treated as one
    document, using the maximum text, and all get its result. Rows with a null id get nulls.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), sanitized_text())
    texts = texts.filter(F.isnotnull("id"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    num_blocks = max(
        ceil(total_bytes / _BLOCK_BYTES), get_shuffle_partitions(docs.sparkSession)
    )
    join = _PrefixJoin(shingle_words, min_percent, num_blocks)

    by_block = texts.withColumn(
        "block", F.pmod(F.xxhash64("id"), num_blocks).cast("int")
    )
    by_block = by_block.groupBy("block")
    counts = by_block.applyInArrow(lambda block: join.count(block), _COUNTS_SCHEMA)
    cogrouped = by_block.cogroup(
        map_groups(counts, ["shard"], _sum_repeated_key_counts, _COUNTS_SCHEMA).groupBy(
            "block"
        )
    )
    sets = cogrouped.applyInArrow(
        lambda block, totals: join.order(block, totals), _SETS_SCHEMA
    )
    sets = materialise(sets, "shingle-sets", bulky=True)

    # A set with a unique shingle can't be an exact duplicate, even if its other shingles match.
    unique_marker = F.when(F.size("shingles") < F.col("n_shingles"), F.col("id"))
    candidates = sets.filter("least_prefix > 0").withColumn("size", F.size("shingles"))
    distinct_sets, duplicate_groups = collapse_exact_duplicates(
        candidates, F.struct("shingles", unique_marker)
    )
    components = find_connected_components(
        distinct_sets.join(_build_candidate_buckets(candidates), "id"),
        duplicate_groups,
        join.compare,
        count_links,
    )
    results = sets.select("id", "n_shingles").join(components, "id", "left")
    results = results.withColumn(
        "component_id", F.coalesce("component_id", "id")
    ).fillna(0)
    return join_results(docs, results, id=F.col("doc_id"))


def _build_candidate_buckets(sets: DataFrame) -> DataFrame:
    """Assign buckets using only the prefixes, so full sets aren't shuffled until verification."""
    postings = sets.select(
        "id", F.explode(F.slice("shingles", 1, "least_prefix")).alias("key")
    )
    shared_postings = join_repeated_keys(postings, "key", ["id"], bucket=F.min("id"))
    buckets = shared_postings.groupBy("id").agg(
        F.collect_set("bucket").alias("buckets")
    )
    return materialise(buckets, "buckets", bulky=True)


def _sum_repeated_key_counts(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Sum a shard's counts by key and emit, per block, the totals of its keys that exceed one."""
    block_counts = pa.concat_batches(list(slices))
    (keys, sizes), (counts, _) = unpack_array(
        block_counts["keys"], np.int32
    ), unpack_array(block_counts["counts"], np.int16)
    key_idx = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.minimum(np.bincount(key_idx, counts), _MAX_COUNT).astype(np.int16)[
        key_idx
    ]
    sizes = segment_sums(totals > 1, sizes_to_offsets(sizes))
    yield {
        "block": block_counts["block"],
        "shard": block_counts["shard"],
        "keys": to_bytes(keys[totals > 1], sizes),
        "counts": to_bytes(totals[totals > 1], sizes),
    }


@dataclass(frozen=True)
class _PrefixJoin:
    """The vectorised steps that depend on the join's parameters."""

    shingle_words: int
    min_percent: int
    shards: int

    def count(self, block: pa.Table) -> pa.Table:
        """Compute each shingle's document frequency within a block, packed by shard."""
        slots = np.sort(self._slots(self._shingles(_deduplicate_by_id(block))[1]))
        offsets = run_offsets(slots)
        slots = slots[offsets[:-1]]
        counts = np.minimum(np.diff(offsets), _MAX_COUNT).astype(np.int16)
        shards = (slots >> 32).astype(np.int32)
        keys = slots.astype(np.int32)
        rows = pack_arrays("shard", shards, keys=keys, counts=counts)
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(rows["shard"])), **rows}
        )

    def order(self, block: pa.Table, totals: pa.Table) -> pa.Table:
        """Return a block's set sizes, plus sorted shingles and prefix lengths for its candidates."""
        block = _deduplicate_by_id(block)
        doc_idx, shingles = self._shingles(block)
        sizes = np.bincount(doc_idx, minlength=len(block))
        keys, keys_per_shard = unpack_array(totals["keys"], np.uint32)
        slots = (
            np.repeat(totals["shard"].to_numpy(), keys_per_shard).astype(np.int64) << 32
            | keys
        )
        slot_order = np.argsort(slots)
        counts = unpack_array(totals["counts"], np.int16)[0][slot_order]
        other_doc_counts = (
            look_up(slots[slot_order], counts, self._slots(shingles), 1) - 1
        )

        num_shared = np.bincount(doc_idx[other_doc_counts > 0], minlength=len(block))
        min_prefix = np.maximum(num_shared - self._least_overlap(sizes) + 1, 0) * (
            sizes > 0
        )
        selected = np.flatnonzero((other_doc_counts > 0) & (min_prefix > 0)[doc_idx])
        selected = selected[
            np.lexsort(
                (shingles[selected], other_doc_counts[selected], doc_idx[selected])
            )
        ]
        offsets = sizes_to_offsets(num_shared * (min_prefix > 0))
        prefix_lengths = min_prefix.copy()
        for doc in np.flatnonzero(min_prefix):
            posting_counts = other_doc_counts[selected[offsets[doc] : offsets[doc + 1]]]
            prefix_lengths[doc] = choose_prefix_length(
                posting_counts, min_prefix[doc], sizes[doc]
            )
        shingle_lists = to_list_array(shingles[selected].view(np.int64), offsets)
        columns = [
            block["id"],
            sizes,
            shingle_lists,
            min_prefix.astype("i4"),
            prefix_lengths.astype("i4"),
        ]
        return pa.table(
            columns, ["id", "n_shingles", "shingles", "least_prefix", "prefix"]
        )

    def compare(
        self, left: pa.RecordBatch, right: pa.RecordBatch, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs in ``pair_mask`` that meet the similarity threshold."""
        size_sums = np.add.outer(left["n_shingles"], right["n_shingles"])
        min_overlap = -(-size_sums * self.min_percent // (100 + self.min_percent))
        # Any overlap not found in both prefixes lies in the suffix of the set whose prefix ends
        # first. So each shingle added to the prefixes requires one more match within them.
        suffix_lengths = [
            np.subtract(side["size"], side["prefix"]) for side in (left, right)
        ]
        prefix_overlap = intersection_sizes(
            _extract_prefixes(left), _extract_prefixes(right), pair_mask.shape
        )
        candidates = pair_mask & (
            prefix_overlap >= min_overlap - np.maximum.outer(*suffix_lengths)
        )
        candidates &= np.minimum.outer(left["size"], right["size"]) >= min_overlap

        left_mask = candidates.any(axis=1)
        right_mask = candidates.any(axis=0)
        if left_mask.any():
            sets = left["shingles"].filter(left_mask), right["shingles"].filter(
                right_mask
            )
            pair_idx = np.ix_(left_mask, right_mask)
            candidates[pair_idx] &= (
                intersection_sizes(*map(sets_of, sets), min_overlap[pair_idx].shape)
                >= min_overlap[pair_idx]
            )
        return candidates

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.min_percent // 100)

    def _slots(self, shingles: np.ndarray) -> np.ndarray:
        """Map shingles to counter slots: a shard and a 32-bit key, which halves the shuffle size.

        Collisions inflate a shingle's frequency, but do so consistently across all documents.
        """
        return (shingles % np.uint64(self.shards << 32)).view(np.int64)

    def _shingles(self, block: pa.Table) -> Sets:
        words = Texts.of(pc.ascii_lower(block["text"])).words()
        starts, _ = words.windows(self.shingle_words)
        short_docs = np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        )
        sizes = words.counts[short_docs]
        positional_hashes = mix64(
            words.hashes[concat_ranges(words.offsets[short_docs], sizes)]
        )
        positional_hashes += concat_ranges(1, sizes).view(np.uint64) * GOLDEN_GAMMA
        short_doc_hashes = segment_sums(
            mix64(positional_hashes), sizes_to_offsets(sizes), np.uint64
        )
        shingles = np.append(
            rolling_hashes(words.hashes, self.shingle_words)[starts], short_doc_hashes
        )
        doc_idx = np.append(words.owners[starts], short_docs)
        distinct_mask = ~find_duplicates(salt_hashes(doc_idx, shingles))[1]
        return doc_idx[distinct_mask], shingles[distinct_mask]


def choose_prefix_length(
    posting_counts: np.ndarray, min_prefix: int, set_size: int
) -> int:
    """Return the prefix length that minimises the estimated probe and verification cost.

    ``posting_counts`` holds the number of other documents containing each shingle. The probe cost is
    their sum over the prefix. If ``k`` matches are required, at most one in ``k`` of those hits
    yields a candidate, and each candidate costs ``set_size`` to verify.
    """
    hits = np.cumsum(posting_counts, dtype=np.float64)[min_prefix - 1 :]
    required_matches = np.arange(1, len(hits) + 1)
    return min_prefix + int(np.argmin(hits + hits / required_matches * set_size))


def _extract_prefixes(batch: pa.RecordBatch) -> Sets:
    (shingles, sizes), prefix_lengths = (
        from_list_array(batch["shingles"]),
        batch["prefix"].to_numpy(),
    )
    return (
        owners(prefix_lengths),
        shingles[concat_ranges(sizes_to_offsets(sizes)[:-1], prefix_lengths)],
    )


def _deduplicate_by_id(block: pa.Table) -> pa.Table:
    sorted_block = block.sort_by([("id", "ascending"), ("text", "descending")])
    return sorted_block.take(run_offsets(sorted_block["id"].to_numpy())[:-1])
