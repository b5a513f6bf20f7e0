"""Bloom filtering of rows by the keys of another DataFrame, without shuffling the rows.

Spark decides what to broadcast from file size, but highly compressible keys can be a few hundred
times larger in memory than in Parquet. Instead of joining on the keys directly, this module reduces
them to a Bloom filter, whose size is bounded regardless of the key count.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.columns import single_bit
from obsflow.operators.layout import conform_to_schema

# Each key sets three bits of one 64-bit word. Past the size cap, the false positive rate rises.
_KEYS_PER_WORD, _MAX_WORDS = 4, 1 << 20
# Each Bloom filter is broadcast, so limit the number per table.
_MAX_SIEVES = 4


def plan_key_filter_groups(key_counts: Mapping[str, int]) -> list[list[str]]:
    """Group table parts to share Bloom filters, given the number of lookup keys for each part.

    Filters are filled in ascending order of key count, and the last takes all remaining parts. This
    keeps a part with many keys from saturating a filter shared with parts that have few.
    """
    groups, remaining_capacity = [], 0
    for keys, part in sorted((keys, part) for part, keys in key_counts.items()):
        if not groups or (keys > remaining_capacity and len(groups) < _MAX_SIEVES):
            groups.append([])
            remaining_capacity = _KEYS_PER_WORD * _MAX_WORDS
        groups[-1].append(part)
        remaining_capacity -= keys
    return groups


def sift(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], lookup_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the keys in ``lookup_df``.

    Rows with equal keys go to the same output, and matching is null-safe. ``lookup_count`` only
    sizes the Bloom filter, so an estimate is sufficient.
    """
    word_count = min(1 << (lookup_count // _KEYS_PER_WORD).bit_length(), _MAX_WORDS)
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftright(key_hash, 18).bitwiseAND(word_count - 1)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), map(single_bit, bit_positions)
    )
    lookup_keys_df = conform_to_schema(lookup_df, rows.select(*keys).schema)
    bloom_filter_df = lookup_keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    joined_df = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter_df), "_word", "left"
    )
    might_match = F.bitwise_not(F.zeroifnull("_bits")).bitwiseAND(bitmask) == 0
    return joined_df.filter(might_match).drop("_word", "_bits"), joined_df.filter(
        ~might_match
    ).drop("_word", "_bits")
