"""NumPy helpers for ragged arrays: many short lists stored in one flat array, as in Arrow."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using floor division, which is several times faster in NumPy."""
    return values - values // divisor * divisor


def approx_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort uint64 keys by as many of their leading bits as fit alongside an index.

    Packing the indices into the keys and sorting takes less than half the time of ``argsort``.
    """
    index_bits = len(keys).bit_length()
    packed = (
        keys
        >> max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
        << index_bits
    )
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed.view(np.int64) & (1 << index_bits) - 1


def pack_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack two integers below 2**32 into one key that sorts by ``high``, then ``low``."""
    return high.astype(np.uint64) << 32 | low.astype(np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal on all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def find_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of all duplicated keys and of the redundant ones (all but one per value)."""
    order = np.argsort(keys)
    ties = np.flatnonzero(np.diff(keys[order]) == 0)
    duplicated = np.zeros(len(keys), bool)
    redundant = np.zeros(len(keys), bool)
    duplicated[order[ties]] = duplicated[order[ties + 1]] = redundant[
        order[ties + 1]
    ] = True
    return duplicated, redundant


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions within any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return each ``wanted`` value's index in sorted, unique keys, or ``len(keys)`` if missing."""
    indices = np.searchsorted(keys, wanted)
    if len(keys):
        indices[keys.take(indices, mode="clip") != wanted] = len(keys)
    return indices


def look_up(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float
) -> np.ndarray:
    """Return each ``wanted`` key's value, or the default. ``keys`` must be sorted and unique."""
    return np.append(values, default)[find_sorted(keys, wanted)]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_bytes(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each list."""
    buffers = map(pa.py_buffer, (sizes_to_offsets(sizes) * values.itemsize, values))
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, *buffers]).cast(
        pa.binary()
    )


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list sizes of an Arrow list column. Null lists count as empty."""
    sizes = np.asarray(pc.list_value_length(column).fill_null(0), np.int64)
    return np.asarray(pc.list_flatten(column)), sizes
