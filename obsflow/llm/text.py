"""Vectorised splitting and hashing of the words and lines in batches of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from obsflow.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    owners,
    concat_ranges,
)

# Entry n (0 to 8) is the mask that keeps the first n bytes of a little-endian 64-bit integer.
_LEADING_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Flag whitespace bytes: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 32) | (data - np.uint8(9) <= 4)


def byte_lookup_table(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as a contiguous UTF-8 buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Create a view of an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[column.offset :][
            : len(column) + 1
        ]
        first, last = offsets[[0, -1]]
        return cls(np.frombuffer(data or b"", np.uint8)[first:last], offsets - first)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def column(self) -> pa.Array:
        """Return the texts as an Arrow string array."""
        buffers = map(pa.py_buffer, (self.offsets, self.data))
        return pa.LargeStringArray.from_buffers(len(self), *buffers).cast(pa.string())

    def cut(self, split_points: np.ndarray) -> tuple[Texts, np.ndarray]:
        """Split at the given byte positions and return the chunks and each text's chunk offsets."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[split_points] = is_boundary[self.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return Texts(self.data, offsets), np.searchsorted(offsets, self.offsets)

    def joined(self, offsets: np.ndarray) -> Texts:
        """Reassemble chunks into texts; the inverse of :meth:`cut`."""
        return Texts(self.data, self.offsets[offsets])

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Copy the given byte ranges into a new batch."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            sizes_to_offsets(ends - starts),
        )

    def words(self) -> Spans:
        """Return the spans delimited by ASCII whitespace."""
        return self.runs(~is_space(self.data))

    def lines(self) -> Spans:
        """Return the non-empty spans delimited by line feeds."""
        return self.runs(self.data != ord("\n"))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask`` within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask > continues_run[:-1])
        ends = np.flatnonzero(mask > continues_run[1:]) + 1
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Spans:
    """Byte ranges within texts, such as words. ``offsets`` delimits the spans of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each span belongs to."""
        return owners(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span's full contents."""
        sizes = self.ends - self.starts
        hashes = mix64(self.leading_bytes(self.starts, sizes))
        long_spans = np.flatnonzero(sizes > 8)
        if len(long_spans):
            num_extra_blocks = (sizes[long_spans] - 1) // 8
            block_offsets = 8 * concat_ranges(1, num_extra_blocks)
            span_idx = np.repeat(long_spans, num_extra_blocks)
            blocks = self.leading_bytes(
                self.starts[span_idx] + block_offsets, sizes[span_idx] - block_offsets
            )
            block_hashes = mix64(
                mix64(blocks) + block_offsets.view(np.uint64) * GOLDEN_GAMMA
            )
            hashes[long_spans] += np.add.reduceat(
                block_hashes, sizes_to_offsets(num_extra_blocks)[:-1]
            )
        hashes += sizes.view(np.uint64) * GOLDEN_GAMMA
        return hashes

    def leading_bytes(
        self, positions: np.ndarray, sizes: np.ndarray | int
    ) -> np.ndarray:
        """Read ``sizes`` bytes (at most eight) from each position as a 64-bit integer."""
        return self._blocks[positions] & _LEADING_BYTE_MASKS[np.minimum(sizes, 8)]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and count of each text's sliding windows of ``width`` spans."""
        counts = np.maximum(self.counts - (width - 1), 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    @cached_property
    def _blocks(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_width += step
    return hashes


def salt_hashes(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Salt hashes with their group id so that they match only within a group."""
    return hashes + group_ids.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
