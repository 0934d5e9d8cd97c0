"""Vectorised array utilities for processing batches of texts within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier used to combine hashes.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Small enough for the working set of a chunk to fit in the CPU cache.
CHUNK_BYTES = 2**18

_ASCII_NORMALISATION_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     "
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def iter_chunk_ranges(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Group consecutive segments into chunks of about `chunk_size`, as half-open (start, stop) index ranges."""
    n_chunks = max(1, -(-int(offsets[-1]) // chunk_size))
    split_points = np.searchsorted(
        offsets, np.arange(1, n_chunks) * offsets[-1] // n_chunks
    )
    return pairwise(sorted({0, *split_points.tolist(), len(offsets) - 1}))


def sliding_uint64(data: bytes | np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte window at every byte offset as a uint64, zero-padded past the end of the data."""
    return np.ndarray(
        len(data) + 1, f"{byte_order}u8", bytes(data) + bytes(8), strides=(1,)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as one contiguous byte buffer and the offsets that delimit them."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.bounds.tolist())
        )

    def part(self, start: int, stop: int) -> "Texts":
        """Return the texts from index `start` (inclusive) to `stop` (exclusive)."""
        offsets = self.bounds[start : stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def chunks(self, chunk_size: int = CHUNK_BYTES) -> Iterator["Texts"]:
        """Iterate in order over chunks of about `chunk_size` bytes, without splitting any text."""
        return (
            self.part(start, stop)
            for start, stop in iter_chunk_ranges(self.bounds, chunk_size)
        )

    def where(self, mask: np.ndarray) -> "Texts":
        """Filter the texts with a boolean mask."""
        lengths = np.diff(self.bounds)
        return Texts(
            self.data[np.repeat(mask, lengths)], lengths_to_offsets(lengths[mask])
        )


def hash_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's 64-bit hash and two-byte prefix, and the offsets that delimit each text's words.

    Words are split on ASCII whitespace, and ASCII letters are lowercased.
    """
    normalised = texts.data.tobytes().translate(_ASCII_NORMALISATION_TABLE)
    in_word = np.concatenate(
        [[False], np.frombuffer(normalised, np.uint8) != ord(" "), [False]]
    )
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])

    # Hash each word in 8-byte lanes, salting each lane with the number of bytes remaining in the word.
    lane_counts = (ends - starts + 7) >> 3
    lane_offsets = lengths_to_offsets(lane_counts)
    positions = 8 * np.arange(lane_offsets[-1]) + np.repeat(
        starts - 8 * lane_offsets[:-1], lane_counts
    )
    remaining = np.repeat(ends, lane_counts) - positions
    lanes = sliding_uint64(normalised)[positions] & (
        ~np.uint64(0) >> (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
    )
    cumulative_hashes = np.zeros(len(positions) + 1, np.uint64)
    np.cumsum(
        mix64(lanes + remaining.view(np.uint64) * GOLDEN_GAMMA),
        out=cumulative_hashes[1:],
    )
    prefixes = lanes[lane_offsets[:-1]] & np.uint64(0xFFFF)
    return (
        np.diff(cumulative_hashes[lane_offsets]),
        prefixes,
        np.searchsorted(starts, texts.bounds),
    )


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and the updated offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    values = np.sort(values)
    run_offsets = find_run_offsets(values)
    return values[run_offsets[:-1]], np.diff(run_offsets)
