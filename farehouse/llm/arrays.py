"""Vectorised utilities for ragged arrays, interval coverage and 64-bit hashing."""

import numpy as np
import pandas as pd
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment; empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any interval ``[start, stop)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def duplicated(keys: np.ndarray, first_too: bool) -> np.ndarray:
    """Return a mask of duplicate keys, including their first occurrences if ``first_too``."""
    return (
        pd.Series(keys, copy=False)
        .duplicated(False if first_too else "first")
        .to_numpy()
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return lists.value_lengths().fill_null(0).to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_bytes(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each ``data[start:stop]``, in 8-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_blocks(block_starts: np.ndarray, slice_stops: np.ndarray) -> np.ndarray:
        remaining = slice_stops - block_starts
        return mix64(
            mix64(uint64_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view("u8") * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, stops)
    multi_block_indices = np.flatnonzero(stops - starts > 8)
    extra_block_counts = (
        stops[multi_block_indices] - starts[multi_block_indices] - 1
    ) // 8
    block_starts = np.repeat(
        starts[multi_block_indices], extra_block_counts
    ) + 8 * concat_ranges(np.ones_like(extra_block_counts), extra_block_counts)
    extra_block_hashes = hash_blocks(
        block_starts, np.repeat(stops[multi_block_indices], extra_block_counts)
    )
    hashes[multi_block_indices] += np.add.reduceat(
        extra_block_hashes, sizes_to_offsets(extra_block_counts)[:-1]
    )
    return hashes
