"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer. Each seed gives a different hash function."""
    mixed = values.view(np.uint64) + np.uint64(
        (seed + 1) * int(GOLDEN_RATIO_64) % 2**64
    )
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of the given lengths. An empty run sums to 0."""
    sums = np.zeros(len(counts), values.dtype)
    sums[counts > 0] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][counts > 0]
    )
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    start_mask = np.zeros(len(columns[0]), bool)
    start_mask[:1] = True
    for column in columns:
        start_mask[1:] |= column[1:] != column[:-1]
    return start_mask


def run_lengths(start_mask: np.ndarray) -> np.ndarray:
    """Compute run lengths from a mask of run starts."""
    return np.diff(np.flatnonzero(start_mask), append=len(start_mask))


def search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's first index in a sorted array, and a mask of the targets that were found."""
    if not len(sorted_values):
        return np.zeros(targets.shape, np.int64), np.zeros(targets.shape, bool)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and list lengths. Null lists are treated as empty."""
    column = combine_chunks(column)
    return (
        column.flatten().to_numpy(zero_copy_only=False),
        column.value_lengths().fill_null(0).to_numpy(),
    )


def to_lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build a list column from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


def to_blobs(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialize consecutive runs of values to a binary column, which Spark transfers faster than a list column."""
    offsets = counts_to_offsets(counts) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def from_blobs(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a column produced by `to_blobs` into flat values and run lengths."""
    blobs = column.to_pylist()
    return np.frombuffer(b"".join(blobs), dtype), np.array(
        [len(blob) // dtype.itemsize for blob in blobs], np.int64
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For integers, sorting is many times faster than `np.unique`."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values[is_run_start(sorted_values)]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of non-negative integers, using a faster plain sort if key and index fit in 64 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= 2**index_bits - 1
    return packed.view(np.int64)


def descending_sort_keys(scores: np.ndarray) -> np.ndarray:
    """Convert floats to integer keys for `stable_argsort` that sort them in descending order."""
    bits = scores.view(f"i{scores.itemsize}")
    return (
        bits ^ (~bits >> (8 * scores.itemsize - 1) & np.iinfo(bits.dtype).max)
    ).view(f"u{scores.itemsize}")
