"""Vectorized 64-bit hashing of the words and word n-grams in a batch of texts, without a Python object per word.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallylake.llm.arrays import (
    GOLDEN_RATIO_64,
    is_run_start,
    counts_to_offsets,
    mix64,
    concat_ranges,
    run_lengths,
    run_sums,
    combine_chunks,
)

# Process about this many bytes of text at a time, so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 2**19
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def text_slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `size` bytes in the `text` column."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        is_slice_start = is_run_start(counts_to_offsets(lengths)[:-1] // size)
        for start, num_rows in zip(
            np.flatnonzero(is_slice_start), run_lengths(is_slice_start)
        ):
            yield batch.slice(start, num_rows)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets delimiting each text. Null text is treated as empty."""
    texts = combine_chunks(texts).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 32) | (data - np.uint8(9) < 5)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span, reading eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    positions = np.repeat(starts[long_spans], tail_counts) + tail_offsets
    tail_chunks = (
        windows[positions]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], tail_counts) - positions, 8)
        ]
    )
    hashes[long_spans] += run_sums(
        mix64(mix64(tail_chunks) + tail_offsets.view(np.uint64)), tail_counts
    )
    return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64


def combine(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Combine the hashes at the given ascending `offsets` from each position where all offsets are in bounds."""
    offsets = list(offsets)
    count = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(count, np.uint64)
    for offset in offsets:
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    return mix64(combined)


def ngrams(
    hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word n-gram hashes of each text, in order, and the n-gram count per text."""
    ngram_counts = np.maximum(word_counts - n + 1, 0)
    return (
        combine(hashes, range(n))[
            concat_ranges(counts_to_offsets(word_counts)[:-1], ngram_counts)
        ],
        ngram_counts,
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as spans of `data`. Text i has `counts[i]` words and starts at `origins[i]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = True) -> Words:
        """Split texts into words. `lower` lowercases ASCII letters (A-Z) only."""
        data, text_offsets = text_bytes(texts)
        if lower:
            data = data + (data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32)
        in_word = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return cls(
            data,
            starts,
            ends,
            np.diff(np.searchsorted(starts, text_offsets)),
            text_offsets,
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)
