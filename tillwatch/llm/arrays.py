"""NumPy helpers for ragged arrays, such as the tokens of a batch of documents."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment; an empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two integer columns with values from 0 to 2**31."""
    keys = np.sort(first.astype(np.int64) << 32 | second)
    keys = keys[find_run_offsets(keys)[:-1]]
    return keys >> 32, keys & 0xFFFFFFFF


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers. Packing key and index into one int64 is much faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys)))
    return packed & ((1 << index_bits) - 1)


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute an unsigned 64-bit hash per row from columns of 64-bit values."""
    hashes = _HASH_MULTIPLIER
    for values in columns:
        hashes = hashes ^ values.view(np.uint64)
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes * _HASH_MULTIPLIER
