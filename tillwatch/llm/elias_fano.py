"""Elias-Fano encoding of non-decreasing integers, with vectorized random access and successor search."""

from __future__ import annotations

from functools import cached_property

import numpy as np

_HEADER_BYTES = 16


def encode(values: np.ndarray) -> bytes:
    """Encode n integers below u <= 2**57 in about n * (2 + log2(u / n)) bits.

    The low bits of each value are bit-packed. The high bits are unary-coded in a bit vector:
    value i sets the bit at its high part plus i.
    """
    size = len(values)
    max_value = int(values[-1]) if len(values) else 0
    low_width = max((max_value // max(size, 1)).bit_length() - 1, 0)
    value_bytes = values.astype("<u8").view(np.uint8).reshape(size, 8)
    low_bits = np.packbits(
        np.unpackbits(value_bytes, 1, low_width, bitorder="little"), bitorder="little"
    )
    high_bits = np.zeros(size + (max_value >> low_width) + 1, bool)
    high_bits[(values >> low_width) + np.arange(size)] = True
    header = np.array([size, low_width], "<u8")
    # Pad with eight bytes so the last low bits can be read as part of a full 64-bit word.
    return b"".join(
        [header, low_bits, bytes(8), np.packbits(high_bits, bitorder="little")]
    )


class EliasFano:
    """An Elias-Fano encoded sequence, read in place from a buffer such as a memory-mapped file.

    The low bits, which make up most of the data, are never copied. The select indexes over the bit
    vector are built lazily.
    """

    def __init__(self, buffer: bytes | memoryview) -> None:
        data = np.frombuffer(buffer, np.uint8)
        self._size, self._width = data[:_HEADER_BYTES].view("<u8").tolist()
        n_low_bytes = -(-self._size * self._width // 8)
        self._words = np.ndarray(
            n_low_bytes + 1, "<i8", data, _HEADER_BYTES, strides=(1,)
        )
        self._high = data[_HEADER_BYTES + n_low_bytes + 8 :]
        self._mask = (1 << self._width) - 1

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._high_parts.take(positions).astype(
            np.int64
        ) << self._width | self._low(positions)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first value >= each target, or the sequence length if there is none.

        The high part selects a bucket, and a binary search runs over only that bucket's low bits.
        """
        buckets = targets >> self._width
        positions = self._bucket_starts.take(buckets, mode="clip").astype(np.int64)
        lengths = self._bucket_starts.take(buckets + 1, mode="clip") - positions
        # Sort by descending number of binary search steps, so the active searches always form a prefix.
        steps = np.frexp(lengths)[1].astype(np.int8)
        order = np.argsort(-steps, kind="stable")
        lower_bounds = positions[order]
        lengths = lengths[order]
        target_low_bits = targets[order] & self._mask
        for n_active in np.cumsum(np.bincount(steps)[:0:-1])[::-1]:
            half_lengths = lengths[:n_active] >> 1
            is_below_target = (
                self._low(lower_bounds[:n_active] + half_lengths)
                < target_low_bits[:n_active]
            )
            lower_bounds[:n_active] += is_below_target * (
                lengths[:n_active] - half_lengths
            )
            lengths = half_lengths
        positions[order] = lower_bounds
        return positions

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return self._words[bit_offsets >> 3] >> (bit_offsets & 7) & self._mask

    def _select(self, bit: bool) -> np.ndarray:
        """For each occurrence of ``bit`` in the bit vector, count the preceding bits of the opposite value."""
        bit_positions = np.flatnonzero(
            np.unpackbits(self._high, bitorder="little") == bit
        )
        return (bit_positions - np.arange(len(bit_positions))).astype(np.uint32)

    @cached_property
    def _high_parts(self) -> np.ndarray:
        return self._select(True)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint32), self._select(False)])
