"""Varint (unsigned LEB128) encoding, which stores the ids of frequent words in one or two bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def encode_varints(values: np.ndarray, row_offsets: np.ndarray | list[int]) -> pa.Array:
    """Encode each slice of ``values`` as one binary value. A varint's last byte has its high bit clear."""
    max_bytes = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    remaining = values.astype(np.uint32 if max_bytes <= 4 else np.uint64)
    groups = np.empty((len(values), max_bytes), np.uint8)
    used_mask = np.ones((len(values), max_bytes), bool)
    for byte_idx in range(max_bytes - 1):
        used_mask[:, byte_idx + 1] = has_more = remaining > 127
        groups[:, byte_idx] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining >>= 7
    groups[:, -1] = remaining
    data = np.compress(used_mask.ravel(), groups.ravel())
    byte_offsets = np.concatenate([[-1], np.flatnonzero(data < 128)])[row_offsets] + 1
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values into a flat integer array and each row's offsets into it."""
    encoded = encoded.cast(pa.binary())
    _, byte_offsets, data = encoded.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(encoded) + 1, 4 * encoded.offset
    )
    data = np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]]
    ends = np.flatnonzero(data < 128)
    lengths = np.diff(ends, prepend=-1)
    values = data.take(ends).astype(np.int64)
    for lookback in range(1, lengths.max(initial=0)):
        group = data.take(ends - lookback, mode="clip") & 127
        values = np.where(lengths > lookback, values << 7 | group, values)
    return values, np.searchsorted(ends, byte_offsets - byte_offsets[0])
