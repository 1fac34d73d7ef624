"""Varint encoding for integer lists (seven bits per byte). Small values take one byte in a shuffle instead of eight."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.batches import lengths_to_offsets

_CONTINUATION_BIT = 128


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode flat `values` into one binary value per list in `offsets`. Negative numbers take ten bytes."""
    remaining = values.astype(np.uint64)
    byte_counts = np.ones(len(values), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        byte_counts += remaining >= 2**bits
    byte_offsets = lengths_to_offsets(byte_counts)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        data[positions] = remaining.astype(np.uint8) | _CONTINUATION_BIT
        continuing = np.flatnonzero(remaining >= _CONTINUATION_BIT)
        remaining = remaining[continuing] >> 7
        positions = positions[continuing] + 1
    data[byte_offsets[1:] - 1] -= _CONTINUATION_BIT
    buffers = [
        None,
        pa.py_buffer(byte_offsets[offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into flat values and list offsets."""
    data = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), np.uint8)
    end_positions = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data[end_positions].astype(np.int64)
    pending = np.arange(len(end_positions))
    positions = end_positions
    while len(continuing := np.flatnonzero(data[positions - 1] >= _CONTINUATION_BIT)):
        pending = pending[continuing]
        positions = positions[continuing] - 1
        values[pending] = values[pending] << 7 | data[positions] - _CONTINUATION_BIT
    return values, np.searchsorted(
        end_positions, lengths_to_offsets(pc.binary_length(packed).to_numpy())
    )


def pack_deltas(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like `pack`, but delta-encode each list first, which is more compact for ascending values."""
    deltas = np.diff(values, prepend=0)
    list_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[list_starts] = values[list_starts]
    return pack(deltas, offsets)


def unpack_deltas(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack_deltas` into flat values and list offsets."""
    deltas, offsets = unpack(packed)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
