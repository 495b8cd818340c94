"""Helpers for ragged arrays: variable-length rows stored as flat NumPy arrays with offsets."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, an odd multiplier that mixes any input change into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, given in elements rather than bytes."""
    offsets_buffer = (
        pa.array(np.asarray(offsets, np.int64) * data.itemsize)
        .cast(pa.int32())
        .buffers()[1]
    )
    data_buffer = pa.py_buffer(np.ascontiguousarray(data).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets, starting at zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices with a total size of at most ``limit``, excluding each slice's last row."""
    return [
        slice(start, end)
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    ]
