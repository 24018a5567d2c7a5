"""Ragged arrays stored as flat ``values`` and offsets ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ..., start + size - 1`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each ragged row along the last axis. Empty rows sum to 0."""
    is_nonempty = np.diff(bounds) > 0
    totals = np.zeros((*values.shape[:-1], len(is_nonempty)), values.dtype)
    totals[..., is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], axis=-1
    )
    return totals


def from_arrow(
    strings: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of an Arrow string or binary array, without copying the values."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def to_arrow(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding the raw bytes of each row."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
