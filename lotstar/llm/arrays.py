"""Conversions between Arrow and NumPy, and vectorised operations on runs (contiguous array segments)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flat_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of non-null lists and their boundary offsets."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of `flat_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the end offset of the last run."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        differs = column[1:] != column[:-1]
        is_boundary[1:-1] |= differs if differs.ndim == 1 else differs.any(axis=1)
    return np.flatnonzero(is_boundary)


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def iter_bounded_slices(
    offsets: np.ndarray, max_elements: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) ranges of whole runs with at most `max_elements` each. A longer run gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield start, stop
        start = stop


def pairs_in_runs(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs i < j within each run, as two parallel arrays."""
    pair_counts = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1]) - 1
    left_indices, pair_offsets = expand_runs(pair_counts)
    return left_indices, left_indices + pair_offsets + 1
