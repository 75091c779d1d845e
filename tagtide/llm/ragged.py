"""Executor-side helpers for ragged arrays, stored as a flat array of values plus segment offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each segment."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def run_ranks(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    return concat_ranges(0, np.diff(run_offsets(values)))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive segments whose total size, excluding the last segment, is below ``limit``."""
    for start, stop in pairwise(
        run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def coverage_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions covered by any span, using a prefix sum over span starts and stops."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        stops, minlength=length + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def to_list_array(
    list_ids: np.ndarray, values: np.ndarray | pa.Array, n_lists: int
) -> pa.ListArray:
    """Group values into ``n_lists`` lists. The input must be sorted by ``list_ids``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(list_ids, np.arange(n_lists + 1)).astype(np.int32), values
    )
