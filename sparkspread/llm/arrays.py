"""Helpers for ragged arrays, stored as a flat array of values and the start offset of each list."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list with `ufunc`, returning 0 for empty lists."""
    reduced = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    reduced[non_empty] = ufunc.reduceat(
        values, offsets[:-1][non_empty], dtype=np.float64
    )
    return reduced


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy().reshape(len(combined), width)


def split_by_budget(
    rows: pa.Array | pa.RecordBatch, costs: np.ndarray, budget: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split `rows` into consecutive slices, each costing at most `budget` excluding its last row."""
    cumulative_costs = lengths_to_offsets(costs)[:-1]
    slice_starts = np.flatnonzero(np.diff(cumulative_costs // budget, prepend=-1))
    for start, end in pairwise([*slice_starts, len(rows)]):
        yield rows.slice(start, end - start)
