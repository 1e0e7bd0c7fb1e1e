"""Index arithmetic for ragged arrays: many short lists concatenated in one flat NumPy array."""

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers, or 0 for an empty list."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive elements that are equal in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true in the half-open ranges, which may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def spans_to_mask(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Apply ``ranges_to_mask`` to a nullable column of list-relative ``(start, end)`` structs."""
    base = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
    return ranges_to_mask(offsets[-1], base + starts, base + ends)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)
