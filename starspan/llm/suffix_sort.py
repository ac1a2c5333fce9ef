"""Deep-shallow suffix sorting for the buckets within a single task.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm"
(2004): multikey quicksort orders the suffixes by their leading bytes, and blind tries order the
groups that are still tied, which tend to have long common prefixes. Each step is vectorised across
all unsorted groups, so that the loops over suffixes run in NumPy.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starspan.llm.arrays import is_run_start, byte_windows, parent_indices, runs

_DIGIT_BYTES = 8
_SHALLOW_DIGITS = 2


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by bucket and then by their first ``depth`` bytes. The sort is stable.

    Args:
        data: The byte buffer.
        suffixes: Start offsets into ``data``, each at least ``depth`` bytes before its end.
        buckets: The integer bucket id of each suffix.

    Returns:
        The suffix array and a boolean mask of the entries that differ from their predecessor.
    """
    bucket_order = np.argsort(buckets, kind="stable")
    order = suffixes[bucket_order]
    is_group_start = is_run_start(buckets[bucket_order])
    shallow_depth = _DIGIT_BYTES * min(_SHALLOW_DIGITS, (depth - 1) // _DIGIT_BYTES)
    _multikey_quicksort(byte_windows(data, ">u8"), order, is_group_start, shallow_depth)
    _sort_by_blind_tries(
        sliding_window_view(data[shallow_depth:], depth - shallow_depth),
        order,
        is_group_start,
    )
    return order, is_group_start


def _multikey_quicksort(
    digits: np.ndarray, order: np.ndarray, is_group_start: np.ndarray, max_depth: int
) -> None:
    """Three-way partition each group around a pivot digit, advancing to the next digit on ties."""
    depths = np.zeros(len(order), np.int64)
    indices = _tied(np.arange(len(order)), is_group_start)
    while len(indices := indices[depths[indices] < max_depth]):
        starts, sizes = runs(is_group_start[indices])
        digit = digits[order[indices] + depths[indices]].astype(np.uint64)
        samples = digit[[starts, starts + sizes // 2, starts + sizes - 1]]
        pivot = np.repeat(np.sort(samples, axis=0)[1], sizes)
        partition_keys = (digit >= pivot).astype(np.uint8) + (digit > pivot)
        depths[indices] += _DIGIT_BYTES * (
            _partition_groups(order, is_group_start, indices, sizes, partition_keys)
            == 1
        )
        indices = _tied(indices, is_group_start)


def _sort_by_blind_tries(
    tails: np.ndarray, order: np.ndarray, is_group_start: np.ndarray
) -> None:
    """Sort each group in place by building its blind trie top-down.

    Each node skips the common prefix of its suffixes and branches on the next byte. A node whose
    suffixes are equal through the last byte is a leaf.
    """
    indices = _tied(np.arange(len(order)), is_group_start)
    last_offset = tails.shape[1] - 1
    while len(indices):
        starts, sizes = runs(is_group_start[indices])
        active_tails = tails[order[indices]]
        mismatch = active_tails != np.repeat(active_tails[starts], sizes, axis=0)
        mismatch[:, last_offset] = True
        branch_offsets = np.repeat(
            np.minimum.reduceat(mismatch.argmax(axis=1), starts), sizes
        )
        _partition_groups(
            order,
            is_group_start,
            indices,
            sizes,
            active_tails[np.arange(len(indices)), branch_offsets],
        )
        indices = _tied(indices[branch_offsets < last_offset], is_group_start)


def _partition_groups(
    order: np.ndarray,
    is_group_start: np.ndarray,
    indices: np.ndarray,
    sizes: np.ndarray,
    keys: np.ndarray,
) -> np.ndarray:
    """Partition the groups at ``indices`` by one-byte keys and return the reordered keys."""
    sort_keys = parent_indices(sizes) << 8 | keys
    permutation = np.argsort(sort_keys, kind="stable")
    order[indices] = order[indices[permutation]]
    is_group_start[indices] = is_run_start(sort_keys[permutation])
    return keys[permutation]


def _tied(indices: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Filter ``indices``, which must cover whole groups, to groups with more than one suffix."""
    _, sizes = runs(is_group_start[indices])
    return indices[np.repeat(sizes > 1, sizes)]
