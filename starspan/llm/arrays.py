"""NumPy helpers for ragged arrays, stored as flat values plus the size of each segment."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments. For booleans, count the true values."""
    totals = np.zeros(len(sizes), np.int64 if values.dtype == bool else values.dtype)
    non_empty = sizes > 0
    totals[non_empty] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    start_mask = np.ones(len(values), bool)
    start_mask[1:] = values[1:] != values[:-1]
    return start_mask


def runs(start_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each run, given a mask of run starts."""
    starts = np.flatnonzero(start_mask)
    return starts, np.diff(starts, append=len(start_mask))


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive segments with a total size of at most ``limit``.

    A segment larger than the limit gets its own slice.
    """
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def combine_hashes(prefix_hash: np.ndarray, next_hash: np.ndarray) -> np.ndarray:
    """Combine the hash of a sequence prefix with the hash of the next element."""
    return mix64(prefix_hash * GOLDEN_RATIO_64 + next_hash)


def byte_windows(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the sliding 8-byte window at each offset as an integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def hash_spans(
    windows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, given the output of `byte_windows`."""
    block_counts = np.maximum((sizes + 7) >> 3, 1)
    block_indices = concat_ranges(0, block_counts)
    blocks = windows[np.repeat(starts, block_counts) + (block_indices << 3)]
    blocks[np.cumsum(block_counts) - 1] &= LOW_BYTE_MASKS[
        sizes - ((block_counts - 1) << 3)
    ]
    blocks += (block_indices + 1).view(np.uint64) * GOLDEN_RATIO_64
    return combine_hashes(
        segment_sums(mix64(blocks), block_counts), sizes.astype(np.uint64)
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Convert ragged values to an Arrow list array.

    Unsigned 64-bit hashes are reinterpreted as signed, because Spark has no unsigned integers.
    """
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and sizes of an Arrow list column, treating null lists as empty."""
    column = _combine_chunks(column)
    sizes = column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return column.flatten().to_numpy(), sizes


def to_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Wrap an array's buffer as an Arrow binary array, with each value's size given in bytes."""
    offsets = pa.array(sizes_to_offsets(sizes), pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(data))
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, data_buffer])


def from_binary_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and sizes of an Arrow string or binary column, which must have no nulls."""
    column = _combine_chunks(column).cast(pa.large_binary())
    _, offsets, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
