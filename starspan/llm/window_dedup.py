"""Deduplicate passages across a corpus using Rabin-Karp hashes of sliding word windows.

Each window is hashed in constant time regardless of width (Karp and Rabin, 1987) and shuffled to a
*shard* by hash. Within a shard, all but the first occurrence of each hash are marked as duplicates.
Duplicates are then joined back to their documents, merged into maximal intervals and removed.

Each *block* of texts is also deduplicated map-side before the shuffle, so a passage quoted by a
third of the corpus reaches its shard only once per block, and a shard holds only distinct windows.

One hash selects the shard and a second, 64-bit hash identifies the window within it. Shard size
stays constant as the corpus grows, so the collision probability per window is about 1e-13.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspan.llm.arrays import (
    is_run_start,
    combine_hashes,
    from_binary_array,
    from_list_array,
    concat_ranges,
    runs,
    segment_sums,
    to_binary_array,
    to_list_array,
)
from starspan.llm.tasks import group_round_robin
from starspan.llm.words import ExactWords, select_keyed_texts, slice_text_batches
from starspan.session import shuffle_partitions
from starspan.sources.scratch import cut_lineage, staging_area
from starspan.sources.tables import union_all

# Odd bases for the two polynomial hashes, which are computed modulo 2^64.
_SHARD_BASE = 0xD1342543DE82EF95
_KEY_BASE = 0xAF251AF3B0F025B5
_DOCUMENT_KEY = ["rank", "variant"]
_WINDOW_DTYPE = np.dtype(
    [("key", "<u8"), ("start", "<i4"), ("variant", "<i4"), ("rank", "<i8")]
)
_PACKED_WINDOWS_SCHEMA = "shard int, is_repeat boolean, windows binary"
_BLOCK_BYTES = 1 << 22
_WINDOWS_AT_ONCE = 1 << 21


def remove_duplicate_windows(
    documents: DataFrame,
    *,
    width: int = 20,
    shard_bytes: int = 1 << 22,
    passes: int = 2,
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by position. Words are split on ASCII whitespace and
    compared without normalization. Windows may overlap, never span documents, and are matched
    against the original input. Null text is treated as empty, and texts shorter than a window are
    unchanged. Null ids sort last. Rows with the same id and text count as one document and get the
    same result; different texts sharing an id are ordered by hash. Other columns are ignored.
    A very long text is never split across tasks and needs about 150 bytes of memory per word.

    Args:
        shard_bytes: Target amount of input text per shard.
        passes: Number of passes over which the shards are processed; each pass scans all texts.
            The windows total about twice the size of the texts, and only one pass's windows are
            on disk at a time. Neither setting affects the result.

    Returns:
        One row per input row with ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (the ``start``
        and ``end`` of each maximal interval, as zero-based word offsets) and the remaining ``text``.
        Words are removed along with their leading whitespace; all other formatting is preserved.
    """
    if width < 1 or passes < 1:
        raise ValueError("width and passes must be positive")
    spark = documents.sparkSession
    max_id = F.lit(np.iinfo(np.int64).max)
    texts = select_keyed_texts(documents).withColumn(
        "rank", F.coalesce("doc_id", max_id)
    )
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_partitions = shuffle_partitions(spark)
    shards = num_partitions * (
        total_bytes // (shard_bytes * passes * num_partitions) + 1
    )

    def run_pass(pass_index: int) -> DataFrame:
        shard_fn = partial(
            _shard_windows,
            width,
            range(pass_index * shards, (pass_index + 1) * shards),
            passes,
        )
        sharded = group_round_robin(
            texts.mapInArrow(shard_fn, _PACKED_WINDOWS_SCHEMA), "shard", shards
        )
        return sharded.applyInArrow(find_duplicates, _PACKED_WINDOWS_SCHEMA)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _shard_duplicates_by_document(duplicates, shards)
            for duplicates in _find_shard_duplicates(batches)
        )

    with staging_area(spark) as stage:
        grouped = group_round_robin(
            union_all(stage(run_pass(i)) for i in range(passes)), "shard", shards
        )
        duplicates = grouped.applyInArrow(
            _group_duplicates_by_document, "rank long, variant int, starts array<int>"
        )
        duplicates = cut_lineage(stage(duplicates))
    deduplicated = texts.join(duplicates, _DOCUMENT_KEY, "left").mapInArrow(
        partial(_remove_duplicate_spans, width),
        "doc_id long, n_words long, n_removed long, "
        "removed array<struct<start: long, end: long>>, text binary",
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def rolling_hashes(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Hash each window of ``width`` values as the sum of ``window[k] * base ** k``, modulo 2^64.

    Each hash is the difference of two prefix sums, divided by ``base ** window_start``.
    """
    count = max(len(values) - width + 1, 0)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:count]) * _powers(
        pow(base, -1, 1 << 64), count
    )


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, out=factors)


def _shard_windows(
    width: int, shards: range, passes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's windows that hash to ``shards``, routing local duplicates by document."""
    for batch in slice_text_batches(batches, _BLOCK_BYTES):
        words = ExactWords(batch["text"])
        hashes = words.hashes()
        positions = concat_ranges(
            words.firsts[:-1], np.maximum(words.counts - width + 1, 0)
        )
        shard_hashes = rolling_hashes(hashes, width, _SHARD_BASE)[positions] >> 32
        shard_ids = (shard_hashes * np.uint64(len(shards) * passes) >> 32).view(
            np.int64
        ) - shards.start
        in_pass = (shard_ids >= 0) & (shard_ids < len(shards))
        positions = positions[in_pass]
        shard_ids = shard_ids[in_pass]

        text_idx = words.text_of(positions)
        windows = np.empty(len(positions), _WINDOW_DTYPE)
        windows["key"] = rolling_hashes(hashes, width, _KEY_BASE)[positions]
        windows["start"] = positions - words.firsts[text_idx]
        for name in _DOCUMENT_KEY:
            windows[name] = batch[name].to_numpy()[text_idx]
        first_idx, duplicate_idx = _split_first_and_duplicates(windows)
        yield _pack_windows(windows[first_idx], shard_ids[first_idx], is_repeat=False)
        yield _shard_duplicates_by_document(windows[duplicate_idx], len(shards))


def _split_first_and_duplicates(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each key's first window and its duplicates, once per position."""
    has_shared_key = pd.Index(windows["key"]).duplicated(keep=False)
    shared_idx = np.flatnonzero(has_shared_key)
    sort_keys = [
        windows[name][shared_idx] for name in ("start", "variant", "rank", "key")
    ]
    order = np.lexsort(sort_keys)
    *position_changes, is_key_start = (
        is_run_start(column[order]) for column in sort_keys
    )
    shared_idx = shared_idx[order]
    is_first = ~has_shared_key
    is_first[shared_idx[is_key_start]] = True
    return np.flatnonzero(is_first), np.sort(
        shared_idx[np.any(position_changes, axis=0) & ~is_key_start]
    )


def _pack_windows(
    windows: np.ndarray, shard: np.ndarray, is_repeat: bool
) -> pa.RecordBatch:
    """Serialize windows into one row per shard."""
    order = np.sort(shard << 32 | np.arange(len(shard))) & 0xFFFFFFFF
    run_starts, sizes = runs(is_run_start(shard[order]))
    return pa.record_batch(
        {
            "shard": shard[order[run_starts]].astype(np.int32),
            "is_repeat": np.full(len(run_starts), is_repeat),
            "windows": to_binary_array(
                windows[order].view(np.uint8), sizes * _WINDOW_DTYPE.itemsize
            ),
        }
    )


def _shard_duplicates_by_document(
    duplicates: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Hash-partition duplicate windows by document key into one row per shard."""
    document_hashes = combine_hashes(
        *(duplicates[name].astype(np.uint64) for name in _DOCUMENT_KEY)
    )
    return _pack_windows(
        duplicates, (document_hashes % shards).view(np.int64), is_repeat=True
    )


def _find_shard_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Stream a shard and yield its duplicates, retaining only the earliest window per key so far."""
    buffer, num_pending = [], 0
    for batch in batches:
        data, sizes = from_binary_array(batch["windows"])
        windows = data.view(_WINDOW_DTYPE)
        is_repeat = np.repeat(batch["is_repeat"], sizes // _WINDOW_DTYPE.itemsize)
        yield windows[is_repeat]
        buffer.append(windows[~is_repeat])
        if (num_pending := num_pending + len(buffer[-1])) >= _WINDOWS_AT_ONCE:
            yield _pop_duplicates(buffer)
            num_pending = 0
    yield _pop_duplicates(buffer)


def _pop_duplicates(buffer: list[np.ndarray]) -> np.ndarray:
    """Remove and return the buffer's duplicates, leaving only the earliest window per key."""
    windows = np.concatenate(buffer)
    first_idx, duplicate_idx = _split_first_and_duplicates(windows)
    buffer[:] = [windows[first_idx]]
    return windows[duplicate_idx]


def _group_duplicates_by_document(parcels: pa.Table) -> pa.Table:
    """Return one row per document with the start offsets of its duplicate windows."""
    windows = from_binary_array(parcels["windows"])[0].view(_WINDOW_DTYPE)
    windows = windows[np.lexsort([windows[name] for name in _DOCUMENT_KEY])]
    run_starts, sizes = runs(
        is_run_start(windows["rank"]) | is_run_start(windows["variant"])
    )
    starts = to_list_array(np.ascontiguousarray(windows["start"]), sizes)
    return pa.table(
        {name: windows[name][run_starts] for name in _DOCUMENT_KEY} | {"starts": starts}
    )


def _remove_duplicate_spans(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = ExactWords(batch["text"])
        starts, counts = from_list_array(batch["starts"])
        starts = starts + np.repeat(words.firsts[:-1], counts)
        starts, ends = words.united(starts, starts + width)
        text_idx = words.text_of(starts)
        counts = np.bincount(text_idx, minlength=len(batch))
        bounds = [pa.array(bound - words.firsts[text_idx]) for bound in (starts, ends)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": segment_sums(ends - starts, counts),
                "removed": to_list_array(
                    pa.StructArray.from_arrays(bounds, ["start", "end"]), counts
                ),
                "text": words.without(starts, ends),
            }
        )
