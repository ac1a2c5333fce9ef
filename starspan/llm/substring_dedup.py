"""Deduplicate long substrings across a corpus with a distributed suffix array.

A *window* is the first ``length`` bytes of a suffix. Each window has an *anchor* (minimizer): its
substring with the smallest hash. Equal windows have equal anchors at equal offsets, so the anchor
serves as the suffix's bucket key in the suffix array. Adjacent windows usually share an anchor and
are shuffled together as one text *segment*, which keeps the shuffle size close to the corpus size.

1. Count anchors by hash. The suffixes of an anchor that occurs only once are in singleton buckets
   and skip the shuffle.
2. Deduplicate identical segments, keeping the earliest, so that copies add no shuffle volume.
3. Split buckets that are still oversized by longer substrings of their windows.
4. Deep-shallow sort each task's buckets and emit the first occurrence of each distinct window.

Any window not emitted in step 1 or step 4 is a duplicate of an earlier one.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspan.functions.numbers import int_div
from starspan.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    is_run_start,
    from_binary_array,
    from_list_array,
    hash_spans,
    byte_windows,
    sizes_to_offsets,
    concat_ranges,
    runs,
    segment_sums,
    to_binary_array,
    to_list_array,
)
from starspan.llm.suffix_sort import sort_suffixes
from starspan.llm.words import select_keyed_texts, slice_text_batches
from starspan.sources.scratch import Stage, cut_lineage, staging_area
from starspan.sources.tables import union_all

_DOCUMENT_KEY = ["rank", "variant"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]
# A run of windows is packed into one integer: its start, then this many low bits for its length.
_RUN_BITS = 8
_MAX_ANCHOR_OFFSETS = 128
_WINDOWS_AT_ONCE = (1 << 16) - _MAX_ANCHOR_OFFSETS
_SEGMENT_BATCH_SIZE = 2_048
_SPLIT_WIDTHS = (8, 1)


def remove_duplicate_substrings(
    documents: DataFrame, *, length: int = 100, bucket_size: int = 1_024
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id``, or a smaller offset in the same
    document. Text is encoded as UTF-8, and null is treated as empty. Matches may overlap, never
    cross documents, and are evaluated against the original input. Null ids sort last. Rows with the
    same id and text count as one document and get the same result; different texts with the same id
    are ordered by hash. Other columns are ignored. Each text is processed by a single task, which
    needs about 30 bytes of memory per byte of text.

    Args:
        bucket_size: Maximum number of segments with the same anchor to sort together. Does not
            affect the result.

    Returns:
        One row per input row, with ``doc_id``, ``n_bytes``, ``removed`` (the ``start`` and ``end``
        of each maximal removed span) and ``kept`` (the remaining bytes, which may contain partial
        UTF-8 characters).
    """
    if length < 1:
        raise ValueError("length must be positive")
    max_id = F.lit(np.iinfo(np.int64).max)
    texts = select_keyed_texts(documents).withColumn(
        "rank", F.coalesce("doc_id", max_id)
    )
    with staging_area(documents.sparkSession) as stage:
        singleton_runs = stage(_find_singleton_runs(texts, length))
        segments = texts.join(singleton_runs, _DOCUMENT_KEY, "left").mapInArrow(
            partial(_emit_shuffle_segments, length),
            "rank long, variant int, start long, bucket long, offset long, bytes binary",
        )
        first_occurrences = (
            _split_oversized_buckets(
                stage(_deduplicate_segments(segments)), length, bucket_size, stage
            )
            .repartition("bucket")
            .sortWithinPartitions("bucket", *_POSITION_KEY)
            .mapInArrow(
                partial(_find_first_occurrences, length),
                "rank long, variant int, run long",
            )
            .select(*_DOCUMENT_KEY, F.array("run").alias("runs"))
        )
        first_runs_by_doc = singleton_runs.unionByName(first_occurrences).groupBy(
            *_DOCUMENT_KEY
        )
        first_runs_by_doc = cut_lineage(
            stage(
                first_runs_by_doc.agg(F.flatten(F.collect_list("runs")).alias("runs"))
            )
        )
    return texts.join(first_runs_by_doc, _DOCUMENT_KEY, "left").mapInArrow(
        partial(_remove_duplicate_spans, length),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _find_singleton_runs(texts: DataFrame, length: int) -> DataFrame:
    run_key = [*_DOCUMENT_KEY, "run"]
    return (
        texts.mapInArrow(
            partial(_emit_anchors, length),
            "rank long, variant int, run long, bucket long",
        )
        .groupBy("bucket")
        .agg(
            F.count("*").alias("stretches"),
            *(F.min(name).alias(name) for name in run_key),
        )
        .where("stretches = 1")
        .select(*run_key)
        .repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_list("run").alias("runs"))
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    dedup_key = ["bucket", "offset", "bytes"]
    earliest = segments.groupBy(*dedup_key).agg(
        F.min(F.struct(*_POSITION_KEY)).alias("place")
    )
    return earliest.select("place.*", *dedup_key)


def _split_oversized_buckets(
    segments: DataFrame, length: int, bucket_size: int, stage: Stage
) -> DataFrame:
    """Split buckets with over ``bucket_size`` distinct segments, down to one window if needed."""
    within_limit = []
    for width in _SPLIT_WIDTHS:
        sizes = segments.groupBy("bucket").count()
        oversized = stage(sizes.where(F.col("count") > bucket_size).select("bucket"))
        if oversized.isEmpty():
            break
        within_limit.append(segments.join(oversized, "bucket", "anti"))
        split_segments = _narrowed(
            segments.join(oversized, "bucket", "semi"), length, width
        )
        segments = stage(_deduplicate_segments(split_segments))
    return union_all([*within_limit, segments])


def _narrowed(segments: DataFrame, length: int, width: int) -> DataFrame:
    """Split segments into bands of ``width`` anchor offsets, keyed by their windows' shared bytes.

    ``offset`` is the anchor offset in a segment's first window. It decreases by one per window.
    """
    offset = F.col("offset")
    band_start = F.col("band") * width
    last_offset = offset - (F.length("bytes") - length)
    max_offset = F.least(offset, band_start + width - 1)
    min_offset = F.greatest(last_offset, band_start)

    def slice_bytes(from_offset, size):
        return F.substring(
            "bytes", (offset - from_offset + 1).cast("int"), size.cast("int")
        )

    bands = F.sequence(int_div(last_offset, width), int_div(offset, width))
    return segments.withColumn("band", F.explode(bands)).select(
        *_DOCUMENT_KEY,
        (F.col("start") + offset - max_offset).alias("start"),
        F.xxhash64(
            "band", slice_bytes(band_start, F.lit(max(length - width + 1, 0)))
        ).alias("bucket"),
        max_offset.alias("offset"),
        slice_bytes(max_offset, max_offset - min_offset + length).alias("bytes"),
    )


class _Segments(NamedTuple):
    """Runs of windows sharing an anchor: text index, start, window count, anchor offset, bucket."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    offset: np.ndarray
    bucket: np.ndarray


def _iter_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[_Segments]:
    """Group all windows of the given texts into segments, yielded in chunks of bounded size."""
    num_offsets = min(max(length * 2 // 3, 1), _MAX_ANCHOR_OFFSETS)
    anchor_length = length - num_offsets + 1
    windows = byte_windows(data)
    num_windows = len(data) - length + 1
    for chunk_start in range(0, num_windows, _WINDOWS_AT_ONCE):
        chunk_size = min(_WINDOWS_AT_ONCE, num_windows - chunk_start)
        prefixes = (
            windows[chunk_start : chunk_start + chunk_size + num_offsets - 1]
            & LOW_BYTE_MASKS[min(anchor_length, 8)]
        )
        min_indices = _sliding_argmin(prefixes, num_offsets)
        run_starts, sizes = runs(is_run_start(min_indices))
        anchor_positions = min_indices[run_starts].astype(np.int64) + chunk_start

        text_indices = np.searchsorted(offsets, anchor_positions, "right") - 1
        starts = np.maximum(run_starts + chunk_start, offsets[text_indices])
        sizes = (
            np.minimum(
                run_starts + chunk_start + sizes, offsets[text_indices + 1] - length + 1
            )
            - starts
        )
        text_indices, starts, anchor_positions, sizes = (
            array[sizes > 0]
            for array in (text_indices, starts, anchor_positions, sizes)
        )
        buckets = hash_spans(
            windows, anchor_positions, np.full(len(anchor_positions), anchor_length)
        ).view(np.int64)
        yield _Segments(
            text_indices,
            starts - offsets[text_indices],
            sizes,
            anchor_positions - starts,
            buckets,
        )


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum hash in each sliding window.

    ``values`` must have at most 65,536 elements.
    """
    ranks = (values * GOLDEN_RATIO_64 >> 48).astype(np.uint32) << 16
    ranks |= np.arange(len(ranks), dtype=np.uint32)
    covered = 1
    while step := min(covered, window_size - covered):
        ranks = np.minimum(ranks[:-step], ranks[step:])
        covered += step
    return ranks.astype(np.uint16)


def _first_occurrence_spans(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``runs`` into sorted start and end offsets within the batch's concatenated texts."""
    packed, counts = from_list_array(batch["runs"])
    packed = np.sort(packed + (np.repeat(offsets[:-1], counts) << _RUN_BITS))
    starts, sizes = np.divmod(packed, 1 << _RUN_BITS)
    return starts, starts + sizes


def _with_document_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray, **columns
) -> pa.RecordBatch:
    """Build a batch from the document keys at ``row_indices``, followed by ``columns``."""
    return pa.record_batch(
        {name: batch[name].take(row_indices) for name in _DOCUMENT_KEY} | columns
    )


def _emit_anchors(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        data, sizes = from_binary_array(batch["text"])
        for segments in _iter_segments(data, sizes_to_offsets(sizes), length):
            packed_runs = segments.start << _RUN_BITS | segments.windows
            yield _with_document_keys(
                batch, segments.text, run=packed_runs, bucket=segments.bucket
            )


def _emit_shuffle_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        data, sizes = from_binary_array(batch["text"])
        offsets = sizes_to_offsets(sizes)
        singleton_starts, singleton_ends = _first_occurrence_spans(batch, offsets)
        for segments in _iter_segments(data, offsets, length):
            positions = offsets[segments.text] + segments.start
            needs_shuffle = np.searchsorted(
                singleton_starts, positions, "right"
            ) == np.searchsorted(singleton_ends, positions, "right")
            text_indices, starts, window_counts, anchor_offsets, buckets = (
                array[needs_shuffle] for array in segments
            )
            sizes = window_counts + length - 1
            segment_bytes = to_binary_array(
                data[concat_ranges(positions[needs_shuffle], sizes)], sizes
            )
            yield _with_document_keys(
                batch,
                text_indices,
                start=starts,
                bucket=buckets,
                offset=anchor_offsets,
                bytes=segment_bytes,
            )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows already sorted by bucket into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), _SEGMENT_BATCH_SIZE):
            combined = pa.concat_batches(
                [*pending, batch.slice(start, _SEGMENT_BATCH_SIZE)]
            )
            buckets = combined["bucket"].to_numpy()
            last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
            pending = [combined[last_bucket_start:]]
            if last_bucket_start:
                yield combined[:last_bucket_start]
    yield from pending


def _find_first_occurrences(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the first occurrence of each distinct window, as packed runs.

    Rows within a bucket arrive earliest first, and the stable sort preserves that order for ties.
    """
    for batch in _rebatch_by_bucket(batches):
        data, sizes = from_binary_array(batch["bytes"])
        offsets = sizes_to_offsets(sizes)[:-1]
        window_counts = sizes - length + 1
        bucket_bases = (
            np.cumsum(is_run_start(batch["bucket"].to_numpy())) * _MAX_ANCHOR_OFFSETS
        )
        buckets = concat_ranges(
            bucket_bases - batch["offset"].to_numpy(), window_counts
        )
        order, is_group_start = sort_suffixes(
            data, concat_ranges(offsets, window_counts), buckets, length
        )

        first_positions = np.sort(order[is_group_start])
        row_indices = np.searchsorted(offsets, first_positions, "right") - 1
        run_starts, sizes = runs(
            is_run_start(first_positions - np.arange(len(first_positions)))
            | is_run_start(row_indices)
        )
        row_indices = row_indices[run_starts]
        starts = (
            batch["start"].to_numpy()[row_indices]
            + first_positions[run_starts]
            - offsets[row_indices]
        )
        yield _with_document_keys(batch, row_indices, run=starts << _RUN_BITS | sizes)


def _find_duplicate_spans(
    batch: pa.RecordBatch, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each maximal span covered by duplicate windows."""
    starts, ends = _first_occurrence_spans(batch, offsets)
    past_last_window = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    gap_starts = np.sort(np.concatenate([offsets, ends]))[:-1]
    gap_ends = np.sort(np.concatenate([starts, past_last_window]))
    is_duplicate = gap_starts < gap_ends
    starts = gap_starts[is_duplicate]
    ends = gap_ends[is_duplicate] + length - 1

    text_indices = np.searchsorted(offsets, starts, "right") - 1
    group_starts, group_sizes = runs(
        is_run_start(text_indices) | (starts > np.roll(ends, 1))
    )
    return (
        text_indices[group_starts],
        starts[group_starts],
        ends[group_starts + group_sizes - 1],
    )


def _remove_duplicate_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        data, sizes = from_binary_array(batch["text"])
        offsets = sizes_to_offsets(sizes)
        text_indices, starts, ends = _find_duplicate_spans(batch, offsets, length)
        counts = np.bincount(text_indices, minlength=len(sizes))
        boundaries = np.column_stack([starts, ends]).ravel()
        remaining_bytes = np.concatenate(np.split(data, boundaries)[::2])
        spans = [
            pa.array(boundary - offsets[text_indices]) for boundary in (starts, ends)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": sizes,
                "removed": to_list_array(
                    pa.StructArray.from_arrays(spans, ["start", "end"]), counts
                ),
                "kept": to_binary_array(
                    remaining_bytes, sizes - segment_sums(ends - starts, counts)
                ),
            }
        )
