"""Detect benchmark contamination in documents using SimHash over sliding windows.

A window is a sequence of consecutive document shingles with the same length as a benchmark item.
Its SimHash (Charikar, 2002) is looked up in a multi-index of item fingerprints (Norouzi, Punjani
and Fleet, 2012): two fingerprints within the Hamming radius must be within a quarter of that radius
in one of their four blocks, so an equi-join on block values finds every such pair. Candidates are
then verified by Jaccard similarity, weighted by shingle frequency.

A window can only match an item if most of its shingles occur in the benchmark. A single corpus scan
therefore keeps only the *excerpts* containing such windows and masks all other shingles. This
prefilter has no false negatives and shuffles no text, and a passage quoted by many documents is
fingerprinted only once.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyarrow.compute import utf8_lower
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starspan.llm.arrays import (
    from_list_array,
    sizes_to_offsets,
    parent_indices,
    slices_by_size,
    concat_ranges,
    runs,
    to_list_array,
)
from starspan.llm.words import (
    DOCUMENT_KEY,
    PUNCTUATION_FOLDING,
    hash_shingles,
    hash_words,
    select_keyed_texts,
    slice_text_batches,
    valid_text,
    variant,
)
from starspan.operators.skew import HotKeys, lookup
from starspan.sources.scratch import resolve_output_dir, staging_area
from starspan.sources.tables import write_table

_BLOCKS, _BLOCK_BITS = 4, 16
_BLANK = 0
# The shingle filter scales with the benchmark up to 32 MB. Saturation only adds false positives.
_FILTER_BITS_PER_SHINGLE = 1_024
_MOST_FILTER_BITS = 1 << 28
_WINDOWS_PER_EXCERPT = 3
_SHINGLE_BATCH_SIZE = 1 << 16
_WINDOW_KEY = ["excerpt", "offset", "size"]


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    radius: int = 15,
) -> DataFrame:
    """Return the best match for each matching pair of document and benchmark item.

    Case and ASCII punctuation are ignored. An item with fewer than ``width`` words is one shingle
    and must match in full. A window may extend past either end of its document. Null texts and
    texts without words never match. Null ids are preserved, and duplicate rows are reported once.
    Each text is processed by a single task, however long it is, using about 100 bytes per word.

    Args:
        documents: ``doc_id`` and ``text``. Other columns are ignored.
        benchmark: ``item_id`` and ``text``. There is no size limit.
        percent: Minimum similarity for a match, as a percentage.
        radius: Maximum Hamming distance between the 64-bit fingerprints of a window and an item
            for the pair to be verified. It is 0 for an exact copy and about 7 at 80% similarity.

    Returns:
        ``doc_id``, ``variant`` (a hash of the text), ``item_id``, ``similarity`` and
        ``first_word`` (the window's zero-based word offset).
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    spark = documents.sparkSession
    with staging_area(spark) as stage:
        items = stage(
            benchmark.select("item_id", valid_text().alias("text")).mapInArrow(
                partial(_fingerprint_items, width),
                f"item_id {dict(benchmark.dtypes)['item_id']}, width long, size long, "
                "fingerprint long, item_shingles array<long>",
            )
        )
        # Safe to collect: distinct sizes sum to at most n (total shingles), so there are < sqrt(2n).
        shapes = sorted(map(tuple, items.select("width", "size").distinct().collect()))
        shingle_filter = spark.sparkContext.broadcast(_build_shingle_filter(items))
        occurrences = stage(
            select_keyed_texts(documents, valid_text)
            .mapInArrow(
                partial(_find_excerpts, shingle_filter, shapes, percent),
                "doc_id long, variant int, start long, shingles array<long>",
            )
            .withColumn("excerpt", F.xxhash64("shingles"))
        )
        excerpts = stage(occurrences.select("excerpt", "shingles").distinct())
        windows = excerpts.mapInArrow(
            partial(
                _fingerprint_windows, sorted({size for _, size in shapes}), percent
            ),
            "excerpt long, offset long, size long, window_fingerprint long",
        )
        matches = _verify_candidates(
            _join_within_radius(windows, items, radius), excerpts, items, percent
        )

        hot = HotKeys.of(occurrences, "excerpt")
        best_matches = (
            lookup(
                occurrences.drop("shingles"),
                stage(matches),
                ["excerpt"],
                "inner",
                hot=hot,
            )
            .withColumn(
                "first_word", F.greatest(F.col("start") + F.col("offset"), F.lit(0))
            )
            .transform(_best, [*DOCUMENT_KEY, "item_id"], "first_word")
        )
        # Writing a table gives Spark size statistics, so a small result joins without a text shuffle.
        return write_table(best_matches, resolve_output_dir(spark))


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the maximum ``similarity`` for each row.

    Options are passed to `find_benchmark_matches`. Clean rows have 0 items and similarity 0.
    """
    match_stats = find_benchmark_matches(documents, benchmark, **options).groupBy(
        *DOCUMENT_KEY
    )
    match_stats = match_stats.agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    return _join_matches(
        documents.select("doc_id", "text"), match_stats, "left"
    ).select(
        "row.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("similarity").alias("similarity"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows matched by `find_benchmark_matches`, preserving all columns."""
    matched_keys = find_benchmark_matches(documents, benchmark, **options).select(
        *DOCUMENT_KEY
    )
    return _join_matches(documents, matched_keys, "anti").select("row.*")


def _join_matches(documents: DataFrame, matches: DataFrame, how: str) -> DataFrame:
    keyed_docs = documents.select(
        variant().alias("own_variant"), F.struct("*").alias("row")
    )
    return keyed_docs.join(
        matches, F.expr("row.doc_id <=> doc_id AND own_variant = variant"), how
    )


def _build_shingle_filter(items: DataFrame) -> np.ndarray:
    """Build a size-capped bitmap (a single-hash Bloom filter) of the benchmark shingles."""
    target_bits = (items.agg(F.sum("size")).first()[0] or 1) * _FILTER_BITS_PER_SHINGLE
    n_bits = min(1 << target_bits.bit_length(), _MOST_FILTER_BITS)
    sparse_bitmap = (
        items.select(F.explode("item_shingles").alias("shingle"))
        .groupBy(F.expr(f"shiftright(shingle & {n_bits - 1}, 6)").alias("place"))
        .agg(F.expr("bit_or(shiftleft(1L, int(shingle & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[sparse_bitmap["place"].to_numpy()] = sparse_bitmap["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _explode_fingerprint_blocks(fingerprint_col: str) -> Column:
    """Explode a fingerprint into one join key per block, encoding the block's index and value."""
    keys = (
        F.shiftright(fingerprint_col, block_idx * _BLOCK_BITS).bitwiseAND(
            (1 << _BLOCK_BITS) - 1
        )
        + (block_idx << _BLOCK_BITS)
        for block_idx in range(_BLOCKS)
    )
    return F.explode(F.array(*keys))


def _join_within_radius(windows: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """Join each window to the fingerprints of same-size items within the Hamming radius."""
    flip_masks = (
        sum(1 << bit for bit in bits)
        for distance in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), distance)
    )
    index = (
        items.select("size", "fingerprint")
        .distinct()
        .withColumn("block", _explode_fingerprint_blocks("fingerprint"))
        .withColumn(
            "flip", F.explode(F.expr(f"array({', '.join(map(str, flip_masks))})"))
        )
        .select(
            "size",
            "fingerprint",
            F.col("block").bitwiseXOR(F.col("flip")).alias("block"),
        )
    )
    return (
        windows.withColumn("block", _explode_fingerprint_blocks("window_fingerprint"))
        .join(index.hint("merge"), ["size", "block"])
        .where(F.expr("bit_count(fingerprint ^ window_fingerprint)") <= radius)
        .select(*_WINDOW_KEY, "fingerprint")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, excerpts: DataFrame, items: DataFrame, percent: int
) -> DataFrame:
    """Return the best candidate window that meets the similarity threshold, per excerpt and item."""
    start = F.greatest("offset", F.lit(0))
    clipped_length = F.col("offset") + F.col("size") - start
    window = F.slice("shingles", (start + 1).cast("int"), clipped_length.cast("int"))
    intersection_size = F.col("shared")
    union_size = 2 * F.col("size") - F.col("shared")
    return (
        candidates.join(excerpts, "excerpt")
        .withColumn("shingles", window)
        .join(items, ["size", "fingerprint"])
        .withColumn(
            "shared",
            _multiset_intersection_size(F.col("shingles"), F.col("item_shingles")),
        )
        .where(intersection_size * 100 >= union_size * percent)
        .withColumn("similarity", intersection_size / union_size)
        .transform(_best, ["excerpt", "item_id"], "offset")
    )


def _best(matches: DataFrame, keys: list[str], place: str) -> DataFrame:
    """Return each group's maximum similarity and the earliest position where it occurs."""
    best_position = F.min_by(place, F.struct(-F.col("similarity"), place))
    return matches.groupBy(*keys).agg(
        F.max("similarity").alias("similarity"), best_position.alias(place)
    )


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(utf8_lower(texts), PUNCTUATION_FOLDING)


def _min_overlap(size: int, percent: int) -> int:
    """Return the number of shingles a window and an item of this size must share to match."""
    return -(-2 * size * percent // (100 + percent))


def _simhash(shingles: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute the SimHash (bitwise majority) of each shingle range, ignoring masked shingles."""
    unmasked_counts = sizes_to_offsets(shingles != _BLANK)
    unmasked_counts = unmasked_counts[stops] - unmasked_counts[starts]
    fingerprints = np.zeros(len(starts), np.int64)
    for bit in range(64):
        bit_cumsum = sizes_to_offsets(shingles >> bit & 1)
        fingerprints |= (
            2 * (bit_cumsum[stops] - bit_cumsum[starts]) > unmasked_counts
        ).astype(np.int64) << bit
    return fingerprints


def _fingerprint_items(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        word_hashes, word_counts = _hash_normalized_words(batch["text"])
        shingles, sizes = hash_shingles(word_hashes, word_counts, width)
        offsets = sizes_to_offsets(sizes)
        columns = {
            "item_id": batch["item_id"],
            "width": np.minimum(word_counts, width),
            "size": sizes,
            "fingerprint": _simhash(shingles.view(np.int64), offsets[:-1], offsets[1:]),
            "item_shingles": to_list_array(shingles, sizes),
        }
        yield pa.record_batch(columns).filter(sizes > 0)


def _find_excerpts(
    known: Broadcast,
    shapes: list[tuple[int, int]],
    percent: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bitmap = known.value
    for batch in slice_text_batches(batches):
        hashed_words = _hash_normalized_words(batch["text"])
        for width in {width for width, _ in shapes}:
            shingles, counts = hash_shingles(*hashed_words, width)
            shingles = shingles.view(np.int64)
            offsets = sizes_to_offsets(counts)
            bits = bitmap[shingles >> 3 & len(bitmap) - 1] >> (shingles & 7).astype(
                np.uint8
            )
            in_filter = (bits & 1).view(bool)
            hits = np.flatnonzero(in_filter)
            doc_indices = np.searchsorted(offsets, hits, "right") - 1

            sizes = [size for item_width, size in shapes if item_width == width]
            is_dense, is_span_start = _find_dense_hits(
                hits + doc_indices * sizes[-1], sizes, percent
            )
            hits = hits[is_dense]
            doc_indices = doc_indices[is_dense]
            first_hits, counts = runs(is_span_start[is_dense])
            span_indices, starts, lengths = _split_ranges(
                hits[first_hits], hits[first_hits + counts - 1] + 1, sizes[-1]
            )
            positions = concat_ranges(starts, lengths)
            doc_indices = doc_indices[first_hits][span_indices]
            excerpt_shingles = np.where(
                in_filter[positions], shingles[positions], _BLANK
            )
            yield (
                batch.select(DOCUMENT_KEY)
                .take(doc_indices)
                .append_column("start", pa.array(starts - offsets[doc_indices]))
                .append_column("shingles", to_list_array(excerpt_shingles, lengths))
            )


def _split_ranges(
    starts: np.ndarray, stops: np.ndarray, overlap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split long ranges into overlapping chunks; return each chunk's range index, start and length."""
    step = _WINDOWS_PER_EXCERPT * overlap
    chunk_counts = np.maximum(-((starts + overlap - stops) // step), 1)
    range_indices = parent_indices(chunk_counts)
    starts = starts[range_indices] + step * concat_ranges(0, chunk_counts)
    return (
        range_indices,
        starts,
        np.minimum(stops[range_indices] - starts, step + overlap),
    )


def _find_dense_hits(
    positions: np.ndarray, sizes: list[int], percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Flag hits in a window with enough hits, and hits sharing no such window with the previous hit."""
    indices = np.arange(len(positions))
    span_stops = indices.copy()
    for size in sizes:
        stops = np.searchsorted(positions, positions + size)
        span_stops = np.where(
            stops - indices >= _min_overlap(size, percent), stops, span_stops
        )
    span_stops = np.maximum.accumulate(span_stops)
    return span_stops > indices, np.concatenate([[0], span_stops])[:-1] <= indices


def _fingerprint_windows(
    sizes: list[int], percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices_by_size(
            from_list_array(batch["shingles"])[1], _SHINGLE_BATCH_SIZE
        ):
            chunk = batch[row_slice]
            shingles, lengths = from_list_array(chunk["shingles"])
            bounds = sizes_to_offsets(lengths)
            hit_cumsum = sizes_to_offsets(shingles != _BLANK)
            for size in sizes:
                min_hits = _min_overlap(size, percent)
                window_counts = np.where(
                    lengths >= min_hits, lengths + size - 2 * min_hits + 1, 0
                )
                excerpt_indices = parent_indices(window_counts)
                offsets = concat_ranges(min_hits - size, window_counts)
                starts = bounds[excerpt_indices] + np.maximum(offsets, 0)
                stops = bounds[excerpt_indices] + np.minimum(
                    offsets + size, lengths[excerpt_indices]
                )
                if (
                    is_dense := hit_cumsum[stops] - hit_cumsum[starts] >= min_hits
                ).any():
                    yield pa.record_batch(
                        {
                            "excerpt": chunk["excerpt"].take(excerpt_indices[is_dense]),
                            "offset": offsets[is_dense],
                            "size": np.full(is_dense.sum(), size),
                            "window_fingerprint": _simhash(
                                shingles, starts[is_dense], stops[is_dense]
                            ),
                        }
                    )


def _multiset_intersection_size(window: Column, item: Column) -> Column:
    """Return the multiset intersection size. Duplicates matter only if the item contains some."""

    def hash_occurrences(shingles: Column) -> Column:
        """Make duplicates in a sorted array distinct by hashing each with its occurrence index."""
        return F.transform(
            shingles,
            lambda shingle, i: F.xxhash64(
                shingle, i - F.array_position(shingles, shingle)
            ),
        )

    hashed_arrays = F.transform(
        F.array(F.sort_array(window), F.sort_array(item)), hash_occurrences
    )
    has_duplicates = F.size(F.array_distinct(item)) < F.size(item)
    intersection = F.when(
        has_duplicates, F.array_intersect(hashed_arrays[0], hashed_arrays[1])
    )
    return F.size(intersection.otherwise(F.array_intersect(window, item)))
