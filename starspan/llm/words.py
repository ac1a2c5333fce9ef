"""Tokenize a task's texts into words and shingles, represented as 64-bit hashes."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starspan.llm.arrays import (
    is_run_start,
    combine_hashes,
    from_binary_array,
    hash_spans,
    byte_windows,
    sizes_to_offsets,
    slices_by_size,
    concat_ranges,
    runs,
    segment_sums,
    to_binary_array,
)

SPACE = 0x20
SLICE_BYTES = 1 << 20

# Byte translation tables that lowercase A-Z and replace every separator with a space.
WHITESPACE_FOLDING = bytes(
    SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
PUNCTUATION_FOLDING = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

DOCUMENT_KEY = ["doc_id", "variant"]


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def variant(column: str = "text") -> Column:
    """Return a short content hash that distinguishes different texts sharing an id."""
    return F.hash(text_bytes(column))


def valid_text(column: str = "text") -> Column:
    """Convert invalid UTF-8 sequences to replacement characters, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def select_keyed_texts(
    documents: DataFrame, text_fn: Callable[[], Column] = text_bytes
) -> DataFrame:
    """Select each document's ``doc_id``, `variant` and ``text``, as computed by ``text_fn``."""
    return documents.select(
        F.col("doc_id").cast("long"),
        variant().alias("variant"),
        text_fn().alias("text"),
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"\s\s+|[\x09-\x0D]", " "))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``target_bytes`` of ``text`` each, to bound task memory."""
    for batch in batches:
        for row_slice in slices_by_size(
            from_binary_array(batch["text"])[1], target_bytes
        ):
            yield batch[row_slice]


def word_spans(
    in_word: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, lengths and per-text counts of the ``in_word`` runs within each text."""
    offsets = sizes_to_offsets(sizes)
    is_continuation = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=is_continuation[1:-1])
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word > is_continuation[:-1])
    lengths = np.flatnonzero(in_word > is_continuation[1:]) + 1 - starts
    return starts, lengths, np.diff(np.searchsorted(starts, offsets))


def hash_words(
    texts: pa.Array, folding: bytes = WHITESPACE_FOLDING
) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes in order, and the word count of each text."""
    data, sizes = from_binary_array(texts)
    normalized = np.frombuffer(data.tobytes().translate(folding), np.uint8)
    starts, lengths, counts = word_spans(normalized != SPACE, sizes)
    return hash_spans(byte_windows(normalized), starts, lengths), counts


def hash_shingles(
    word_hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all ``width``-word shingle hashes in order, and the shingle count of each text.

    A text shorter than ``width`` produces one shingle of all its words, or none if it has no words.
    """
    offsets = sizes_to_offsets(counts)[:-1]
    short_text_hashes = np.zeros(len(counts), np.uint64)
    shingles = word_hashes.copy()
    for length in range(1, width):
        short_text_hashes[counts == length] = shingles[offsets[counts == length]]
        shingles[:-length] = combine_hashes(shingles[:-length], word_hashes[length:])

    is_short = (counts > 0) & (counts < width)
    shingles[offsets[is_short]] = short_text_hashes[is_short]
    shingle_counts = np.maximum(counts - width + 1, is_short)
    return shingles[concat_ranges(offsets, shingle_counts)], shingle_counts


class ExactWords:
    """Unnormalized words, split on ASCII whitespace and indexed consecutively across texts.

    Attributes:
        counts: The number of words in each text.
        firsts: The index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array):
        self._data, self._sizes = from_binary_array(texts)
        in_word = (self._data != SPACE) & (self._data - np.uint8(0x09) > 0x0D - 0x09)
        self._starts, self._lengths, self.counts = word_spans(in_word, self._sizes)
        self.firsts = sizes_to_offsets(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(byte_windows(self._data), self._starts, self._lengths)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.firsts, word_idx, "right") - 1

    def spelled(self, start: int, stop: int) -> list[bytes]:
        """Return the raw bytes of each word in ``[start, stop)``, a range within a single text."""
        return (
            self._data[self._starts[start] : self._end_of(stop - 1)].tobytes().split()
        )

    def united(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort and merge overlapping or adjacent word ranges without crossing text boundaries."""
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        max_stops = np.maximum.accumulate(stops[order])
        run_starts, sizes = runs(
            is_run_start(self.text_of(starts)) | (starts > np.roll(max_stops, 1))
        )
        return starts[run_starts], max_stops[run_starts + sizes - 1]

    def without(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Remove ranges merged by `united` and their leading whitespace; return texts as bytes."""
        text_idx = self.text_of(starts)
        is_text_start = starts == self.firsts[text_idx]
        byte_starts = np.where(
            is_text_start,
            sizes_to_offsets(self._sizes)[text_idx],
            self._end_of(starts - 1),
        )
        byte_stops = self._end_of(stops - 1)
        retained_chunks = np.split(
            self._data, np.column_stack([byte_starts, byte_stops]).ravel()
        )[::2]
        removed_sizes = segment_sums(
            byte_stops - byte_starts, np.bincount(text_idx, minlength=len(self._sizes))
        )
        return to_binary_array(
            np.concatenate(retained_chunks), self._sizes - removed_sizes
        )

    def _end_of(self, word_idx: np.ndarray | int) -> np.ndarray:
        return self._starts[word_idx] + self._lengths[word_idx]
