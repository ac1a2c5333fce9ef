"""Token alignment between two tokenizers, for distillation and vocabulary transfer.

Token boundaries shared by both tokenizers split a text into *groups*. Within a group, two tokens
whose byte spans overlap are *linked*.

The tokens that end in a given byte range form a *fragment*: an open prefix up to the first shared
boundary, the complete groups, and an open suffix after the last one. It is stored as each
tokenizer's ids plus the sizes of those segments; with no shared boundary there is one segment, open
at both ends. Adjacent fragments are merged by joining the suffix of one to the prefix of the next.
Merging is associative, so a long document is split into byte ranges that are encoded in separate
tasks and combined with a tree reduction.

Ids and sizes are stored as little-endian unsigned 32-bit integers in binary columns.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from hashlib import sha256
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspan.functions.numbers import int_div
from starspan.llm.arrays import (
    from_binary_array,
    sizes_to_offsets,
    slices_by_size,
    concat_ranges,
    segment_sums,
    to_binary_array,
)
from starspan.llm.tokenization import JsonVocabulary, PieceVocabulary, TextEncoder
from starspan.llm.words import slice_text_batches, valid_text
from starspan.session import shuffle_partitions
from starspan.sources.scratch import cut_lineage, staging_area

ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")

_CHUNK_KEY = ["doc_id", "document", "chunk"]
_CHUNK_KEY_SCHEMA = ", ".join(f"{name} long" for name in _CHUNK_KEY)
_FRAGMENT_SCHEMA = (
    f"{_CHUNK_KEY_SCHEMA}, {' binary, '.join(ALIGNMENT_COLUMNS)} binary, exact boolean"
)
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")
_PACKED_DTYPE = np.dtype("<u4")
_TOKEN_BATCH_SIZE = 1 << 17
_LINK_BATCH_SIZE = 1 << 22


class TokenizerPair:
    """A byte-level tokenizer (A) and a SentencePiece model (B), broadcast to the executors.

    Attributes:
        token_bytes: For each tokenizer, the byte length of every token, indexed by id.
    """

    def __init__(
        self, spark: SparkSession, a_file: str | os.PathLike, b_file: str | os.PathLike
    ):
        files = Path(a_file).read_text(encoding="utf-8"), Path(b_file).read_bytes()
        decoded_vocabs = [
            vocabulary.spellings for vocabulary in self._open(*files).vocabularies
        ]
        if decoded_vocabs[0] is None:
            raise ValueError(f"{a_file} is not a plain byte-level tokenizer")
        self.token_bytes = [
            from_binary_array(vocab)[1].astype(np.uint16) for vocab in decoded_vocabs
        ]
        self._shared = spark.sparkContext.broadcast({"files": files})

    def encoder(self) -> TextEncoder:
        """Return the worker-local encoder, whose cache is reused across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = self._open(*state["files"])
        return state["encoder"]

    @staticmethod
    def _open(definition: str, model: bytes) -> TextEncoder:
        byte_level = JsonVocabulary(definition, specials_are_text=True)
        return TextEncoder(byte_level, PieceVocabulary(model))


class Fragment(NamedTuple):
    """The tokens of a byte range. The first size is the open prefix, the last the open suffix."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray


def merge_fragments(fragments: Sequence[Fragment]) -> Fragment:
    """Merge the fragments of adjacent byte ranges. Empty input returns the identity element."""

    def merge_sizes(parts: Sequence[np.ndarray]) -> np.ndarray:
        sizes = np.zeros(sum(map(len, parts)) - len(parts) + 1, _PACKED_DTYPE)
        for start, part in zip(
            sizes_to_offsets([len(part) - 1 for part in parts]), parts
        ):
            sizes[start : start + len(part)] += part
        return sizes

    a_ids, b_ids, a_sizes, b_sizes = (
        [frag[field] for frag in fragments] for field in range(4)
    )
    ids = (
        np.concatenate([np.zeros(0, _PACKED_DTYPE), *parts]) for parts in (a_ids, b_ids)
    )
    return Fragment(*ids, merge_sizes(a_sizes), merge_sizes(b_sizes))


def align_tokens(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    *,
    chunk_bytes: int = 1 << 15,
    fan_in: int = 16,
) -> DataFrame:
    """Encode each ``text``, prefixed with a space, with both tokenizers and group the tokens.

    Special token strings are treated as plain text. A text yields no tokens if it is null, empty,
    or does not round-trip exactly through both tokenizers. Invalid UTF-8 is decoded with
    replacement characters. Each row is a separate document, so null ids and duplicate rows are
    preserved. Other columns are ignored. A very long text is only held in full during chunking and
    in its output row, which takes about six times the size of the text.

    Args:
        chunk_bytes: Longer texts are aligned in chunks of this size. Does not affect the result.
        fan_in: Number of fragments merged at a time. Does not affect the result.

    Returns:
        One row per input row, with ``doc_id``, the token ids ``a_ids`` and ``b_ids``, and the
        per-group token counts ``a_sizes`` and ``b_sizes``.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise ValueError("chunk_bytes must be positive, and fan_in at least 2")
    prefixed_text = F.concat(F.lit(" "), F.nullif(valid_text(), F.lit("")))
    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(prefixed_text, F.lit("")).cast("binary").alias("text"),
    )
    text_bytes = F.length("text").cast("long")
    to_fragments = partial(_build_fragments, tokenizers)

    single_chunk_columns = {"document": 0, "chunk": 0, "start": 0, "stop": text_bytes}
    short_df = texts_df.where(text_bytes <= chunk_bytes).withColumns(
        {
            name: F.lit(value).cast("long")
            for name, value in single_chunk_columns.items()
        }
    )
    chunks_df = cut_lineage(
        texts_df.where(text_bytes > chunk_bytes)
        .withColumn("document", F.monotonically_increasing_id())
        .mapInArrow(
            partial(_split_into_chunks, tokenizers, chunk_bytes),
            f"{_CHUNK_KEY_SCHEMA}, start long, stop long, text binary",
        )
    )
    num_partitions = shuffle_partitions(documents.sparkSession)
    long_df = chunks_df.repartition(num_partitions, "document", "chunk").mapInArrow(
        to_fragments, _FRAGMENT_SCHEMA
    )
    max_chunk = chunks_df.agg(F.max("chunk")).first()[0]
    while max_chunk:
        with_parent_df = long_df.withColumn("parent", int_div(F.col("chunk"), fan_in))
        long_df = with_parent_df.groupBy("document", "parent").applyInArrow(
            _merge_fragment_rows, _FRAGMENT_SCHEMA
        )
        max_chunk //= fan_in
    return _finalize_fragments(
        short_df.mapInArrow(to_fragments, _FRAGMENT_SCHEMA).unionByName(long_df)
    )


def count_links(alignments: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return each linked (``a_id``, ``b_id``) pair with its link ``count``.

    ``is_best`` marks the most frequent pair for each B id, including ties. Links are pre-aggregated
    in each task before the shuffle, and the pairs per B id are bounded by A's vocabulary size.
    """
    counts_df = (
        alignments.select("a_ids", "b_ids")
        .mapInArrow(
            partial(_count_pairs, tokenizers.token_bytes),
            "a_id int, b_id int, count long",
        )
        .groupBy("a_id", "b_id")
        .agg(F.sum("count").alias("count"))
    )
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts_df.withColumn("is_best", F.col("count") == max_count)


def score_links(
    alignments: DataFrame, tokenizers: TokenizerPair, *, pairs_at_once: int = 1 << 21
) -> DataFrame:
    """Score each document by how frequent its links are across the corpus.

    Args:
        alignments: A materialized table with the columns of `align_tokens`. Scanned several times.
        pairs_at_once: Number of `count_links` rows per broadcast. A larger table is split into
            several broadcasts, each requiring a pass over the alignments. The number of passes is
            bounded only by the vocabulary sizes.

    Returns:
        The non-alignment columns of each row, plus ``n_links``, ``n_best`` (links whose pair has
        ``is_best`` set) and ``count_sum`` (the sum of the pair counts over all its links).
    """
    sc = alignments.sparkSession.sparkContext
    with staging_area(alignments.sparkSession) as stage:
        counts_df = stage(count_links(alignments, tokenizers))
        # Collects only one row per B id.
        pairs_per_id = counts_df.groupBy("b_id").count().toArrow().sort_by("b_id")
        id_batches = [
            pairs_per_id["b_id"][span]
            for span in slices_by_size(pairs_per_id["count"].to_numpy(), pairs_at_once)
        ]
        id_ranges = [(ids[0].as_py(), ids[-1].as_py()) for ids in id_batches] or [
            (0, 0)
        ]
        tables = (
            counts_df.where(F.col("b_id").between(*bounds)).toArrow()
            for bounds in id_ranges
        )
        first_lookup, *remaining_lookups = (
            sc.broadcast(_build_score_lookup(table)) for table in tables
        )

    def add_scores(rows: DataFrame, table: Broadcast, output_column: str) -> DataFrame:
        score_fn = partial(_score_batch, tokenizers.token_bytes, table)
        score_udf = _make_batched_udf(
            score_fn, ", ".join(f"{field} long" for field in _SCORE_COLUMNS)
        )
        return rows.withColumn(output_column, score_udf("a_ids", "b_ids")).drop(
            *ALIGNMENT_COLUMNS
        )

    if remaining_lookups:
        alignments = cut_lineage(
            alignments.withColumn("_row", F.monotonically_increasing_id())
        )
    result_df = add_scores(alignments, first_lookup, "_scores")
    for table in remaining_lookups:
        partial_df = add_scores(
            alignments.select("_row", *ALIGNMENT_COLUMNS), table, "_more"
        )
        totals = (
            F.expr(f"_scores.{name} + _more.{name} AS {name}")
            for name in _SCORE_COLUMNS
        )
        result_df = (
            result_df.join(partial_df, "_row")
            .withColumn("_scores", F.struct(*totals))
            .drop("_more")
        )
    result_df = result_df.withColumns(
        {name: F.col("_scores")[name] for name in _SCORE_COLUMNS}
    )
    return result_df.drop("_row", "_scores")


def entry_count(column: str) -> Column:
    """Return the number of ids or groups in one of the `ALIGNMENT_COLUMNS`."""
    return int_div(F.length(column), _PACKED_DTYPE.itemsize)


def groups_digest(tokenizers: TokenizerPair) -> Column:
    """Return the SHA-256 of a row's groups, serialized as ``a1,a2|b1;a3|b2,b3``; empty if none."""
    vocab_size = max(map(len, tokenizers.token_bytes))
    id_strings = pa.array(
        f"{token_id}{sep}" for sep in ",|;" for token_id in range(vocab_size)
    )
    return _make_batched_udf(partial(_compute_digests, id_strings), "string")(
        *ALIGNMENT_COLUMNS
    )


def _split_into_chunks(
    tokenizers: TokenizerPair, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into ``start``-``stop`` byte ranges with enough context to encode correctly.

    A range never ends inside a word longer than ``chunk_bytes``.
    """
    for batch in slice_text_batches(batches):
        data, sizes = from_binary_array(batch["text"])
        for row_index, text in enumerate(np.split(data, np.cumsum(sizes)[:-1])):
            is_split_point = tokenizers.encoder().safe_cuts(text)
            is_split_point[[0, -1]] = True
            split_points = np.flatnonzero(is_split_point)
            bounds = np.r_[0 : len(text) : chunk_bytes, len(text)]
            prev_split = split_points[
                np.searchsorted(split_points, bounds, "right") - 1
            ]
            next_split = split_points[np.searchsorted(split_points, bounds)]
            is_valid = next_split - prev_split <= chunk_bytes
            bounds, starts, ends = (
                bounds[is_valid],
                prev_split[is_valid][:-1],
                next_split[is_valid][1:],
            )
            row_indices = np.full(len(starts), row_index)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "document": batch["document"].take(row_indices),
                    "chunk": np.arange(len(row_indices)),
                    "start": bounds[:-1] - starts,
                    "stop": bounds[1:] - starts,
                    "text": [
                        text[start:end].tobytes() for start, end in zip(starts, ends)
                    ],
                }
            )


def _build_fragments(
    tokenizers: TokenizerPair, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build each chunk's fragment, setting ``exact`` if both tokenizers round-trip its text."""
    for batch in slice_text_batches(batches):
        encoder = tokenizers.encoder()
        encoded = encoder.encode(batch["text"])
        a_exact, b_exact = (
            vocabulary.spells(tokens, batch["text"])
            for vocabulary, tokens in zip(encoder.vocabularies, encoded)
        )
        exact = a_exact & b_exact
        # Byte offsets refer to the concatenation of only the texts that round-trip.
        offsets = sizes_to_offsets(from_binary_array(batch["text"])[1] * exact)
        starts, stops = (
            offsets[:-1] + batch[name].to_numpy() * exact for name in ("start", "stop")
        )
        tokens = [ids[exact.repeat(counts)] for ids, counts in encoded]
        ends, boundary_flags = _token_ends(tokenizers.token_bytes, tokens)

        columns = {name: batch[name] for name in _CHUNK_KEY} | {"exact": exact}
        for side, ids, side_ends in zip("ab", tokens, ends):
            start, stop = (
                np.searchsorted(side_ends, bound, "right") for bound in (starts, stops)
            )
            boundaries = np.flatnonzero(boundary_flags[side_ends] == 3) + 1
            columns[f"{side}_ids"] = _pack_uint32(
                ids[concat_ranges(start, stop - start)], stop - start
            )
            columns[f"{side}_sizes"] = _pack_uint32(
                *_part_sizes(boundaries, start, stop)
            )
        yield pa.record_batch(columns).select(
            [*_CHUNK_KEY, *ALIGNMENT_COLUMNS, "exact"]
        )


def _token_ends(
    token_bytes: Sequence[np.ndarray], tokens: Sequence[np.ndarray]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return A's and B's token end offsets, and boundary flags per offset (1=A, 2=B, 3=both)."""
    a_ends, b_ends = (
        np.cumsum(lengths[ids], dtype=np.int64)
        for lengths, ids in zip(token_bytes, tokens)
    )
    boundary_flags = np.zeros(a_ends[-1:].sum() + 1, np.uint8)
    boundary_flags[a_ends] = 1
    boundary_flags[b_ends] |= 2
    return [a_ends, b_ends], boundary_flags


def _part_sizes(
    boundaries: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split token ranges at ``boundaries``; return segment sizes and segment counts per range."""
    low, high = (np.searchsorted(boundaries, bound, "right") for bound in (start, stop))
    interior = boundaries[concat_ranges(low, high - low)]
    offsets = sizes_to_offsets(high - low)
    return (
        np.insert(interior, offsets[1:], stop)
        - np.insert(interior, offsets[:-1], start),
        high - low + 1,
    )


def _merge_fragment_rows(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("chunk")
    fields = (
        [np.frombuffer(packed.as_buffer(), _PACKED_DTYPE) for packed in rows[name]]
        for name in ALIGNMENT_COLUMNS
    )
    merged = merge_fragments([*map(Fragment, *fields)])
    key_columns = {name: rows[name][:1] for name in _CHUNK_KEY} | {
        "chunk": rows["parent"][:1]
    }
    value_columns = {
        name: [values.tobytes()] for name, values in merged._asdict().items()
    }
    return pa.table(
        key_columns | value_columns | {"exact": [all(rows["exact"].to_pylist())]}
    )


def _finalize_fragments(fragments_df: DataFrame) -> DataFrame:
    """Convert whole-document fragments to alignments, emptying those that are not ``exact``.

    A text starts and ends on a shared boundary, so its prefix is a complete group and its suffix
    is empty and can be dropped.
    """
    ids = {name: F.col(name) for name in ALIGNMENT_COLUMNS[:2]}
    sizes = {
        name: F.substring(name, 1, F.length(name) - _PACKED_DTYPE.itemsize)
        for name in ALIGNMENT_COLUMNS[2:]
    }
    return fragments_df.select(
        "doc_id",
        *(
            F.when(F.col("exact"), column).otherwise(b"").alias(name)
            for name, column in (ids | sizes).items()
        ),
    )


def _pack_uint32(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return to_binary_array(
        values.astype(_PACKED_DTYPE, copy=False), counts * _PACKED_DTYPE.itemsize
    )


def _unpack_uint32(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, sizes = from_binary_array(column)
    return data.view(_PACKED_DTYPE), sizes // _PACKED_DTYPE.itemsize


def _slice_columns(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Yield row slices of the columns, bounded by the token count of the first column."""
    for row_slice in slices_by_size(_unpack_uint32(columns[0])[1], _TOKEN_BATCH_SIZE):
        yield [column[row_slice] for column in columns]


def _make_batched_udf(
    batch_fn: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays([batch_fn(*batch) for batch in _slice_columns(columns)])

    return F.arrow_udf(apply_in_batches, result_type)


def _compute_links(
    token_bytes: Sequence[np.ndarray], a_column: pa.Array, b_column: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return all links packed as ``a_id << 32 | b_id``, and the link count per row.

    Each token end offset yields one link, between the two tokens covering the preceding byte.
    """
    (a_ids, a_counts), (b_ids, _) = _unpack_uint32(a_column), _unpack_uint32(b_column)
    (a_ends, _), boundary_flags = _token_ends(token_bytes, [a_ids, b_ids])
    offsets = np.flatnonzero(boundary_flags > 0)
    boundary_flags = boundary_flags[offsets]
    pairs = np.empty((len(offsets), 2), _PACKED_DTYPE)
    pairs[:, 1] = a_ids[sizes_to_offsets(boundary_flags & 1)[:-1]]
    pairs[:, 0] = b_ids[sizes_to_offsets(boundary_flags >> 1)[:-1]]
    row_ends = np.append(0, a_ends)[sizes_to_offsets(a_counts)]
    return pairs.view("<i8").ravel(), np.diff(
        np.searchsorted(offsets, row_ends, "right")
    )


def _count_pairs(
    token_bytes: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def aggregate_links(links: list[np.ndarray]) -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(links), return_counts=True)
        ids = {"a_id": (pairs >> 32).astype(np.int32), "b_id": pairs.astype(np.int32)}
        return pa.record_batch(ids | {"count": counts})

    link_buffer = []
    for columns in (
        sliced for batch in batches for sliced in _slice_columns(batch.columns)
    ):
        link_buffer.append(_compute_links(token_bytes, *columns)[0])
        if sum(map(len, link_buffer)) >= _LINK_BATCH_SIZE:
            yield aggregate_links(link_buffer)
            link_buffer = []
    if link_buffer:
        yield aggregate_links(link_buffer)


def _build_score_lookup(counts: pa.Table) -> tuple[pd.Index, list[np.ndarray]]:
    """Build an index of pairs and their contributions to each of the `_SCORE_COLUMNS`.

    A trailing 0 is the default for pairs missing from the index.
    """
    a_ids, b_ids, count, is_best = (
        column.to_numpy().astype(np.int64) for column in counts.columns
    )
    weights = [np.append(weight, 0) for weight in (np.ones_like(count), is_best, count)]
    return pd.Index(a_ids << 32 | b_ids), weights


def _score_batch(
    token_bytes: Sequence[np.ndarray], table: Broadcast, *columns: pa.Array
) -> pa.Array:
    (index, weights), (pairs, counts) = table.value, _compute_links(
        token_bytes, *columns
    )
    positions = index.get_indexer(pairs)
    return pa.StructArray.from_arrays(
        [segment_sums(weight[positions], counts) for weight in weights], _SCORE_COLUMNS
    )


def _compute_digests(written: pa.Array, *columns: pa.Array) -> pa.Array:
    """Serialize and hash each row's groups.

    ``written`` holds every id as a string in three blocks, suffixed with ``,``, ``|`` and ``;``.
    """
    (a_ids, a_counts), (b_ids, b_counts), (a_sizes, _), (b_sizes, _) = map(
        _unpack_uint32, columns
    )
    sizes = np.column_stack([a_sizes, b_sizes]).ravel()
    is_b = np.tile([False, True], len(a_sizes)).repeat(sizes)
    lookup_indices = np.empty(len(is_b), np.uint32)
    lookup_indices[~is_b], lookup_indices[is_b] = a_ids, b_ids
    last_positions = sizes_to_offsets(sizes)[1:] - 1
    lookup_indices[last_positions[0::2]] += len(written) // 3
    lookup_indices[last_positions[1::2]] += len(written) // 3 * 2
    data, lengths = from_binary_array(written.take(lookup_indices))
    texts = np.split(data, np.cumsum(segment_sums(lengths, a_counts + b_counts))[:-1])
    return pa.array(
        [sha256(text[:-1]).hexdigest() if len(text) else "" for text in texts]
    )
