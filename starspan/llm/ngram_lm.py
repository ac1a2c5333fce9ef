"""Document scoring with an n-gram language model smoothed by deleted interpolation.

Following Jelinek and Mercer (1980), a token's probability is a mixture of the uniform distribution
and the maximum-likelihood estimates of each order. Weights are tied by *bucket*, defined by the
length of the longest context seen in training and its count, binned by powers of two. They are
fitted by expectation-maximisation on a tuning split that is held out from the training counts.
The final estimates use all training documents.

The model is never collected, pruned or broadcast. Documents are packed into *blocks*. For each
order, a block's distinct n-grams and their counts are hash-partitioned into *shards*, which return
the global counts in the same sequence. Even the most frequent word therefore costs one entry per
block, and both blocks and shards are bounded in size. A context's count equals that of the shorter
n-gram ending one token earlier, so it needs no extra shuffle.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starspan.llm.arrays import (
    LOW_BYTE_MASKS,
    combine_hashes,
    from_binary_array,
    from_list_array,
    byte_windows,
    sizes_to_offsets,
    parent_indices,
    segment_sums,
    to_binary_array,
    to_list_array,
)
from starspan.llm.tasks import group_round_robin
from starspan.llm.words import hash_words, text_bytes, slice_text_batches
from starspan.session import shuffle_partitions
from starspan.sources.scratch import cut_lineage, staging_area
from starspan.sources.tables import union_all

# A document's split (``use``): scoring only, n-gram counting or weight tuning. All are scored.
_NOTHING, _COUNTING, _TUNING = range(3)
# Sentinel hashes for the start-of-document and end-of-document tokens.
_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)
# Number of low hash bytes used as an n-gram's key within a shard. The high bits select the shard.
_KEY_BYTES = 6
_COUNT_CLASSES = 64
# Number of low bits in ``monotonically_increasing_id`` that hold the row index within a partition.
_BITS_PER_TASK = 33


class _CorpusStats(NamedTuple):
    """Size of the counted corpus. ``tokens`` is a per-document array for leave-one-out scoring."""

    documents: int
    tokens: int | np.ndarray
    types: int


def score_documents(
    documents: DataFrame,
    is_training: Column,
    *,
    order: int = 3,
    tuning_percent: int = 10,
    block_tokens: int = 1 << 20,
) -> DataFrame:
    """Train a model on the rows where ``is_training`` is true, and score the ``text`` of all rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or
    blank text yields only the end token. All out-of-vocabulary words share one vocabulary entry.
    Rows are not deduplicated. ``doc_id`` is passed through and may be null; other columns are
    ignored. If there are no training rows, every probability is 1.

    Args:
        tuning_percent: Percentage of training texts held out to fit the weights. The split is by
            text hash, so duplicates of a held-out text cannot leak into the counts during tuning.
        block_tokens: Target tokens per block and shard. A task needs about 150 bytes per token.
            Increase it as memory allows: for n tokens, each block shuffles n / block_tokens rows.

    Returns:
        One row per input row with ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen
        in training), ``train_tokens``, ``base_score`` (log10 probability under add-one unigrams),
        ``score`` (log10 probability under the model) and ``perplexity``. Perplexity uses
        leave-one-out counts for training rows, so it is comparable across all rows.
    """
    if order < 1:
        raise ValueError("order must be positive")
    spark = documents.sparkSession
    is_tuning = F.pmod(F.xxhash64(text_bytes()), F.lit(100)) < tuning_percent
    use = F.when(
        is_training, F.when(is_tuning, _TUNING).otherwise(_COUNTING)
    ).otherwise(_NOTHING)
    texts = documents.select(
        F.col("doc_id").cast("long"), use.alias("use"), text_bytes().alias("text")
    )
    with staging_area(spark) as stage:
        blocks = stage(
            texts.mapInArrow(
                partial(_pack_blocks, block_tokens),
                "use long, tokens long, doc_ids array<long>, sizes array<long>, "
                "vocabulary binary, numbers binary",
            ).withColumn("block", F.monotonically_increasing_id())
        )
        blocks, n_blocks = _renumber_blocks(blocks)
        split_sizes = (
            blocks.groupBy("use").agg(F.sum(F.size("sizes")), F.sum("tokens")).collect()
        )
        n_shards = max(
            shuffle_partitions(spark),
            sum(row[2] for row in split_sizes) // block_tokens,
        )
        ngram_counts = union_all(
            stage(_count_ngrams(blocks, n, n_shards)) for n in range(1, order + 1)
        )

        vocab_size = ngram_counts.where("n = 1").agg(F.sum("types")).first()[0] or 0
        counting_stats, training_stats = (
            _CorpusStats(
                *(
                    sum(row[i] for row in split_sizes if row.use in splits)
                    for i in (1, 2)
                ),
                vocab_size,
            )
            for splits in ([_COUNTING], [_COUNTING, _TUNING])
        )
        estimates_schema = ", ".join(f"p{n} float" for n in range(order + 1))
        events = _cogroup_with_counts(
            *(df.where(F.col("use") == _TUNING) for df in (blocks, ngram_counts)),
            "without_tuning",
            n_blocks,
        ).applyInArrow(
            lambda block, shard_counts: _tuning_events(
                block, shard_counts, counting_stats
            ),
            f"bucket long, {estimates_schema}",
        )
        weights = fit_weights(stage(events.groupBy(*events.columns).count()), order)

        scores = _cogroup_with_counts(
            blocks, ngram_counts, "totals", n_blocks
        ).applyInArrow(
            lambda block, shard_counts: _score_block(
                block, shard_counts, training_stats, weights
            ),
            "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double, perplexity double",
        )
        return cut_lineage(stage(scores))


def fit_weights(
    events: DataFrame, order: int, *, max_iterations: int = 20, tolerance: float = 1e-3
) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation, with a row per bucket and column per order.

    Each iteration runs one aggregation. Every order available to a bucket gets a pseudocount of
    one to keep its weight nonzero. A bucket with no events falls back to the weights of the
    nearest observed bucket with the same context length.

    Args:
        events: Held-out tokens with ``bucket``, estimates ``p0`` to ``p<order>`` and ``count``.
        tolerance: Stop when the log10 likelihood per token improves by less than this.
    """
    orders = range(order + 1)
    prior = np.repeat(np.tri(order + 1), _COUNT_CLASSES, axis=0)
    weights = prior / prior.sum(axis=1, keepdims=True)
    prev_log_likelihood = -np.inf
    count = F.col("count")
    for _ in range(max_iterations):
        weight_literals = (
            ", ".join(f"{weight!r}D" for weight in column)
            for column in weights.T.tolist()
        )
        components = [
            F.expr(f"array({literals})[bucket] * p{n}")
            for n, literals in enumerate(weight_literals)
        ]
        weighted_df = events.select(
            "bucket", count, *(components[n].alias(f"p{n}") for n in orders)
        )
        mixture = sum(F.col(f"p{n}") for n in orders)
        expected_counts = (F.sum(count * F.col(f"p{n}") / mixture) for n in orders)
        bucket_stats = (
            weighted_df.groupBy("bucket")
            .agg(F.sum(count * F.log10(mixture)), *expected_counts)
            .collect()
        )
        if not bucket_stats:
            return weights

        bucket_stats = np.array(sorted(bucket_stats))
        observed_buckets = bucket_stats[:, 0].astype(int)
        smoothed_counts = prior.copy()
        smoothed_counts[observed_buckets] += bucket_stats[:, 2:]
        # Round to float32 to mask nondeterminism from the summation order across tasks.
        smoothed_counts = smoothed_counts.astype(np.float32).astype(np.float64)
        weights = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        log_likelihood = bucket_stats[:, 1].sum() / bucket_stats[:, 2:].sum()
        if log_likelihood - prev_log_likelihood < tolerance:
            break
        prev_log_likelihood = log_likelihood

    for bucket in range(len(weights)):
        candidates = observed_buckets[
            observed_buckets // _COUNT_CLASSES == bucket // _COUNT_CLASSES
        ]
        if len(candidates):
            weights[bucket] = weights[candidates[np.abs(candidates - bucket).argmin()]]
    return weights


def _renumber_blocks(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Make block IDs contiguous across partitions, and return the blocks and their count."""
    partition_id = F.shiftright("block", _BITS_PER_TASK)
    block_counts = dict(blocks.groupBy(partition_id).count().collect())
    offsets = sizes_to_offsets(
        [block_counts.get(i, 0) for i in range(max(block_counts, default=0) + 1)]
    )
    partition_offset = F.expr(f"array({', '.join(map(str, offsets))})")[partition_id]
    block_id = partition_offset + F.col("block") % (1 << _BITS_PER_TASK)
    return blocks.withColumn("block", block_id.cast("int")), int(offsets[-1])


def _count_ngrams(blocks: DataFrame, n: int, shards: int) -> DataFrame:
    """Return training counts for each block's distinct n-grams, per shard and in hash order."""
    partial_counts = blocks.drop("doc_ids").mapInArrow(
        partial(_shard_ngrams, n, shards),
        "block int, use long, shard int, keys binary, counts binary",
    )
    total_counts = group_round_robin(partial_counts, "shard", shards).applyInArrow(
        _sum_shard_counts,
        "block int, use long, shard int, types long, "
        "totals array<long>, without_tuning array<long>",
    )
    return total_counts.withColumn("n", F.lit(n))


def _cogroup_with_counts(
    blocks: DataFrame, ngram_counts: DataFrame, count_col: str, n_blocks: int
):
    shard_counts = ngram_counts.select(
        "block", "n", "shard", F.col(count_col).alias("counts")
    )
    return group_round_robin(blocks, "block", n_blocks).cogroup(
        group_round_robin(shard_counts, "block", n_blocks)
    )


def _pack_blocks(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer documents by split, flushing a block whenever a buffer reaches ``block_tokens``."""
    buffers = {use: [] for use in (_NOTHING, _COUNTING, _TUNING)}
    for batch in slice_text_batches(batches):
        word_hashes, word_counts = hash_words(batch["text"])
        tokens = np.insert(word_hashes, np.cumsum(word_counts), _END)
        sizes = word_counts + 1
        for use, parts in buffers.items():
            if (mask := batch["use"].to_numpy() == use).any():
                parts.append(
                    (
                        batch["doc_id"].filter(mask),
                        sizes[mask],
                        tokens[mask.repeat(sizes)],
                    )
                )
            if sum(len(part[2]) for part in parts) >= block_tokens:
                yield _pack_block(use, parts)
                parts.clear()
    yield from (_pack_block(use, parts) for use, parts in buffers.items() if parts)


def _pack_block(use: int, parts: list[tuple]) -> pa.RecordBatch:
    """Build a block of dictionary-encoded tokens, split into byte planes and compressed."""
    doc_ids, sizes, tokens = zip(*parts)
    token_ids, vocabulary = pd.factorize(np.concatenate(tokens))
    byte_planes = token_ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    n_documents = np.array([sum(map(len, sizes))])
    return pa.record_batch(
        {
            "use": [use],
            "tokens": [len(token_ids)],
            "doc_ids": to_list_array(pa.concat_arrays(doc_ids), n_documents),
            "sizes": to_list_array(np.concatenate(sizes), n_documents),
            "vocabulary": [vocabulary.tobytes()],
            "numbers": [pa.compress(byte_planes, "zstd", asbytes=True)],
        }
    )


def _hash_ngrams(block: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token of a block, for n = 1, 2, ..."""
    byte_planes = pa.decompress(
        block["numbers"][0].as_buffer(), 4 * block["tokens"][0].as_py(), "zstd"
    )
    token_ids = (
        np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
    )
    ngram_hashes = tokens = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64)[
        token_ids
    ]
    sizes, _ = from_list_array(block["sizes"])
    while True:
        yield ngram_hashes
        ngram_hashes = combine_hashes(_lag_values(ngram_hashes, sizes, _START), tokens)


def _lag_values(values: np.ndarray, sizes: np.ndarray, fill_value: int) -> np.ndarray:
    """Lag values by one token, using ``fill_value`` for the first token of each document."""
    shifted = np.roll(values, 1)
    shifted[sizes_to_offsets(sizes)[:-1]] = fill_value
    return shifted


def _shard_ngrams(
    n: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        keys, counts = np.unique(
            next(islice(_hash_ngrams(block), n - 1, None)), return_counts=True
        )
        shard_ids, sizes = np.unique(
            (keys >> 32) * np.uint64(shards) >> 32, return_counts=True
        )
        truncated_keys = (
            keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
        )
        yield (
            block.select(["block", "use"])
            .take(np.zeros(len(shard_ids), np.int64))
            .append_column("shard", pa.array(shard_ids.astype(np.int32)))
            .append_column("keys", to_binary_array(truncated_keys, sizes * _KEY_BYTES))
            .append_column("counts", to_binary_array(counts.astype("<u4"), sizes * 4))
        )


def _sum_shard_counts(sent: pa.Table) -> pa.Table:
    key_bytes, sizes = from_binary_array(sent["keys"])
    sizes = sizes // _KEY_BYTES
    ngram_ids, _ = pd.factorize(
        byte_windows(key_bytes)[:-1:_KEY_BYTES] & LOW_BYTE_MASKS[_KEY_BYTES]
    )
    counts = from_binary_array(sent["counts"])[0].view("<u4")
    row_splits = sent["use"].to_numpy()
    key_splits = np.repeat(row_splits.astype(np.int8), sizes)

    totals = np.bincount(ngram_ids, counts * (key_splits != _NOTHING)).astype(np.int64)
    counting_totals = np.bincount(ngram_ids, counts * (key_splits == _COUNTING)).astype(
        np.int64
    )
    # Emit the shard's distinct n-gram count only once, on its first row.
    distinct_counts = np.where(np.arange(len(sent)) == 0, np.count_nonzero(totals), 0)
    without_tuning = to_list_array(
        counting_totals[ngram_ids[key_splits == _TUNING]],
        sizes * (row_splits == _TUNING),
    )
    return (
        sent.select(["block", "use", "shard"])
        .append_column("types", pa.array(distinct_counts))
        .append_column("totals", to_list_array(totals[ngram_ids], sizes))
        .append_column("without_tuning", without_tuning)
    )


def _token_counts(
    block: pa.Table, shard_counts: pa.Table
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the training and within-document n-gram counts for each order and token."""
    doc_indices = parent_indices(from_list_array(block["sizes"])[0])
    shard_counts = shard_counts.sort_by("shard")
    orders = shard_counts["n"].to_numpy()
    training_counts, in_doc_counts = [], []
    for n, ngram_hashes in zip(range(1, orders.max() + 1), _hash_ngrams(block)):
        ngram_ids = np.unique(ngram_hashes, return_inverse=True)[1]
        training_counts.append(
            from_list_array(shard_counts["counts"].filter(orders == n))[0][ngram_ids]
        )
        doc_ngram_ids, _ = pd.factorize(doc_indices * len(ngram_ids) + ngram_ids)
        in_doc_counts.append(np.bincount(doc_ngram_ids).astype(np.int32)[doc_ngram_ids])
    return training_counts, in_doc_counts


def _estimate_probabilities(
    counts: list[np.ndarray], sizes: np.ndarray, stats: _CorpusStats
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the bucket and per-order probability estimates for each token in a block."""
    context_counts = np.broadcast_to(stats.tokens, len(sizes)).repeat(sizes)
    buckets = np.zeros(len(context_counts), np.int64)
    estimates = [np.full(len(context_counts), 1 / (stats.types + 1))]
    for n, ngram_counts in enumerate(counts, start=1):
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0,
            n * _COUNT_CLASSES + np.frexp(context_counts)[1] - 1,
            buckets,
        )
        context_counts = _lag_values(ngram_counts, sizes, stats.documents)
    return buckets, estimates


def _tuning_events(
    block: pa.Table, shard_counts: pa.Table, stats: _CorpusStats
) -> pa.Table:
    counts, _ = _token_counts(block, shard_counts)
    buckets, estimates = _estimate_probabilities(
        counts, from_list_array(block["sizes"])[0], stats
    )
    columns = {
        f"p{n}": estimate.astype(np.float32) for n, estimate in enumerate(estimates)
    }
    return pa.table({"bucket": buckets} | columns)


def _score_block(
    block: pa.Table, shard_counts: pa.Table, stats: _CorpusStats, weights: np.ndarray
) -> pa.Table:
    def compute_log_probabilities(
        counts: list[np.ndarray], stats: _CorpusStats
    ) -> np.ndarray:
        buckets, estimates = _estimate_probabilities(counts, sizes, stats)
        mixture = sum(
            weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
        )
        return segment_sums(np.log10(mixture), sizes)

    sizes, _ = from_list_array(block["sizes"])
    counts, in_doc_counts = _token_counts(block, shard_counts)
    score = leave_one_out_score = compute_log_probabilities(counts, stats)
    if is_training := block["use"][0].as_py() != _NOTHING:
        leave_one_out_stats = _CorpusStats(
            stats.documents - 1, stats.tokens - sizes, stats.types
        )
        leave_one_out_score = compute_log_probabilities(
            [*map(np.subtract, counts, in_doc_counts)], leave_one_out_stats
        )
    add_one_probabilities = (counts[0] + 1) / (stats.tokens + stats.types + 1)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "trained": np.full(len(sizes), is_training),
            "n_tokens": sizes,
            "n_known": segment_sums(counts[0] > 0, sizes),
            "train_tokens": np.full(len(sizes), stats.tokens),
            "base_score": segment_sums(np.log10(add_one_probabilities), sizes),
            "score": score,
            "perplexity": 10 ** (-leave_one_out_score / sizes),
        }
    )
