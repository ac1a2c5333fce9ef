"""Tests for word window deduplication against a set-based reference implementation."""

import random
from itertools import groupby

import numpy as np
import pytest

from starspan.llm import window_dedup
from starspan.llm.window_dedup import remove_duplicate_windows, rolling_hashes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    split_exact_words,
    generate_random_words,
    create_documents_df,
)
from tests.support import assert_rows


def reference_window_dedup(documents, width):
    """Yield each document's ID, word count, removed count, removed intervals and remaining words.

    The documents must be sorted by ID.
    """
    seen = set()
    for doc_id, text in documents:
        words = split_exact_words(text)
        removal_mask = [False] * len(words)
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removal_mask[start : start + width] = [True] * width
            seen.add(window)
        removed_runs = (
            [*run]
            for is_removed, run in groupby(range(len(words)), removal_mask.__getitem__)
            if is_removed
        )
        remaining_words = [
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        ]
        yield doc_id, len(words), sum(removal_mask), [
            (run[0], run[-1] + 1) for run in removed_runs
        ], remaining_words


def run_window_dedup(spark, rows, **options):
    result_rows = remove_duplicate_windows(
        create_documents_df(spark, rows), **options
    ).collect()
    return sorted(
        (*row[:3], [*map(tuple, row.removed)], split_exact_words(row.text))
        for row in result_rows
    )


def test_rolling_hash_matches_polynomial_hash_of_each_window():
    values = [random.Random(seed).getrandbits(64) for seed in range(30)]
    base = 2**61 + 15
    for width in (1, 7, 30, 31):
        windows = (values[start : start + width] for start in range(31 - width))
        expected = [
            sum(value * base**k for k, value in enumerate(window)) % 2**64
            for window in windows
        ]
        assert (
            rolling_hashes(np.array(values, np.uint64), width, base).tolist()
            == expected
        )


def test_window_dedup_matches_reference(spark, for_each, monkeypatch):
    monkeypatch.setattr(window_dedup, "_BLOCK_BYTES", 2_000)
    monkeypatch.setattr(window_dedup, "_WINDOWS_AT_ONCE", 40)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(21)
    passage = generate_random_words(rng, 45)
    base = generate_random_words(rng, 150)
    texts = [
        generate_random_words(rng, 9) + passage + generate_random_words(rng, size)
        for size in range(40)
    ]
    texts += [apply_random_edits(rng, base, num_edits) for num_edits in range(12)] + [
        base
    ] * 9
    texts += [
        passage[:19],
        passage[:20],
        passage[:10],
        passage[10:],
        [*map(str.upper, passage)],
    ]
    texts += [
        rng.choices("ab", k=400),
        ["echo"] * 90,
        generate_random_words(rng, 30_000) * 2,
    ]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = [*enumerate(texts, start=-5)]

    @for_each([(20, 1 << 22, 2), (20, 9_000, 3), (3, 1 << 22, 1), (1, 1 << 22, 1)])
    def _(case):
        width, shard_bytes, passes = case
        actual = run_window_dedup(
            session, rows[::-1], width=width, shard_bytes=shard_bytes, passes=passes
        )
        assert actual == [*reference_window_dedup(rows, width)]


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " a\tb\n\nx  y b c\nz\n")]
    result_df = remove_duplicate_windows(create_documents_df(spark, rows), width=2)
    assert_rows(
        result_df.select("doc_id", "text"), [(1, "a b c"), (2, "\n\nx  y\nz\n")]
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(None, "a b"), *[(7, "a b c a b")] * 4, (8, "x y one"), (8, "x y two")]
    result_df = remove_duplicate_windows(create_documents_df(spark, rows), width=2)
    assert_rows(
        result_df.select("doc_id", "n_removed"),
        [(None, 2), *[(7, 2)] * 4, (8, 0), (8, 2)],
    )


def test_empty_input_returns_no_rows_and_zero_width_is_rejected(spark):
    assert run_window_dedup(spark, []) == []
    with pytest.raises(ValueError, match="width"):
        remove_duplicate_windows(create_documents_df(spark, []), width=0)
