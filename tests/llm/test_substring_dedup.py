"""Tests for suffix sorting and substring deduplication against Python references."""

import random
from itertools import groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starspan.llm.substring_dedup import remove_duplicate_substrings
from starspan.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_random_words,
    create_documents_df,
)


def reference_substring_dedup(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\x01" * length
            seen.add(window)
        removed_spans = [
            [*span]
            for is_removed, span in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [(span[0], span[-1] + 1) for span in removed_spans],
            retained_bytes,
        )
    return results


def to_result_tuples(rows):
    return [
        (row.doc_id, (row.n_bytes, [*map(tuple, row.removed)], row.kept))
        for row in rows
    ]


def generate_repetitive_corpus():
    rng = random.Random(2)
    base = generate_random_words(rng, 200)
    passage = " ".join(generate_random_words(rng, 14, "aébc"))
    texts = [
        " ".join(apply_random_edits(rng, base, rng.randint(0, 9))) for _ in range(25)
    ]
    texts += [passage.join(generate_random_words(rng, 2, "ab")) for _ in range(120)]
    long_text = " ".join(generate_random_words(rng, 20_000))
    texts += [
        long_text + long_text[5:70_000],
        "a" * 70_000,
        "abc" * 90,
        "z" * 99,
        "y" * 100,
        "y" * 100,
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = [(3 * i - 50, text) for i, text in enumerate(texts)]
    return [*rows, rows[0], rows[1], (None, " ".join(base))]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a", b"\xff", b"\0", b"ab" * 9]), min_size=1),
    st.integers(1, 45),
)
def test_suffix_array_matches_stable_sort(chunks, depth):
    data = b"".join(chunks) * 2 + b"a" * depth
    suffixes = np.arange(len(data) - depth + 1)
    order, is_new_key = sort_suffixes(
        np.frombuffer(data, np.uint8), suffixes, suffixes % 2, depth
    )

    keys = [(start % 2, data[start : start + depth]) for start in suffixes]
    assert order.tolist() == sorted(suffixes, key=keys.__getitem__)
    assert is_new_key.tolist() == [True] + [
        keys[a] != keys[b] for a, b in zip(order, order[1:])
    ]


def test_removes_exactly_the_bytes_in_duplicate_windows(spark, for_each):
    rows = generate_repetitive_corpus()

    @for_each([(100, 1_024), (100, 3), (5, 2), (250, 2)])
    def _(case):
        length, bucket_size = case
        actual = remove_duplicate_substrings(
            create_documents_df(spark, rows), length=length, bucket_size=bucket_size
        )
        actual, expected = to_result_tuples(
            actual.collect()
        ), reference_substring_dedup(rows, length)
        assert len(actual) == len(rows)
        assert [doc_id for doc_id, result in actual if result != expected[doc_id]] == []


def test_matches_never_cross_document_boundaries(spark):
    rows = [(1, "abc"), (2, "def"), (3, "bcde"), (4, "xbcdebcdey")]
    actual = remove_duplicate_substrings(
        create_documents_df(spark, rows).coalesce(1), length=4
    ).collect()
    assert dict(to_result_tuples(actual)) == {
        1: (3, [], b"abc"),
        2: (3, [], b"def"),
        3: (4, [], b"bcde"),
        4: (10, [(1, 9)], b"xy"),
    }


def test_keeps_one_copy_of_substring_shared_by_texts_with_same_id(spark):
    actual = remove_duplicate_substrings(
        create_documents_df(spark, [(1, "abcd1"), (1, "2abcd")]), length=4
    ).collect()
    assert sorted(len(row.kept) for row in actual) == [1, 5]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []
