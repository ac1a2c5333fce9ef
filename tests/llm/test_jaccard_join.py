"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import permutations

import pytest

from starspan.llm import jaccard_join
from starspan.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_random_words,
    find_component_min_ids,
    split_lowercase_words,
    create_documents_df,
)
from tests.support import assert_rows


def brute_force_jaccard_join(rows, width, percent):
    def get_shingles(words):
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    ids = [doc_id for doc_id, _ in rows]
    shingles = [get_shingles(split_lowercase_words(text)) for _, text in rows]
    eligible_indices = [
        i for i in range(len(rows)) if shingles[i] and ids[i] is not None
    ]
    edges = [
        (i, j)
        for i, j in permutations(eligible_indices, 2)
        if 100 * len(shingles[i] & shingles[j])
        >= percent * len(shingles[i] | shingles[j])
    ]
    min_ids = find_component_min_ids((ids[i], ids[j]) for i, j in edges)
    degrees = Counter(i for i, _ in edges)
    return [
        (doc_id, len(shingles[i]), min_ids.get(doc_id, doc_id), degrees[i])
        for i, doc_id in enumerate(ids)
    ]


def generate_near_duplicate_corpus():
    """Generate borderline near-duplicates, a chain of edits, a shared passage and edge cases."""
    rng = random.Random(1)
    base, passage, chain_words = (
        generate_random_words(rng, size) for size in (90, 60, 70)
    )
    texts = [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(90)]
    texts += [chain_words := apply_random_edits(rng, chain_words, 1) for _ in range(30)]
    texts += [
        passage + generate_random_words(rng, rng.randint(0, 25)) for _ in range(50)
    ]
    texts += [
        rng.choices(["Yes", "yes", "no"], k=rng.randint(1, 30)) for _ in range(50)
    ]
    long_doc = generate_random_words(rng, 30_000)
    texts = [
        " ".join(words)
        for words in [*texts, long_doc, apply_random_edits(rng, long_doc, 50)]
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = [(7 * i - 100, text) for i, text in enumerate(texts)]
    return [*rows, rows[0], (rows[1][0], " ".join(passage)), (None, " ".join(base))]


def test_groups_and_edge_counts_match_brute_force(spark, for_each):
    rows = generate_near_duplicate_corpus()

    @for_each([(4, 85, 256), (5, 80, 7), (1, 50, 16), (2, 100, 3)])
    def _(case):
        width, percent, block_size = case
        actual = jaccard_groups(
            create_documents_df(spark, rows),
            width=width,
            percent=percent,
            block_size=block_size,
        )
        assert_rows(actual, brute_force_jaccard_join(rows, width, percent))


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("two blocks were compared")

    monkeypatch.setattr(jaccard_join, "_link_pair", fail_if_called)
    template = " ".join(generate_random_words(random.Random(1), 100))
    rows = [(doc_id, f"{template} page {doc_id}") for doc_id in range(3_000)]
    actual = jaccard_groups(create_documents_df(spark, rows))
    assert_rows(actual.drop("doc_id").distinct(), [(98, 0, 2_999)])


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(23)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[4:]))]
    actual = jaccard_groups(create_documents_df(spark, rows), width=4, percent=85)
    assert_rows(actual, [(1, 20, 1, 1), (2, 17, 1, 1), (3, 16, 3, 0)])


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (5, "a b c"),
        (3, "A  b c"),
        (3, "A  b c"),
        (8, None),
        (9, None),
        (None, "a b c"),
    ]
    expected = [(3, "A  b c"), (8, None), (9, None), (None, "a b c")]
    passthrough_values = ("mine",) * len(CONFLICTING_COLUMNS)
    assert_rows(
        drop_near_duplicates(create_documents_df(spark, rows)),
        [row + passthrough_values for row in expected],
    )


def test_empty_table_returns_no_rows(spark):
    assert_rows(jaccard_groups(create_documents_df(spark, [])), [])


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        jaccard_groups(create_documents_df(spark, []), percent=0)
