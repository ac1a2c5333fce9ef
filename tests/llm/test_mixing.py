"""Tests for token budget allocation and per-leaf sampling against reference results."""

import random
from collections import defaultdict

import pytest
from xxhash import xxh64_intdigest

from starspan.llm.jobs import DEFAULT_RECIPE, read_corpus_table, training_mix
from starspan.llm.mixing import Level, Recipe, allocate_leaf_budgets, mix_sources
from starspan.sources.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_lowercase_words,
    with_conflicting_columns,
)
from tests.support import assert_rows

SCHEMA = "doc_id long, text string, lang string, source string"
LEVELS = [Level("lang", {"en": 3, "xx": 0}), Level("source", {"wiki": 2})]
AVAILABLE = {
    ("en", "web"): 10_000,
    ("en", "wiki"): 150,
    ("fr", "web"): 40,
    ("fr", "wiki"): 500,
    ("xx", "web"): 999,
}


def spark_hash(*parts: bytes) -> bytes:
    seed = 42
    for part in parts:
        seed = xxh64_intdigest(part, seed)
    return seed.to_bytes(8, "little")


def compute_sampling_hash(doc_id, text, epoch):
    doc_hash = spark_hash(doc_id.to_bytes(8, "little", signed=True), text.encode())
    sampling_hash = spark_hash(bytes(4), epoch.to_bytes(8, "little"), doc_hash)
    return int.from_bytes(sampling_hash, "little", signed=True)


def reference_leaf_budgets(budget, capacities, weights, depth=0):
    """Allocate leaf budgets by weight, capping nodes at capacity and redistributing the excess."""
    if depth == len(weights):
        return dict.fromkeys(capacities, round(budget))
    subtrees, get_weight, shares = defaultdict(dict), weights[depth], {}
    for path, capacity in capacities.items():
        subtrees[path[depth]][path] = capacity
    while unallocated := subtrees.keys() - shares.keys():
        rate = (budget - sum(shares.values())) / sum(map(get_weight, unallocated))
        node_capacities = {node: sum(subtrees[node].values()) for node in unallocated}
        capped = {
            node: node_capacities[node]
            for node in unallocated
            if node_capacities[node] < rate * get_weight(node)
        }
        shares |= capped or {node: rate * get_weight(node) for node in unallocated}
    subtree_budgets = (
        reference_leaf_budgets(shares[node], subtrees[node], weights, depth + 1)
        for node in subtrees
    )
    return {
        path: leaf_budget
        for budgets in subtree_budgets
        for path, leaf_budget in budgets.items()
    }


def test_sample_mix_matches_three_level_reference(spark, sample_dir):
    recipe = Recipe.from_file(DEFAULT_RECIPE)
    leaves = defaultdict(list)
    domains = {
        source: name
        for name, sources in recipe.domain_sources.items()
        for source in sources
    }
    for doc_id, text, lang, source, _ in read_corpus_table(
        spark, sample_dir, "documents"
    ).collect():
        if n_tokens := len(split_lowercase_words(text)):
            candidates = [
                (epoch, compute_sampling_hash(doc_id, text, epoch), doc_id, n_tokens)
                for epoch in (0, 1)
            ]
            leaves[domains.get(source, recipe.other_domain), lang, source] += candidates

    capacities = {
        path: sum(n_tokens for *_, n_tokens in rows) for path, rows in leaves.items()
    }
    weights = [recipe.domain_weights.get, recipe.language_weights.get, lambda source: 1]
    expected = []
    for path, remaining_budget in reference_leaf_budgets(
        sum(capacities.values()) // 2, capacities, weights
    ).items():
        for epoch, sampling_hash, doc_id, n_tokens in sorted(leaves[path]):
            if n_tokens / 2 <= remaining_budget:
                expected.append((doc_id, *path, n_tokens, epoch, sampling_hash))
            remaining_budget -= n_tokens
    assert_rows(training_mix(spark, sample_dir), expected)


def test_redistributes_shortfall_to_siblings_before_ancestors(spark, for_each):
    leaves_df = create_literal_df(
        spark, AVAILABLE.items(), "path array<string>, available long"
    )
    expected_budgets = {
        # No leaf exceeds its capacity: English gets 3/4, and wiki gets 2/3 of each language.
        600: [150, 300, 50, 100, 0],
        # One leaf per language is capped, but the 3:1 language ratio still holds.
        4_000: [2_700, 300, 80, 920, 0],
        # All French leaves are capped, so the shortfall is reallocated to English.
        8_000: [6_620, 300, 80, 1_000, 0],
        99_999: [20_000, 300, 80, 1_000, 0],
    }

    @for_each(expected_budgets)
    def _(total_tokens):
        actual = sorted(
            allocate_leaf_budgets(
                leaves_df, LEVELS, total_tokens, most_epochs=2
            ).collect()
        )
        assert [leaf.budget for leaf in actual] == expected_budgets[total_tokens]


def test_each_leaf_selects_epoch_ordered_prefix_closest_to_budget(spark, for_each):
    rng = random.Random(7)
    leaves = [("en", "web"), ("fr", None), (None, "web")] * 4 + [
        ("en", "wiki"),
        ("xx", "web"),
    ]
    texts = ["word " * rng.randint(1, 30) for _ in range(400)] + EDGE_CASE_TEXTS
    rows = [(doc_id, text, *rng.choice(leaves)) for doc_id, text in enumerate(texts)]
    rows.append((None, "word " * 2_000, "en", "web"))
    documents_df = with_conflicting_columns(create_literal_df(spark, rows, SCHEMA))
    mixes = {}

    @for_each([(10**9, 1, 1), (9_000, 1, 1), (9_000, 1, 5), (9_000, 2, 1)])
    def _(case):
        total_tokens, seed, n_partitions = case
        options = {"total_tokens": total_tokens, "most_epochs": 4, "seed": seed}
        mixed_df = mix_sources(
            documents_df.repartition(n_partitions), LEVELS, **options
        )
        mixes[case] = set(mixed_df.collect())

    candidates_by_leaf = defaultdict(list)
    for row in sorted(mixes[10**9, 1, 1], key=lambda row: (row.epoch, row.draw)):
        assert (
            row.n_tokens == len(split_lowercase_words(row.text)) > 0
            and row.path == "mine"
        )
        candidates_by_leaf[row.lang, row.source].append(row)
    wiki_tokens = sum(row.n_tokens for row in candidates_by_leaf["en", "wiki"])
    budgets = {("en", "web"): 5_400 - wiki_tokens, ("en", "wiki"): wiki_tokens}
    budgets |= {("fr", None): 1_800, (None, "web"): 1_800}

    expected = set()
    for leaf, candidates in candidates_by_leaf.items():
        cumulative_tokens = 0
        for row in candidates:
            if cumulative_tokens + row.n_tokens / 2 <= budgets[leaf]:
                expected.add(row)
            cumulative_tokens += row.n_tokens
    assert mixes[9_000, 1, 1] == mixes[9_000, 1, 5] == expected != mixes[9_000, 2, 1]


def test_duplicate_rows_are_sampled_together(spark):
    documents_df = create_literal_df(spark, [(1, "a b", "en", "web")] * 3, SCHEMA)
    assert_rows(
        mix_sources(documents_df, LEVELS, total_tokens=10).select("epoch"),
        [(0,), (1,)] * 3,
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert_rows(mix_sources(create_literal_df(spark, [], SCHEMA), LEVELS), [])
    with pytest.raises(ValueError, match="negative"):
        Level("lang", {"en": -1})
