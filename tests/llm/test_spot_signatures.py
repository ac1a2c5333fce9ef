"""Tests for spot signatures and their near-duplicate classes against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import pytest
import regex

from starspan.llm.jobs import read_corpus_table
from starspan.llm.spot_signatures import (
    compare_fingerprints,
    fingerprint_classes,
    learn_anchors,
)
from starspan.sources.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_random_words,
    find_component_min_ids,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_final_plan

ANCHORS = ["the", "of", "la", "a", "on", "it"]


def tokenize_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def reference_spot_signatures(text, anchors=ANCHORS):
    words = ["", *tokenize_words(text), None]
    content_words = [
        (pos, word) for pos, word in enumerate(words) if pos and word not in anchors
    ]
    return {
        (words[pos - 1], *filter(None, (word for _, word in content_words[i : i + 2])))
        for i, (pos, _) in enumerate(content_words)
        if words[1] and (pos == 1 or words[pos - 1] in anchors)
    }


def generate_prose(rng, n_words):
    words = generate_random_words(rng, n_words, "qwxyzé")
    return [
        rng.choice(["the", "Of", "la"]) if rng.random() < 0.35 else word
        for word in words
    ]


def test_similarity_equals_jaccard_index_of_spot_signatures(spark):
    rng = random.Random(9)
    base = generate_prose(rng, 200)
    pairs = [
        (" ".join(base), ", ".join(apply_random_edits(rng, base, n_edits)))
        for n_edits in range(0, 60, 6)
    ]
    pairs += [
        (text, other)
        for text in EDGE_CASE_TEXTS
        for other in (text, "the of", "The cat of a dog")
    ]
    pairs.append((" ".join(generate_prose(rng, 20_000)),) * 2)
    pairs_df = with_conflicting_columns(
        create_literal_df(spark, pairs, "text string, other string")
    )
    result_df = compare_fingerprints(pairs_df, {"copy": "other"}, ANCHORS)
    assert "Python" not in get_final_plan(result_df)
    for row in result_df.collect():
        left = reference_spot_signatures(row.text)
        right = reference_spot_signatures(row.other)
        assert len(row.fingerprint) == 16 * len(left)
        assert (row.fingerprint == row.copy_fingerprint) == (left == right)
        expected = len(left & right) / len(left | right) if left | right else 1
        assert row.near_copy == pytest.approx(expected)


def test_ignores_navigation_menus_and_skips_pairs_with_very_different_sizes(spark):
    article = "The cat sat on a mat while it rained hard"
    long_article = f"{article} {' '.join(generate_prose(random.Random(9), 3_000))}"
    menus = "Home | News | {}", "Home | News | Sport | Weather | {} | Contact"
    pairs = [tuple(menu.format(article) for menu in menus), (article, long_article)]
    pairs_df = create_literal_df(spark, pairs, "text string, other string")
    actual = compare_fingerprints(pairs_df, {"copy": "other"}, ANCHORS).collect()
    assert [row.near_copy for row in actual] == [1, 0]


def test_sample_documents_use_most_frequent_words_as_anchors(spark, sample_dir):
    documents_df = read_corpus_table(spark, sample_dir, "documents")
    anchors = learn_anchors(documents_df)
    pairs_df = documents_df.selectExpr("text", "substr(text, 200) AS rest")
    actual = compare_fingerprints(pairs_df, {"rest": "rest"}, anchors).collect()
    counts = Counter(word for row in actual for word in tokenize_words(row.text))
    assert [counts[word] for word in anchors[:30]] == [
        n for _, n in counts.most_common(30)
    ]
    for row in actual:
        left = reference_spot_signatures(row.text, {*anchors})
        right = reference_spot_signatures(row.rest, {*anchors})
        assert len(row.fingerprint) == 16 * len(left)
        if 10 * len(right) > len(left):
            assert row.near_rest == pytest.approx(len(left & right) / len(left | right))


def test_learns_anchors_for_low_resource_language(spark):
    rng = random.Random(11)
    text_a, text_b = (
        " ".join(generate_random_words(rng, 1_000, "абвгдежз")) for _ in range(2)
    )
    pairs = [
        (f"{text_a} the New York", f"{text_b} the New York"),
        (text_b, f"{text_b} a b"),
    ]
    pairs += [
        (" ".join(rng.choices(generate_prose(random.Random(1), 200), k=500)), "")
        for _ in range(40)
    ]
    pairs_df = create_literal_df(spark, pairs, "text string, other string")
    unrelated, extended, *_ = compare_fingerprints(
        pairs_df, {"copy": "other"}
    ).collect()
    assert unrelated.near_copy < 0.1 and extended.near_copy > 0.9
    assert learn_anchors(pairs_df.limit(0)) == []


def test_fingerprint_classes_match_all_pairs_comparison(spark, for_each):
    rng = random.Random(10)
    base, passage, chain_words = (
        generate_prose(rng, n_words) for n_words in (120, 80, 60)
    )
    texts = [apply_random_edits(rng, base, rng.randint(0, 9)) for _ in range(70)]
    texts += [chain_words := chain_words + generate_prose(rng, 12) for _ in range(20)]
    texts += [passage + generate_prose(rng, rng.randint(5, 40)) for _ in range(40)]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (0, texts[0]), (1, " ".join(passage)), (None, texts[2])]

    @for_each([len(rows), 0])
    def _(n_rows):
        doc_signatures = [
            (doc_id, reference_spot_signatures(text)) for doc_id, text in rows[:n_rows]
        ]
        min_ids = find_component_min_ids(
            (left_id, right_id)
            for (left_id, left), (right_id, right) in combinations(
                doc_signatures[:-1], 2
            )
            if left and 100 * len(left & right) >= 80 * len(left | right)
        )
        expected = [
            (doc_id, len(signatures), min_ids.get(doc_id, doc_id))
            for doc_id, signatures in doc_signatures
        ]
        assert_rows(
            fingerprint_classes(create_documents_df(spark, rows[:n_rows]), ANCHORS),
            expected,
        )
