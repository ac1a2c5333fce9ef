"""Tests for language identification: held-out accuracy and a reference backoff model."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from starspan.llm.jobs import read_corpus_table, document_languages
from starspan.llm.language_id import identify_languages, train_language_profiles
from starspan.sources.tables import create_literal_df
from tests.llm.corpora import (
    generate_random_words,
    create_documents_df,
    with_conflicting_columns,
)


def train_profiles(spark, rows, **options):
    labelled_df = create_literal_df(spark, rows, "lang string, text string")
    return train_language_profiles(with_conflicting_columns(labelled_df), **options)


def collect_predictions(spark, profiles, texts):
    predictions_df = identify_languages(
        create_documents_df(spark, enumerate(texts)), profiles
    )
    return [(row.lang_pred, row.score) for row in sorted(predictions_df.collect())]


def test_held_out_accuracy_is_at_least_95_percent(spark, sample_dir):
    held_out_df = document_languages(spark, sample_dir).where("held_out")
    held_out_df = held_out_df.join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    total, correct = held_out_df.agg(
        F.count("*"), F.count_if(F.expr("lang = lang_pred"))
    ).first()
    assert total > 20 and correct >= 0.95 * total


def extract_features(word, level):
    padded = f" {word} " if level > 1 else word
    return (
        [padded[i : i + level] for i in range(len(padded) - level + 1)]
        if level
        else [word]
    )


def test_sample_predictions_match_reference_backoff_model(spark, sample_dir):
    documents_df = read_corpus_table(spark, sample_dir, "documents")
    rows = document_languages(spark, sample_dir).join(documents_df, "doc_id").collect()
    words = {
        row.text: regex.findall(r"[\p{L}\p{M}]+", row.text.lower()) for row in rows
    }
    train_rows = [row for row in rows if not row.held_out]
    languages = [
        lang
        for lang, _ in Counter(sorted(row.lang for row in train_rows)).most_common()
    ]
    counts = [defaultdict(lambda: np.zeros(len(languages))) for _ in range(5)]
    for lang, text in {(row.lang, row.text) for row in train_rows}:
        for level, table in enumerate(counts):
            feature_counts = Counter(
                feature
                for word in words[text]
                for feature in extract_features(word, level)
            )
            for feature, count in feature_counts.items():
                table[feature][languages.index(lang)] += count
    totals = [sum(table.values()) for table in counts]

    def compute_log_frequencies(word):
        for level in (0, 4, 3, 2, 1):
            if known_counts := [
                counts[level][f]
                for f in extract_features(word, level)
                if f in counts[level]
            ]:
                return [
                    np.log10(np.maximum(known_counts / totals[level], 1e-7)).mean(
                        axis=0
                    )
                ]
        return []

    for row in (row for row in rows if row.held_out and words[row.text]):
        word_scores = [
            score for word in words[row.text] for score in compute_log_frequencies(word)
        ]
        n_words = len(words[row.text])
        scores = sum(word_scores, np.zeros(len(languages)))
        odds = 10 ** ((scores - scores.max()) / math.sqrt(n_words))
        assert row.lang_pred == languages[scores.argmax()]
        assert row.score == pytest.approx(
            len(word_scores) / n_words / odds.sum(), abs=1e-4
        )


def test_learns_language_from_few_heavily_duplicated_texts(spark):
    duplicates_df = spark.range(200_000).selectExpr(
        "'ru' AS lang", "repeat('да ', id % 10 + 1) AS text"
    )
    english_df = create_literal_df(spark, [("en", "yes")], "lang string, text string")
    [(lang, score)] = collect_predictions(
        spark, train_language_profiles(duplicates_df.union(english_df)), ["да да"]
    )
    assert lang == "ru" and score > 0.99


def test_unseen_words_back_off_to_character_ngrams(spark):
    rng = random.Random(5)
    alphabets = {"one": "abcdefgh", "two": "efghijkl", "three": "абвгдabc"}
    rows = [
        (lang, " ".join(generate_random_words(rng, 30, letters)))
        for _ in range(60)
        for lang, letters in alphabets.items()
    ]
    profiles = train_profiles(spark, rows[30:], sample_size=20)
    predictions = collect_predictions(
        spark, profiles, [text.upper() for _, text in rows[:30]]
    )
    assert [lang for lang, _ in predictions] == [lang for lang, _ in rows[:30]]


def test_prefers_known_words_to_character_ngrams_and_handles_edge_cases(spark):
    rows = [
        ("p", "ab xx xx xx"),
        ("q", "abab xx"),
        ("q", "abab xx"),
        (None, "xx"),
        ("r", None),
    ]
    long_text = "ab " * 200_000 + "abab " * 300_000
    texts = [
        "ab",
        "baba",
        "xx",
        long_text,
        "ab 漢字",
        "漢字",
        None,
        "",
        "12 ?!",
        "\u0301",
    ]
    predictions = collect_predictions(spark, train_profiles(spark, rows), texts)
    assert [lang for lang, _ in predictions] == [
        "p",
        "q",
        "p",
        "q",
        "p",
        "q",
        *["und"] * 4,
    ]
    # "xx" has a relative frequency of 0.75 in language p and 0.5 in language q.
    assert predictions[2][1] == pytest.approx(0.75 / (0.75 + 0.5))
    assert math.isclose(predictions[4][1], 0.5, abs_tol=1e-3)
    assert [score for _, score in predictions[5:]] == [0] * 5


def test_empty_training_set_predicts_und_and_empty_input_returns_no_rows(spark):
    profiles = train_profiles(spark, [])
    assert collect_predictions(spark, profiles, ["some words"]) == [("und", 0)]
    assert collect_predictions(spark, profiles, []) == []
