"""Tests for the n-gram language model against an in-memory reference model."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starspan.llm import ngram_lm
from starspan.llm.ngram_lm import fit_weights, score_documents
from starspan.sources.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    split_lowercase_words,
    create_documents_df,
)
from tests.support import assert_rows


class ReferenceNgramModel:
    """In-memory language model that counts all n-grams and their contexts."""

    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter()
        self.contexts = Counter()
        for grams in (grams for text in texts for grams in self.positions(text)):
            self.grams.update(grams)
            self.contexts.update(gram[:-1] for gram in grams)
        self.types = sum(len(gram) == 1 for gram in self.grams)

    def positions(self, text):
        padded = [" start"] * self.order + split_lowercase_words(text) + [" end"]
        ends = range(self.order + 1, len(padded) + 1)
        return [
            [tuple(padded[end - n : end]) for n in range(1, self.order + 1)]
            for end in ends
        ]

    def event(self, grams, vocab_size):
        context_counts = [
            count for gram in grams if (count := self.contexts[gram[:-1]])
        ]
        bucket = (
            len(context_counts) * 64 + context_counts[-1].bit_length() - 1
            if context_counts
            else 0
        )
        probabilities = [
            self.grams[gram] / max(self.contexts[gram[:-1]], 1) for gram in grams
        ]
        return bucket, [1 / (vocab_size + 1), *probabilities]

    def score(self, text, weights):
        counts = [self.grams[grams[0]] for grams in self.positions(text)]
        total = self.contexts[()]
        events = (self.event(grams, self.types) for grams in self.positions(text))
        return (
            len(counts),
            sum(map(bool, counts)),
            total,
            sum(math.log10((count + 1) / (total + self.types + 1)) for count in counts),
            sum(
                math.log10(weights[bucket] @ estimates) for bucket, estimates in events
            ),
        )


def generate_markov_corpus():
    """Generate documents in which each word is usually followed by one of three successors."""
    rng = random.Random(3)
    words = generate_random_words(rng, 60, "abcDEé")
    successors = {word: rng.sample(words, 3) for word in words}

    def random_walk(steps):
        word = words[0]
        for _ in range(steps):
            word = rng.choice(successors[word])
            yield word if rng.random() < 0.95 else generate_random_words(rng, 1)[0]

    texts = [" ".join(random_walk(rng.randint(1, 80))) for _ in range(200)] + [
        " ".join(random_walk(9_000))
    ]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS * 2))
    return [*rows, rows[1], (None, texts[2])]


@pytest.mark.parametrize("order", [1, 3])
def test_tuning_events_and_scores_match_reference_model(spark, monkeypatch, order):
    captured = {}

    def spy_fit_weights(events, order):
        captured.update(events=events.collect(), weights=fit_weights(events, order))
        return captured["weights"]

    monkeypatch.setattr(ngram_lm, "fit_weights", spy_fit_weights)
    rows = generate_markov_corpus()
    train_filter = F.col("doc_id") % 4 != 3
    documents_df = create_documents_df(spark, rows)
    scores_df = score_documents(
        documents_df, train_filter, order=order, block_tokens=500
    )

    def is_training_doc(doc_id):
        return doc_id is not None and doc_id % 4 != 3

    model = ReferenceNgramModel(
        [text for doc_id, text in rows if is_training_doc(doc_id)], order
    )
    expected = [
        (doc_id, is_training_doc(doc_id), *model.score(text, captured["weights"]))
        for doc_id, text in rows
    ]
    assert_rows(scores_df.drop("perplexity"), expected)

    perplexities = dict(scores_df.select("doc_id", "perplexity").collect())
    for excluded_row in (rows[0], rows[2], rows[3], rows[200]):
        texts = [
            row[1] for row in rows if is_training_doc(row[0]) and row != excluded_row
        ]
        leave_one_out_model = ReferenceNgramModel(texts, order)
        leave_one_out_model.types = model.types
        n_tokens, *_, score = leave_one_out_model.score(
            excluded_row[1], captured["weights"]
        )
        assert perplexities[excluded_row[0]] == pytest.approx(10 ** (-score / n_tokens))

    tuning_expr = "pmod(xxhash64(coalesce(text, '')), 100) < 10"
    train_rows = (
        documents_df.where(train_filter).selectExpr("text", tuning_expr).collect()
    )
    model_without_tuning = ReferenceNgramModel(
        [text for text, is_tuning in train_rows if not is_tuning], order
    )
    held_out = (
        grams
        for text, is_tuning in train_rows
        if is_tuning
        for grams in model_without_tuning.positions(text)
    )
    events = (model_without_tuning.event(grams, model.types) for grams in held_out)
    events = Counter(
        (bucket, *np.float32(estimates).tolist()) for bucket, estimates in events
    )
    assert {row[:-1]: row[-1] for row in captured["events"]} == events

    if order > 1:
        score, base_score = (
            scores_df.where("NOT trained")
            .agg(F.sum("score"), F.sum("base_score"))
            .first()
        )
        assert score > 0.7 * base_score


def test_expectation_maximisation_recovers_mixture_weights(spark):
    # Mixing coins with P(heads) of 0.9 and 0.1 gives 66% heads when the first has weight 0.7.
    events = [(64, 0.9, 0.1, 66_000), (64, 0.1, 0.9, 34_000)]
    events = create_literal_df(
        spark, events, "bucket long, p0 double, p1 double, count long"
    )
    weights = fit_weights(events, 1, tolerance=1e-6)
    assert weights[64] == pytest.approx([0.7, 0.3], abs=0.005)
    assert weights[70].tolist() == weights[64].tolist()
    assert weights[0].tolist() == [1, 0]


def test_all_probabilities_are_one_without_training_rows(spark):
    scores_df = score_documents(
        create_documents_df(spark, [(1, "a b")]), F.lit(False), order=2
    )
    assert_rows(scores_df, [(1, False, 3, 0, 0, 0.0, 0.0, 1.0)])


def test_empty_input_returns_no_rows(spark):
    assert_rows(score_documents(create_documents_df(spark, []), F.lit(True)), [])
