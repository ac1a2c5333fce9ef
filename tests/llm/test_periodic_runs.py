"""Tests for suffix automaton detection of periodic runs against a brute-force search."""

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starspan.llm import periodic_runs
from starspan.llm.jobs import report_runs
from starspan.llm.periodic_runs import collapse_runs, find_runs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_exact_words,
    generate_random_words,
    create_documents_df,
)
from tests.support import assert_rows, get_final_plan


def brute_force_periodic_runs(words, min_length=2):
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // 2 + 1):
        if (
            np.count_nonzero(matches := word_ids[period:] == word_ids[:-period])
            < period
        ):
            continue
        boundaries = np.flatnonzero(np.diff(matches, prepend=0, append=0))
        for start, stop in boundaries.reshape(-1, 2).tolist():
            if (length := stop - start + period) >= max(min_length, 2 * period):
                min_periods.setdefault((start, length), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def get_remaining_words(words, runs):
    removed_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in removed_indices]


def build_expected_report(doc_id, words):
    runs = brute_force_periodic_runs(words, 12)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest_stats = (
        (*longest, 1_000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    texts = "".join("%d,%d,%d\n" % run for run in runs), " ".join(
        get_remaining_words(words, runs)
    )
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def fibonacci_word(length):
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return list(word[:length])


def generate_periodic_texts():
    rng = random.Random(22)
    texts = [rng.choices("abc"[: 1 + size % 3], k=size) for size in range(0, 120, 5)]
    for period in (1, 2, 5, 6, 7, 11, 40):
        for length in (11, 12, 2 * period - 1, 2 * period, 3 * period + 13):
            run = (generate_random_words(rng, period) * length)[:length]
            texts += [
                run,
                generate_random_words(rng, 3)
                + run
                + generate_random_words(rng, 2)
                + run,
            ]
    texts += [
        fibonacci_word(400),
        (["x"] * 13 + ["X"]) * 3,
        generate_random_words(rng, 3_000) * 2,
    ]
    return [rng.choice([" ", "\r\n"]).join(words) for words in texts] + EDGE_CASE_TEXTS


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("ab", max_size=70) | st.text("abcd", max_size=70))
def test_finds_every_run_with_its_smallest_period(letters):
    assert find_runs(letters) == brute_force_periodic_runs(list(letters))


@pytest.mark.parametrize(
    "words", [["a"] * 20_000, fibonacci_word(20_000)], ids=["one", "nested"]
)
def test_rotations_per_word_are_bounded_for_deep_link_cut_trees(words, monkeypatch):
    rotations = []
    original_rotate = periodic_runs._LinkCutTree._rotate
    monkeypatch.setattr(
        periodic_runs._LinkCutTree,
        "_rotate",
        lambda *args: rotations.append(original_rotate(*args)),
    )
    assert find_runs(words)
    assert len(rotations) < 30 * len(words)


def test_collapse_runs_matches_brute_force(spark, for_each):
    rows = [*enumerate(generate_periodic_texts())]

    @for_each([2, 5, 12])
    def _(min_length):
        actual = sorted(
            collapse_runs(
                create_documents_df(spark, rows), least_length=min_length
            ).collect()
        )
        for row, (_, text) in zip(actual, rows, strict=True):
            words = split_exact_words(text)
            runs = brute_force_periodic_runs(words, min_length)
            assert [*map(tuple, row.runs)] == runs
            assert split_exact_words(row.text) == (
                remaining_words := get_remaining_words(words, runs)
            )
            assert (row.n_words, row.n_removed) == (
                len(words),
                len(words) - len(remaining_words),
            )


def test_reports_first_longest_run_for_each_row(spark):
    rows = [
        *enumerate(generate_periodic_texts()),
        *[(None, "go " * 12 + "on " * 12)] * 2,
    ]
    expected = [
        build_expected_report(doc_id, split_exact_words(text)) for doc_id, text in rows
    ]
    assert_rows(report_runs(create_documents_df(spark, rows)), expected)


def test_collapses_long_run_to_one_period_without_shuffle(spark):
    text_expr = "concat('Once:\n', repeat('round and about ', 40000), '\nthe end')"
    result_df = collapse_runs(
        spark.range(1).selectExpr("id AS doc_id", f"{text_expr} AS text")
    )
    assert result_df.first()[3:] == (
        [(1, 120_000, 3)],
        "Once:\nround and about \nthe end",
    )
    assert "Exchange" not in get_final_plan(
        result_df.where("doc_id = 0").select("n_words")
    )


def test_handles_empty_input_and_rejects_min_length_of_one(spark):
    assert_rows(report_runs(create_documents_df(spark, [])), [])
    with pytest.raises(ValueError, match="two words"):
        collapse_runs(create_documents_df(spark, []), least_length=1)
