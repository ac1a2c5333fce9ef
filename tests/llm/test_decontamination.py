"""Test benchmark matching against a brute-force comparison of every window with every item."""

import random
import re
from collections import Counter

from starspan.llm.decontamination import (
    _join_within_radius,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from starspan.llm.jobs import read_corpus_table
from starspan.sources.tables import create_literal_df
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_random_words,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "item_id long, text string")
    )


def brute_force_contamination(documents, items, percent):
    def get_shingles(text, width):
        return [*zip(*(tokenize(text)[start:] for start in range(width)))]

    def tokenize(text):
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())

    for item_id, item in items:
        width = min(5, len(tokenize(item)))
        item_shingles = Counter(get_shingles(item, width))
        size = item_shingles.total()
        for doc_id, text in documents:
            padded = [None] * size + get_shingles(text, width)
            match_offsets = [
                offset
                for offset, shingle in enumerate(padded)
                if shingle in item_shingles
            ]
            windows = (Counter(padded[start : start + size]) for start in match_offsets)
            overlap = max(
                ((window & item_shingles).total() for window in windows), default=0
            )
            if overlap and 100 * overlap >= percent * (2 * size - overlap):
                yield doc_id, item_id, overlap / (2 * size - overlap)


def test_benchmark_matches_equal_brute_force(spark, for_each):
    rng = random.Random(6)
    items = [
        generate_random_words(rng, size) for size in (2, 5, 6, 14, 30, 30, 59, 150)
    ] + [["ha"] * 20]
    items.append(items[4][:20] + generate_random_words(rng, 15))

    def generate_contaminated_text(item):
        excerpt = apply_random_edits(rng, item, rng.choice([0, 0, 1, 2]))[
            rng.choice([0, 0, 2]) :
        ]
        prefix, suffix = (
            generate_random_words(rng, rng.choice([0, 40])) for _ in range(2)
        )
        return " ".join([*prefix, *excerpt, *suffix])

    texts = [generate_contaminated_text(item) for item in items * 8] + [
        " ".join(generate_random_words(rng, 30_000) + items[3])
    ]
    texts += [
        ", ".join(items[4] + items[5]).upper(),
        "ha " * 12,
        "ha " * 2_000,
        *EDGE_CASE_TEXTS,
    ]
    texts.append(" ".join(apply_random_edits(rng, items[7] * 30, 60)))
    documents = list(enumerate(texts))
    items = list(enumerate([*map(" ".join, items), None, "", "?!"]))

    @for_each([(80, 15), (40, 27)])
    def _(case):
        percent, radius = case
        tables = create_documents_df(spark, documents), benchmark(
            spark, items + items[:4]
        )
        actual = find_benchmark_matches(*tables, percent=percent, radius=radius)
        expected = list(brute_force_contamination(documents, items, percent))
        assert sum(similarity < 1 for *_, similarity in expected) > 5
        assert_rows(actual.select("doc_id", "item_id", "similarity"), expected)


def test_default_radius_has_high_recall_on_edited_sample_items(spark, sample_dir):
    rng = random.Random(7)
    items = read_corpus_table(spark, sample_dir, "benchmark")
    documents, expected = [], set()
    for item in items.collect():
        for num_edits in range(1, 5):
            words = item.text.split()
            words = (
                apply_random_edits(rng, words, 1)
                if num_edits == 1
                else words[num_edits:]
            )
            documents.append(
                (len(documents), " ".join(words + generate_random_words(rng, 9)))
            )
            expected |= {
                match[:2]
                for match in brute_force_contamination(documents[-1:], [item], 80)
            }
    actual = find_benchmark_matches(create_documents_df(spark, documents), items)
    actual = {tuple(row) for row in actual.select("doc_id", "item_id").collect()}
    assert len(actual & expected) >= 0.99 * len(expected) > len(documents) / 2


def test_block_join_finds_exactly_the_fingerprints_within_hamming_radius(spark):
    rng = random.Random(6)
    fingerprint = 0x0123456789ABCDEF
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), 12 + n % 7)) for n in range(500)
    ]
    signed_fingerprints = (
        int.from_bytes((fingerprint ^ mask).to_bytes(8), signed=True)
        for mask in flip_masks
    )
    windows = create_literal_df(
        spark,
        [(0, offset, 9, value) for offset, value in enumerate(signed_fingerprints)],
        "excerpt long, offset long, size long, window_fingerprint long",
    )
    items = create_literal_df(spark, [(9, fingerprint)], "size long, fingerprint long")
    expected = [
        (offset,) for offset, mask in enumerate(flip_masks) if mask.bit_count() <= 15
    ]
    assert_rows(_join_within_radius(windows, items, 15).select("offset"), expected)


def test_contamination_is_checked_per_row_with_duplicate_or_null_ids(spark, for_each):
    item = "What is the capital of Freedonia?"
    leaked_text = "Quiz: what is THE capital of Freedonia"
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (1, "clean"),
        (None, leaked_text),
        (None, "clean"),
        (2, None),
    ]
    tables = create_documents_df(spark, rows), benchmark(spark, [(None, item)])
    passthrough_values = ("mine",) * len(CONFLICTING_COLUMNS)
    expected = {
        flag_contaminated: [
            (doc_id, text == leaked_text, text == leaked_text, text == leaked_text)
            for doc_id, text in rows
        ],
        drop_contaminated: [
            row + passthrough_values for row in rows if row[1] != leaked_text
        ],
        find_benchmark_matches: [(1, None, 1, 1), (None, None, 1, 1)],
    }

    @for_each(expected)
    def _(operator):
        actual = operator(*tables)
        actual = (
            actual.drop("variant") if operator is find_benchmark_matches else actual
        )
        assert Counter(map(tuple, actual.collect())) == Counter(expected[operator])


def test_empty_tables_return_no_matches(spark, for_each):
    rows = ((1, "one two three four five six"),)

    @for_each([(rows, ()), ((), rows)])
    def _(case):
        documents, items = case
        actual = flag_contaminated(
            create_documents_df(spark, documents), benchmark(spark, items)
        )
        assert_rows(actual, [(1, False, 0, 0.0)] * len(documents))
