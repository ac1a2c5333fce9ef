"""Tests for token alignment against whole-text encoding, and for fragment monoid laws."""

import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starspan.llm import tokenization
from starspan.llm.jobs import PIECE_MODEL_NAME, TOKENIZER_NAME
from starspan.llm.token_alignment import (
    ALIGNMENT_COLUMNS,
    Fragment,
    TokenizerPair,
    align_tokens,
    merge_fragments,
    groups_digest,
    score_links,
)
from starspan.sources.scratch import cut_lineage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    create_documents_df,
)
from tests.llm.test_token_files import EDGE_CASE_FRAGMENTS
from tests.support import assert_rows

TEXT_FRAGMENTS = [*EDGE_CASE_FRAGMENTS, "▁", "\r", ");", "<s>", "<0x41>", "ﬁ"]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def libraries():
    a_tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_NAME))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL_NAME)
    )


def compute_groups_and_links(text):
    a_tokenizer, b_tokenizer = libraries()
    encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, map(b_tokenizer.id_to_piece, b_ids))
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [], []
    token_spans = [
        [*zip(ids, pairwise(accumulate(map(len, pieces), initial=0)))]
        for ids, pieces in ((encoding.ids, encoding.tokens), (b_ids, b_bytes))
    ]
    shared_boundaries = sorted(
        set.intersection(*({end for _, (_, end) in spans} for spans in token_spans))
    )
    groups = [([], []) for _ in shared_boundaries]
    for tokenizer_index, spans in enumerate(token_spans):
        for token, group_index in zip(
            spans, np.searchsorted(shared_boundaries, [end for _, (_, end) in spans])
        ):
            groups[group_index][tokenizer_index].append(token)
    links = [
        (a_id, b_id)
        for a_tokens, b_tokens in groups
        for a_id, (a_start, a_end) in a_tokens
        for b_id, (b_start, b_end) in b_tokens
        if a_start < b_end and b_start < a_end
    ]
    return [
        tuple([token_id for token_id, _ in spans] for spans in group)
        for group in groups
    ], links


def reference_token_alignment(documents):
    """Yield each document's ID, groups, link count, best-link count and sum of link frequencies."""
    aligned = [(doc_id, *compute_groups_and_links(text)) for doc_id, text in documents]
    counts = Counter(link for *_, links in aligned for link in links)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, groups, links in aligned:
        n_best = sum(counts[link] == max_counts[link[1]] for link in links)
        yield doc_id, groups, len(links), n_best, sum(counts[link] for link in links)


def unpack_token_groups(row):
    a_ids, b_ids, *group_sizes = (
        np.frombuffer(row[name], "<u4").tolist() for name in ALIGNMENT_COLUMNS
    )
    bounds = (pairwise(accumulate(sizes, initial=0)) for sizes in group_sizes)
    assert [*map(sum, group_sizes)] == [len(a_ids), len(b_ids)]
    return [(a_ids[slice(*a)], b_ids[slice(*b)]) for a, b in zip(*bounds, strict=True)]


@pytest.fixture(scope="module")
def tokenizers(spark):
    return TokenizerPair(
        spark, get_tokenizer_path(TOKENIZER_NAME), get_tokenizer_path(PIECE_MODEL_NAME)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(23)
    prose = " ".join(generate_random_words(rng, 60, "etaoinshé"))
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=size)) for size in range(30)
    ] + EDGE_CASE_TEXTS
    texts += [
        prose,
        f"{prose} ▁",
        f"to {'a' * 700} and {'漢' * 90}",
        "=" * 300 + " " * 200,
    ]
    return [*enumerate(texts), (5, texts[5]), (5, prose), (5, prose)]


def test_shared_piece_cache_matches_both_tokenizers(tokenizers, monkeypatch):
    monkeypatch.setattr(tokenization, "_MOST_REMEMBERED", 50)
    encoder, (a_tokenizer, b_tokenizer) = tokenizers.encoder(), libraries()

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1).map("".join),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        encoded = encoder.encode(pa.array(f" {text}" for text in texts))
        actual = [
            [*map(list, np.split(ids, np.cumsum(counts)[:-1]))]
            for ids, counts in encoded
        ]
        expected_a_ids = [
            a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
            for text in texts
        ]
        assert actual == [expected_a_ids, b_tokenizer.encode(texts)]

    assert_encodings_match()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(0, 3)] * 2), min_size=1),
        min_size=3,
        max_size=3,
    )
)
def test_fragments_form_a_monoid(shapes):
    def build_fragment(size_pairs):
        group_sizes = np.array(size_pairs, np.uint32).T
        return Fragment(
            *(np.arange(sizes.sum(), dtype=np.uint32) for sizes in group_sizes),
            *group_sizes,
        )

    def all_equal(*fragments):
        return (
            len(
                {tuple(field.tobytes() for field in fragment) for fragment in fragments}
            )
            == 1
        )

    x, y, z = map(build_fragment, shapes)
    assert all_equal(
        merge_fragments([merge_fragments([x, y]), z]),
        merge_fragments([x, merge_fragments([y, z])]),
        merge_fragments([x, y, z]),
    )
    assert all_equal(
        x,
        merge_fragments([merge_fragments([]), x]),
        merge_fragments([x, merge_fragments([])]),
    )


def test_groups_are_independent_of_chunk_size_and_fan_in(
    spark, tokenizers, rows, for_each
):
    long_row = (-1, " ".join(generate_random_words(random.Random(24), 12_000)))

    @for_each([(1 << 15, 16), (50, 2), (9, 5), (1, 30)])
    def _(case):
        chunk_bytes, fan_in = case
        input_rows = [*rows, long_row] if chunk_bytes > 50 else rows
        alignments_df = align_tokens(
            create_documents_df(spark, input_rows),
            tokenizers,
            chunk_bytes=chunk_bytes,
            fan_in=fan_in,
        )
        expected = sorted(
            (doc_id, groups)
            for doc_id, groups, *_ in reference_token_alignment(input_rows)
        )
        assert (
            sorted(
                (row.doc_id, unpack_token_groups(row))
                for row in alignments_df.collect()
            )
            == expected
        )


def test_scores_are_independent_of_pair_batch_size(spark, tokenizers, rows, for_each):
    input_rows = [*rows, (None, "no id")]
    alignments_df = cut_lineage(
        align_tokens(create_documents_df(spark, input_rows), tokenizers)
    )
    expected = [
        (doc_id, *scores)
        for doc_id, _, *scores in reference_token_alignment(input_rows)
    ]

    @for_each([1 << 21, 150])
    def _(batch_size):
        assert_rows(
            score_links(alignments_df, tokenizers, pairs_at_once=batch_size), expected
        )


def test_texts_without_tokens_score_zero_and_empty_input_returns_no_rows(
    spark, tokenizers, for_each
):
    @for_each([0, 3])
    def _(n_rows):
        documents_df = create_documents_df(
            spark, [(1, None), (1, ""), (1, "▁")][:n_rows]
        )
        alignments_df = align_tokens(documents_df, tokenizers)
        with_digest_df = cut_lineage(alignments_df).withColumn(
            "digest", groups_digest(tokenizers)
        )
        assert_rows(
            score_links(with_digest_df, tokenizers), [(1, "", 0, 0, 0)] * n_rows
        )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(
            spark,
            get_tokenizer_path("word_bpe_49k.json"),
            get_tokenizer_path(PIECE_MODEL_NAME),
        )
