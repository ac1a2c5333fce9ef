"""Tests that token files match the tokenizer's output for the full texts."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starspan.llm import tokenization
from starspan.llm.jobs import TOKENIZER_NAME
from starspan.llm.token_files import to_arrow_uri, read_token_files, write_token_files
from starspan.llm.tokenization import JsonVocabulary, TextEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    create_documents_df,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1f\x85\xa0\u2009\u3000\u180e\u0301é×я漢😀1.,?-a'",
    *("  ", "'s", "the", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(
    tokenizer_file, name, monkeypatch
):
    monkeypatch.setattr(tokenization, "_MOST_REMEMBERED", 50)
    definition = tokenizer_file.with_name(name).read_text(encoding="utf-8")
    encoder = TextEncoder(JsonVocabulary(definition))
    tokenizer = Tokenizer.from_str(definition)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1
        )
    )
    def check_encoding(texts):
        [(ids, counts)] = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected

    check_encoding()


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, tokenizer_file, end_id
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(4)
    texts = [
        " ".join(generate_random_words(rng, size)) for size in [*range(40), 20_000]
    ] + EDGE_CASE_TEXTS
    rows = [(None, "no id"), (-9, "twice"), (-9, "twice"), *enumerate(texts)]
    documents_df = create_documents_df(session, rng.sample(rows, len(rows)))
    output_dir = tmp_path / "token files"
    manifest = write_token_files(documents_df, output_dir, tokenizer_file, end_id)
    # Simulate a partial file left by a task on a lost executor.
    (output_dir / "00000000-lost.tokens").write_bytes(b"half a fi")

    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    token_stream, expected = [], []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    assert [
        *map(tuple, read_token_files(spark, output_dir).orderBy("start").collect())
    ] == expected

    assert len(manifest["shards"]) > 1
    assert np.dtype(manifest["dtype"]).itemsize == (2 if end_id == 2 else 4)
    for shard in manifest["shards"]:
        shard_tokens = np.memmap(
            output_dir / f"{shard['name']}.tokens", manifest["dtype"], "r"
        )
        assert (
            shard_tokens.tolist()
            == token_stream[shard["base"] : shard["base"] + shard["tokens"]]
        )


def test_custom_sort_order_takes_precedence_over_doc_id(
    spark, tmp_path, tokenizer_file
):
    rows = [(3, "a"), (None, "b"), (1, "b"), (0, "c")]
    write_token_files(
        create_documents_df(spark, rows), tmp_path, tokenizer_file, 2, order=["text"]
    )
    stored_rows = read_token_files(spark, tmp_path).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [3, None, 1, 0]


def test_object_store_uris_are_rewritten_for_pyarrow():
    # These URIs are placeholders.
    assert to_arrow_uri("s3a://bucket/a:b") == "s3://bucket/a:b"
    assert to_arrow_uri("hdfs://host:8020/tokens") == "hdfs://host:8020/tokens"


def test_duplicate_rows_are_distributed_across_shards(spark, tmp_path, tokenizer_file):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    documents_df = create_documents_df(session, [(1, "again")] * 90)
    manifest = write_token_files(documents_df, tmp_path, tokenizer_file, 2)
    assert max(shard["documents"] for shard in manifest["shards"]) < 45
    stored_rows = read_token_files(spark, tmp_path).orderBy("start").collect()
    assert [row.start for row in stored_rows] == list(range(0, 180, 2))
    assert len({row.ids for row in stored_rows}) == 1


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(
    spark, tmp_path, tokenizer_file
):
    assert (
        write_token_files(create_documents_df(spark, []), tmp_path, tokenizer_file, 2)[
            "shards"
        ]
        == []
    )
    assert read_token_files(spark, tmp_path).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, []), tmp_path, tokenizer_file, 2)
