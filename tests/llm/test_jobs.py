"""Test the corpus jobs with production settings against pure-Python references on sample data."""

import os
import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
from tokenizers import Tokenizer

from starspan.cli import main
from starspan.jobs import get_module_jobs
from starspan.llm import jobs
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_ngram_lm import ReferenceNgramModel
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.llm.test_token_alignment import reference_token_alignment
from tests.llm.test_window_dedup import reference_window_dedup
from tests.support import assert_rows, run_sql


def similar_documents(documents, _):
    return brute_force_jaccard_join(documents, 4, 85)


def repeated_passages(documents, _):
    for doc_id, (size, spans, deduped_bytes) in reference_substring_dedup(
        documents, 100
    ).items():
        yield doc_id, size, size - len(deduped_bytes), len(spans), sha256(
            deduped_bytes
        ).hexdigest()


def contaminated_documents(documents, benchmark_items):
    matches = list(brute_force_contamination(documents, benchmark_items, 80))
    assert matches
    for doc_id, _ in documents:
        similarities = [
            similarity
            for matched_doc_id, _, similarity in matches
            if matched_doc_id == doc_id
        ]
        yield doc_id, bool(similarities), len(similarities), max(
            similarities, default=0.0
        )


def token_index(documents, _):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_NAME)
    )
    encoded = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for _, text in documents
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    for (doc_id, _), offset, token_ids in zip(documents, offsets, encoded):
        yield doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4"))


def document_scores(documents, _):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in documents
    }
    model = ReferenceNgramModel(
        [text for doc_id, text in documents if not held_out[doc_id]], 1
    )
    for doc_id, text in documents:
        *metrics, _ = model.score(text, np.ones((128, 2)))
        yield doc_id, held_out[doc_id], *metrics


def tokenizer_agreement(documents, _):
    for doc_id, groups, *scores in reference_token_alignment(documents):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        yield doc_id, *token_counts, len(groups), *scores, serialized and sha256(
            serialized.encode()
        ).hexdigest()


def repeated_windows(documents, _):
    for doc_id, size, removed_count, _, deduped_words in reference_window_dedup(
        documents, 20
    ):
        yield doc_id, size, removed_count, sha256(
            " ".join(deduped_words).encode()
        ).hexdigest()


def test_cli_jobs_match_reference_implementations(
    spark, sample_dir, tmp_path, for_each
):
    sources = ("doc_id, text FROM documents", "item_id, text FROM benchmark")
    tables = (run_sql(f"SELECT {source}", sample_dir) for source in sources)
    tables = [sorted(tuple(row.values()) for row in rows) for rows in tables]

    @for_each(sorted(get_module_jobs(jobs).keys() & globals().keys()))
    def _(job_name):
        main(
            [job_name, sample_dir, "--save-to", f"{tmp_path}/{job_name}"],
            get_module_jobs(jobs),
        )
        actual, expected = spark.read.parquet(f"{tmp_path}/{job_name}"), list(
            globals()[job_name](*tables)
        )
        assert_rows(actual.select(actual.columns[: len(expected[0])]), expected)
