"""Per-stage and end-to-end tests for the corpus pipeline on synthetic data."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from corpus_pipeline import STAGES, run
from starspan.llm.jobs import SCHEMAS
from starspan.sources.tables import create_literal_df, write_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    with_conflicting_columns,
)
from tests.llm.test_mixing import compute_sampling_hash


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a directory with 40 clean documents (IDs 0-39) and synthetic bad records (IDs 100+)."""
    rng = random.Random(13)
    alphabets = {"en": "abcdefg", "fr": "efghijk"}

    def generate_text(lang, n_words=80):
        return " ".join(generate_random_words(rng, n_words, alphabets[lang]))

    benchmark_text = generate_text("en", 20)
    rows = [
        (doc_id, generate_text(lang), lang)
        for doc_id, lang in enumerate(["en", "fr"] * 20)
    ]
    rows[5] = (*rows[5][:2], None)
    rows += [(100, None, "en"), (101, "12 34", "fr"), (102, "漢字 かな", None)]
    rows += [(110, rows[0][1], "en"), (111, f"{rows[1][1]} fig", "fr"), rows[2]]
    rows += [
        (120, f"{generate_text('en')} {benchmark_text} {generate_text('en')}", "en")
    ]
    rows = [
        (*row, rng.choice(["src0", "src12", None]), len(row[1] or "")) for row in rows
    ]

    data_dir = tmp_path_factory.mktemp("corpus")
    for name, table_rows in {
        "documents": rows,
        "benchmark": [(0, benchmark_text)],
    }.items():
        create_literal_df(spark, table_rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, planted, tmp_path, for_each):
    documents_df = with_conflicting_columns(
        spark.read.parquet(f"{planted}/documents.parquet")
    )
    results = {}

    @for_each(["stages", "empty", "run"])
    def _(case):
        if case == "run":
            results[case] = run(spark, planted).collect()
            return
        stage_df = documents_df.limit(0) if case == "empty" else documents_df
        for name, stage in STAGES:
            assert stage_df.dtypes == documents_df.dtypes
            stage_df = write_table(
                stage(spark, stage_df, planted), f"{tmp_path}/{case}/{name}"
            )
            results[case, name] = stage_df.collect()

    def get_doc_ids(stage_name):
        return sorted(row.doc_id for row in results["stages", stage_name])

    clean_ids = list(range(40))
    assert get_doc_ids("language_id") == sorted([*clean_ids, 2, 110, 111, 120])
    assert get_doc_ids("jaccard_join") == [*clean_ids, 120]
    assert get_doc_ids("decontamination") == clean_ids
    assert {
        row.lang for row in results["stages", "decontamination"] if row.doc_id % 2
    } == {"fr"}
    assert {row.score for row in results["stages", "mixing"]} == {"mine"}
    n_english = sum(doc_id % 2 == 0 for doc_id in get_doc_ids("mixing"))
    assert n_english > 1.5 * (len(get_doc_ids("mixing")) - n_english) > 0

    index_rows = sorted(results["stages", "token_files"], key=lambda row: row.start)
    epoch_counts = Counter(row[:2] for row in results["stages", "mixing"])
    sort_keys = [
        (epoch, compute_sampling_hash(*row, epoch), row[0])
        for row in epoch_counts
        for epoch in range(epoch_counts[row])
    ]
    assert max(epoch_counts.values()) == 2
    assert [row.doc_id for row in index_rows] == [
        doc_id for *_, doc_id in sorted(sort_keys)
    ]
    assert [row.start for row in index_rows] == [
        0,
        *accumulate(row.n_tokens for row in index_rows),
    ][:-1]
    assert sorted(results["run"]) == sorted(index_rows)
    assert all(results["empty", name] == [] for name, _ in STAGES)


def test_each_stage_handles_nulls_duplicates_and_long_texts(spark, planted, for_each):
    long_text = " ".join(generate_random_words(random.Random(14), 50_000))
    rows = [
        (doc_id, text, "en", None, None)
        for doc_id, text in enumerate([long_text, *EDGE_CASE_TEXTS])
    ]
    rows += [rows[0], (None, "no id", None, None, None), (None,) * 5]
    documents_df = with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMAS["documents"])
    )
    # Six texts contain no letters, and one row is a duplicate.
    expected_counts = {
        "language_id": 7,
        "jaccard_join": 12,
        "decontamination": 13,
        "token_files": 13,
    }

    @for_each(dict(STAGES))
    def _(stage_name):
        result = dict(STAGES)[stage_name](spark, documents_df, planted).collect()
        if stage_name == "mixing":
            assert all(row.text.strip() for row in result)
            assert [row.doc_id for row in result].count(0) == 2
        else:
            assert len(result) == expected_counts[stage_name]
