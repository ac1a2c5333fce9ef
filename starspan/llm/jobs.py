"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.functions.numbers import int_div
from starspan.llm.decontamination import flag_contaminated
from starspan.llm.jaccard_join import jaccard_groups
from starspan.llm.language_id import identify_languages, train_language_profiles
from starspan.llm.line_dedup import (
    extract_host,
    remove_boilerplate,
    extract_visible_text,
)
from starspan.llm.mixing import Recipe, mix_sources
from starspan.llm.ngram_lm import score_documents
from starspan.llm.periodic_runs import collapse_runs
from starspan.llm.spot_signatures import fingerprint_classes
from starspan.llm.substring_dedup import remove_duplicate_substrings
from starspan.llm.tasks import small_batches
from starspan.llm.token_alignment import (
    TokenizerPair,
    align_tokens,
    entry_count,
    groups_digest,
    score_links,
)
from starspan.llm.token_files import read_token_files, write_token_files
from starspan.llm.window_dedup import remove_duplicate_windows
from starspan.llm.words import normalize_whitespace
from starspan.sources.scratch import cut_lineage, resolve_output_dir, staging_area
from starspan.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

TOKENIZER_NAME = "byte_bpe_50k.json"
PIECE_MODEL_NAME = "piece_bpe_32k.model"
END_ID = 2
DEFAULT_RECIPE = str(Path(__file__).with_name("default_recipe.json"))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table using its schema from `SCHEMAS`."""
    return read_table(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a fifth ``held_out`` of training as a test set."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    predictions = identify_languages(
        documents, train_language_profiles(documents.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count at 85% Jaccard similarity of 4-word shingles."""
    return jaccard_groups(
        read_corpus_table(spark, data_dir, "documents"), width=4, percent=85
    )


def training_mix(
    spark: SparkSession, data_dir: str, recipe_file: str = DEFAULT_RECIPE
) -> DataFrame:
    """Build the manifest of a corpus-sized training mix, with one row per document and epoch."""
    recipe = Recipe.from_file(recipe_file)
    mixed = mix_sources(
        read_corpus_table(spark, data_dir, "documents"), recipe.levels()
    )
    return mixed.select(
        "doc_id", recipe.domain(), "lang", "source", "n_tokens", "epoch", "draw"
    )


def fingerprint_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class at 80% Jaccard similarity of spot signatures."""
    return fingerprint_classes(read_corpus_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and maximum similarity."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(*tables)


def token_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as token files, and return the index that `export_tokens` reads back."""
    return export_tokens(
        read_corpus_table(spark, data_dir, "documents"), output_dir, tokenizer_file
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return each document's removal counts and output digest."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's visible text and remove lines repeated across its host."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return remove_boilerplate(
        pages.select(
            "page_id",
            extract_host("url").alias("host"),
            extract_visible_text("html").alias("text"),
        )
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model, with a seventh ``held_out`` of training."""
    scores = score_documents(
        read_corpus_table(spark, data_dir, "documents"), ~_in_fold(2, 7)
    )
    return scores.withColumn("trained", ~F.col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def tokenizer_agreement(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    piece_model: str | None = None,
) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by frequency.

    The files default to `TOKENIZER_NAME` and `PIECE_MODEL_NAME` in ``$TOKENIZER_DIR``.
    """
    tokenizers = TokenizerPair(
        spark,
        tokenizer_file or _get_tokenizer_path(TOKENIZER_NAME),
        piece_model or _get_tokenizer_path(PIECE_MODEL_NAME),
    )
    count_sources = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_sizes"}
    count_cols = {name: entry_count(column) for name, column in count_sources.items()}
    with staging_area(spark) as stage, small_batches(spark):
        alignments = stage(
            align_tokens(read_corpus_table(spark, data_dir, "documents"), tokenizers)
        )
        with_stats = alignments.withColumns(
            count_cols | {"groups_sha256": groups_digest(tokenizers)}
        )
        scored = cut_lineage(stage(score_links(with_stats, tokenizers)))
    return scored.select(
        "doc_id", *count_sources, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows; return each document's removal count and output digest."""
    deduplicated = remove_duplicate_windows(
        read_corpus_table(spark, data_dir, "documents"), width=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _words_digest().alias("kept_sha256")
    )


def report_runs(documents: DataFrame) -> DataFrame:
    """Report each document's count of periodic runs of 12+ words, its longest run and two digests.

    Ties are broken by earliest start, then shortest period. The longest-run columns are null if
    there is no run. One digest covers all runs, as ``start,length,period`` lines, and the other
    covers the words left after collapsing them.
    """
    lengths = F.col("runs.length")
    longest_run = F.get("runs", F.array_position(lengths, F.array_max(lengths)) - 1)
    lines = F.expr(
        "transform(runs, run -> concat_ws(',', run.start, run.length, run.period))"
    )
    serialized_runs = F.array_join(F.array_append(lines, ""), "\n")
    return collapse_runs(documents, least_length=12).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(longest_run[name].alias(name) for name in ("start", "length", "period")),
        int_div(1_000 * longest_run["length"], longest_run["period"]).alias(
            "exponent_milli"
        ),
        F.sha2(serialized_runs, 256).alias("runs_sha256"),
        _words_digest().alias("collapsed_sha256"),
    )


def export_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Write token files and read back each ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    Args:
        output_dir: Defaults to a new subdirectory of the shared directory.
        tokenizer_file: Defaults to `TOKENIZER_NAME` in ``$TOKENIZER_DIR``.
        order: Columns to sort the documents by, with ties broken by id.
    """
    spark = documents.sparkSession
    output_path = resolve_output_dir(spark, output_dir)
    tokenizer_file = tokenizer_file or _get_tokenizer_path(TOKENIZER_NAME)
    write_token_files(documents, output_path, tokenizer_file, END_ID, order)
    exported = read_token_files(spark, output_path)
    return exported.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _get_tokenizer_path(tokenizer_name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)


def _words_digest() -> Column:
    return F.sha2(normalize_whitespace("text"), 256)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold using CRC32. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
