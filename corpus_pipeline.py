"""Five-stage pipeline from raw documents to token files. Each stage reads the previous output.

A stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
All stages except the last preserve the input columns. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.llm.decontamination import drop_contaminated
from starspan.llm.jaccard_join import drop_near_duplicates
from starspan.llm.jobs import DEFAULT_RECIPE, read_corpus_table, export_tokens
from starspan.llm.language_id import identify_languages, train_language_profiles
from starspan.llm.mixing import Recipe, mix_sources, restore_reading_order
from starspan.sources.scratch import resolve_output_dir, staging_area
from starspan.sources.tables import write_table

MIN_LANGUAGE_SCORE = 0.5
RECIPE_CONF_KEY = "spark.starspan.recipe"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on the labelled documents and drop documents that match no profile.

    Drops texts that are null, contain no letters or use an unknown script. If no document is
    labelled, all rows are dropped. A null ``lang`` is filled with the predicted language.
    Duplicate rows get the same result.
    """
    scored_df = identify_languages(
        _wrap_rows(docs, "text"), train_language_profiles(docs)
    )
    row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    filtered_df = scored_df.where(F.col("score") >= MIN_LANGUAGE_SCORE)
    return filtered_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the first document in each cluster.

    Documents are linked at 80% Jaccard similarity of their 5-word shingles. Rows that share an ID
    are deduplicated to one. Rows with a null ID or no words are not clustered.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a ``benchmark`` item, regardless of document ID."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), width=5, percent=80
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the training mix weights, returning zero or more rows per document.

    Set `RECIPE_CONF_KEY` in the session config to use a custom `Recipe` file. A null language or
    source forms its own group, duplicate rows are sampled together, and texts with no words are
    excluded.
    """
    levels = Recipe.from_file(spark.conf.get(RECIPE_CONF_KEY, DEFAULT_RECIPE)).levels()
    return mix_sources(
        _wrap_rows(docs, "doc_id", "text", "lang", "source"), levels
    ).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token files in the shared directory and return their index.

    Rows follow the seeded order of the mix: a row's second copy belongs to the second epoch, and
    so on. Null text is treated as empty, and rows with a null ID are kept.
    """
    return export_tokens(restore_reading_order(docs), order=["epoch", "draw"])


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet."""
    *transform_stages, (_, export) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with staging_area(spark) as materialize:
        for _, transform in transform_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return write_table(export(spark, docs, sf_dir), resolve_output_dir(spark))


def _wrap_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus a full ``row`` struct that added columns cannot collide with."""
    return docs.select(*input_cols, F.struct("*").alias("row"))
