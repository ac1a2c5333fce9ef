"""Detect which batches have landed for each table, without counting rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.plans.extracts import (
    FILE_IDENTITY_SCHEMA,
    Extracts,
    LandedFiles,
    source_file_columns,
)
from starspan.plans.systems import required_tables_by_system
from starspan.sources.layout import Table
from starspan.sources.schemas import BATCH_COLUMN, RAW_TABLES
from starspan.sources.scratch import resolve_output_dir
from starspan.sources.store import TableStore
from starspan.sources.tables import create_literal_df, union_with_label

# Cache of probed files: one row per file and batch, with a null batch if the file contains none.
PROBED_FILES = Table("probed_files")


def source_readiness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether all required tables have landed for each downstream system and batch.

    Reruns with the same ``output_dir`` open only newly landed files.
    """
    raw = Extracts.in_folder(spark, data_dir)
    landed_df = landed_batches(
        raw, TableStore(spark, resolve_output_dir(spark, output_dir))
    )
    batches = landed_df.groupBy(BATCH_COLUMN).agg(
        F.collect_set("table").alias("landed")
    )
    missing_tables = F.sort_array(F.array_except("needed", "landed"))
    is_ready = F.size(missing_tables) == 0
    batches_subquery = batches.agg(
        F.collect_list(F.struct(BATCH_COLUMN, "landed"))
    ).scalar()
    requirements_df = required_tables_by_system(raw).withColumn(
        "batches", batches_subquery
    )
    return requirements_df.select("*", F.inline("batches")).select(
        "system_name",
        BATCH_COLUMN,
        F.size("needed").alias("mapped_tables"),
        (F.size("needed") - F.size(missing_tables)).alias("filled_tables"),
        is_ready.alias("is_ready"),
        F.when(~is_ready, F.array_join(missing_tables, ",")).alias("missing_tables"),
    )


def landed_batches(
    raw: LandedFiles, store: TableStore, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Return each ``table`` and batch that currently has at least one row in the landing area.

    A ``loaded_at=...`` partition identifies its batch, so only its largest file is opened, to check
    that it is not empty. For other files, the batch column is read. Results are cached in the
    store, so later runs do not reopen a file.
    """
    files = raw.files(tables)
    partition_dir = F.regexp_extract("path", rf"^.*/{BATCH_COLUMN}=[^/]+/", 0)
    file_groups = files.groupBy(F.coalesce(F.nullif(partition_dir, F.lit("")), "path"))
    largest_file = F.max_by(F.struct(*files.columns), F.struct("size", "path")).alias(
        "file"
    )
    files_to_probe = file_groups.agg(largest_file).select("file.*")

    probed_df = store.get(PROBED_FILES)
    if probed_df is None:
        probed_df = create_literal_df(
            raw.spark, [], f"{FILE_IDENTITY_SCHEMA}, {BATCH_COLUMN} timestamp_ntz"
        )
    if new_files := files_to_probe.join(probed_df, files.columns, "anti").collect():
        table_dfs = raw.within(new_files).opened({file.table for file in new_files})
        file_batches = union_with_label(
            "table",
            {
                table: table_dfs[table].select(*source_file_columns(), BATCH_COLUMN)
                for table in table_dfs
            },
        )
        new_files_df = create_literal_df(raw.spark, new_files, FILE_IDENTITY_SCHEMA)
        store.append(
            PROBED_FILES,
            new_files_df.join(file_batches.distinct(), files.columns, "left"),
        )
        store.publish()
        probed_df = store.read(PROBED_FILES)
    return (
        probed_df.join(files_to_probe, files.columns, "semi")
        .select("table", BATCH_COLUMN)
        .dropna()
        .distinct()
    )
