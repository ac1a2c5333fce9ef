"""Validate the raw tables against their declared column and key constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.operators.constraints import (
    find_conflicting_keys,
    find_duplicate_keys,
    count_rule_violations,
)
from starspan.plans.dimensions import DIMENSIONS
from starspan.plans.extracts import Extracts
from starspan.plans.rules import COLUMN_RULES, FOREIGN_KEYS
from starspan.sources.schemas import BATCH_COLUMN, RAW_KEYS
from starspan.sources.tables import union_with_label


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule: missing values, overlong strings and out-of-range numbers."""
    raw = Extracts.in_folder(spark, data_dir)
    violations = {
        table: count_rule_violations(raw[table], rules)
        for table, rules in COLUMN_RULES.items()
    }
    return union_with_label("table_name", violations)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys within each batch. One distinct row means harmless exact duplicates."""
    raw = Extracts.in_folder(spark, data_dir)
    duplicates = {
        table: find_duplicate_keys(
            _read_with_key_alias("key_value", raw, table), [BATCH_COLUMN, "key_value"]
        )
        for table in RAW_KEYS
    }
    return union_with_label("table_name", duplicates)


def check_merge_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the business keys that a dimension merge skips, with their conflicting columns."""
    raw = Extracts.in_folder(spark, data_dir)
    conflicts = {
        table: find_conflicting_keys(
            _read_with_key_alias("business_key", raw, table),
            [BATCH_COLUMN, "business_key"],
        )
        for table in (load.source for load in DIMENSIONS)
    }
    return union_with_label("table_name", conflicts)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign-key values whose parent row is missing or arrived in a later batch."""
    raw = Extracts.in_folder(spark, data_dir)
    child_dfs = {
        table: _foreign_key_values(raw, table)
        for table in sorted({key.table for key in FOREIGN_KEYS})
    }
    parent_dfs = {
        table: _read_with_key_alias("missing_value", raw, table).select(
            "missing_value", BATCH_COLUMN
        )
        for table in sorted({key.parent for key in FOREIGN_KEYS})
    }
    parent_key = ["parent", "missing_value"]
    parent_first_seen = (
        union_with_label("parent", parent_dfs)
        .groupBy(*parent_key)
        .agg(F.min(BATCH_COLUMN).alias("parent_loaded_at"))
    )
    return (
        union_with_label("child_table", child_dfs)
        .groupBy("child_table", "child_column", *parent_key, BATCH_COLUMN)
        .count()
        .join(parent_first_seen, parent_key, "left")
        .where(
            F.isnull("parent_loaded_at")
            | (F.col(BATCH_COLUMN) < F.col("parent_loaded_at"))
        )
        .groupBy("child_table", "child_column", *parent_key)
        .agg(
            F.sum("count").alias("orphan_rows"),
            F.min(BATCH_COLUMN).alias("first_loaded_at"),
            F.min("parent_loaded_at").alias("parent_loaded_at"),
        )
        .drop("parent")
    )


def _read_with_key_alias(alias: str, raw: Extracts, table: str) -> DataFrame:
    return raw[table].withColumnRenamed(RAW_KEYS[table], alias)


def _foreign_key_values(raw: Extracts, table: str) -> DataFrame:
    """Unpivot a table's foreign keys into one row per non-null value, in a single scan."""
    fk_structs = (
        F.struct(
            F.lit(key.column).alias("child_column"),
            F.lit(key.parent).alias("parent"),
            F.col(key.column).alias("missing_value"),
        )
        for key in FOREIGN_KEYS
        if key.table == table
    )
    return (
        raw[table]
        .select(F.inline(F.array(*fk_structs)), BATCH_COLUMN)
        .dropna(subset="missing_value")
    )
