"""Deduplication and conflict detection for source extracts.

Deduplication uses aggregations, so duplicates and hot keys are reduced before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starspan.functions.rows import (
    all_not_null,
    any_of,
    fingerprint,
    first_matching_label,
    quoted,
)
from starspan.operators.sieve import Sieve
from starspan.operators.skew import HotKeys, lookup
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.scratch import cut_lineage


def flag_conflicts(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per batch and non-null key, with ``is_conflict`` true if its rows differ.

    The other columns are null on conflict. Rows are compared by a 64-bit fingerprint, so text
    columns that the caller does not select are never shuffled. Only rows with the same key and
    batch are compared; a hash collision hides a conflict with probability 2^-64.
    """
    value_cols = [
        quoted(name) for name in rows.columns if name not in (*key, BATCH_COLUMN)
    ]
    is_conflict = "min(_content) != max(_content)"
    return (
        rows.where(all_not_null(key))
        .withColumn("_content", fingerprint(rows))
        .groupBy(*key, BATCH_COLUMN)
        .agg(
            *(
                F.expr(f"if({is_conflict}, NULL, first({name})) AS {name}")
                for name in value_cols
            ),
            F.expr(f"{is_conflict} AS is_conflict"),
        )
    )


def deduplicate_snapshots(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per key and batch, dropping null keys and conflicting rows."""
    return flag_conflicts(rows, key).where(~F.col("is_conflict")).drop("is_conflict")


def get_rejected_rows(
    rows: DataFrame,
    key: Sequence[str],
    reject_rules: dict[str, Column] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return rows with a null key, a conflict or a matching reject rule, with their ``reason``.

    Only rows that pass a Bloom filter of the conflicting keys are shuffled in full for the join.
    """
    join_key = [*key, BATCH_COLUMN]
    reject_rules = reject_rules or {}
    has_null_key = ~all_not_null(key)
    # Checkpoint the conflicts: the filter and join both read them, and finding them shuffles every key.
    conflicts = cut_lineage(
        flag_conflicts(rows, key).where("is_conflict").select(*join_key, "is_conflict")
    )
    reasons = {
        "null_key": has_null_key,
        "conflicting_rows": F.col("is_conflict"),
        **reject_rules,
    }
    bloom_filter = Sieve.of(conflicts, join_key)
    hot = HotKeys.of(rows, *key) if hot is None else hot
    other_rejects = bloom_filter.drop(
        rows.where(any_of([has_null_key, *reject_rules.values()])), join_key
    )
    return (
        lookup(bloom_filter.keep(rows, join_key), conflicts, join_key, hot=hot)
        .unionByName(other_rejects, allowMissingColumns=True)
        .select(*rows.columns, first_matching_label(reasons).alias("reason"))
        .dropna(subset="reason")
    )


def top_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return each key's highest row by ``order`` (nulls lowest), with the key's ``row_count``."""
    value_cols = [name for name in rows.columns if name not in key]
    top_row = F.max_by(F.struct(*value_cols), F.struct(*order))
    grouped = rows.groupBy(*key).agg(
        top_row.alias("_best"), F.count("*").alias("row_count")
    )
    return grouped.select(*key, "_best.*", "row_count")


def latest_snapshots(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest non-conflicting snapshot for each key."""
    aggs = (
        F.max_by(name, BATCH_COLUMN).alias(name)
        for name in rows.columns
        if name not in key
    )
    return deduplicate_snapshots(rows, key).groupBy(*key).agg(*aggs)


def earliest_snapshots(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the earliest non-conflicting snapshot for each key."""
    aggs = (
        F.min_by(name, BATCH_COLUMN).alias(name)
        for name in rows.columns
        if name not in key
    )
    return deduplicate_snapshots(rows, key).groupBy(*key).agg(*aggs)


def snapshot_periods(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate snapshots and add the key's previous and next batch, or null if there is none.

    A key has at most one snapshot per batch, so its window stays small regardless of duplicates.
    """
    window = Window.partitionBy(*key).orderBy(BATCH_COLUMN)
    return deduplicate_snapshots(rows, key).withColumns(
        {
            "previous_loaded_at": F.lag(BATCH_COLUMN).over(window),
            "next_loaded_at": F.lead(BATCH_COLUMN).over(window),
        }
    )
