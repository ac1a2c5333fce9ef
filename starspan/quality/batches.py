"""Batch-level checks: control totals and differences from earlier batches."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspan.functions.rows import first_matching_label
from starspan.operators.skew import lookup
from starspan.plans.extracts import Extracts
from starspan.plans.tracker import ITEM_KEY, find_hot_item_keys
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.scratch import cut_lineage
from starspan.sources.tables import create_literal_df, union_all

_POSTING = ("staff_id", "role_id", "location_id", "manager_id", "end_date")


def batch_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for source reconciliation, and late record counts, per history batch.

    A record is new in the first batch that contains it. It is late if it should have been in the
    previous batch, and out of order if an earlier batch had a later record for the same item.
    """
    raw = Extracts.in_folder(spark, data_dir)
    history = raw["raw_state_history"]
    start = F.col("start_date")
    item_totals = cut_lineage(_item_totals(history))
    batch_totals = item_totals.groupBy(BATCH_COLUMN).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("closed_rows").alias("closed_rows"),
        F.count("*").alias("distinct_items"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.min("min_start").alias("min_start"),
        F.max("max_start").alias("max_start"),
    )
    arrival_counts = (
        history.where(start.isNotNull())
        .groupBy(*ITEM_KEY, "status_id", start)
        .agg(F.min(BATCH_COLUMN).alias(BATCH_COLUMN))
        .transform(
            lookup, item_totals, [*ITEM_KEY, BATCH_COLUMN], hot=find_hot_item_keys(raw)
        )
        .transform(
            lookup, _with_previous_batch(raw, "raw_state_history"), [BATCH_COLUMN]
        )
        .groupBy(BATCH_COLUMN)
        .agg(
            F.count("*").alias("new_records"),
            F.count_if(start <= F.col("previous_batch")).alias("late_records"),
            F.count_if(start < F.col("earlier_max_start")).alias(
                "out_of_order_records"
            ),
        )
    )
    return batch_totals.join(arrival_counts, BATCH_COLUMN, "left").fillna(0)


def extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive full staff snapshots, labelling each posting as added, kept or removed."""
    raw = Extracts.in_folder(spark, data_dir)
    batch_pairs = _with_previous_batch(raw, "raw_employee")
    postings = raw["raw_employee"].select(BATCH_COLUMN, *_POSTING)
    current_df = lookup(postings, batch_pairs, [BATCH_COLUMN], "semi")
    previous_df = postings.withColumnRenamed(BATCH_COLUMN, "previous_batch").transform(
        lookup, batch_pairs, ["previous_batch"], "inner"
    )
    is_current = F.isnull("previous_batch")
    diff_rules = {
        "added": F.bool_and(is_current),
        "kept": F.bool_or(is_current),
        "removed": F.lit(True),
    }
    return (
        union_all([current_df, previous_df])
        .groupBy(BATCH_COLUMN, *_POSTING)
        .agg(first_matching_label(diff_rules).alias("diff_kind"))
        .select(BATCH_COLUMN, "diff_kind", *_POSTING)
    )


def _with_previous_batch(raw: Extracts, table: str) -> DataFrame:
    """Pair each of a table's batches, except the first, with its ``previous_batch``."""
    schema = f"previous_batch timestamp_ntz, {BATCH_COLUMN} timestamp_ntz"
    return create_literal_df(raw.spark, pairwise(raw.inventory([table])), schema)


def _item_totals(history: DataFrame) -> DataFrame:
    """Return control totals per item and batch, with the item's latest start in earlier batches."""
    preceding_window = (
        Window.partitionBy(*ITEM_KEY)
        .orderBy(BATCH_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    occurrences = F.col("count")
    return (
        history.groupBy(*history.columns)
        .count()
        .groupBy(*ITEM_KEY, BATCH_COLUMN)
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(F.when(F.isnull("end_date"), 0).otherwise(occurrences)).alias(
                "closed_rows"
            ),
            F.count("*").alias("distinct_rows"),
            F.min("start_date").alias("min_start"),
            F.max("start_date").alias("max_start"),
        )
        .withColumn("earlier_max_start", F.max("max_start").over(preceding_window))
    )
