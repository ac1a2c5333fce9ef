"""Validate and repair the state history, and reconcile it with the work items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.functions.clock import round_to_second, seconds_between
from starspan.functions.rows import first_matching_label
from starspan.operators.screening import top_row_per_key
from starspan.operators.updates import update_from
from starspan.plans.extracts import Extracts
from starspan.plans.tracker import FINISHED, ITEM_KEY, STAYS, items, latest_stays, stays
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.scratch import resolve_output_dir
from starspan.sources.tables import write_table


def check_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stays whose reported interval is reversed or unclosed, or causes an overlap or gap.

    The merge handles all of these silently; this check shows how often they occur in the source.
    """
    start = F.col("start_ts")
    end = F.col("reported_end_ts")
    next_start = F.col("next_start_ts")
    rules = {
        "reversed": end < start,
        "unclosed": end.isNull() & next_start.isNotNull(),
        "overlap": end > next_start,
        "gap": end < next_start,
    }
    expected_end = F.when(end < start, start).otherwise(next_start)
    return (
        stays(Extracts.in_folder(spark, data_dir))
        .select(
            *STAYS.grain,
            first_matching_label(rules).alias("finding"),
            end,
            next_start,
            F.abs(seconds_between(end, expected_end)).alias("off_by_seconds"),
        )
        .dropna(subset="finding")
    )


def reconcile_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items whose extract and history disagree on completion status or time."""
    raw = Extracts.in_folder(spark, data_dir)
    completed_date = F.col("completed_date")
    is_finished = F.col("last_status_id").isin(*FINISHED)
    rules = {
        "no_history": F.isnull("last_start_ts"),
        "no_item": F.isnull(BATCH_COLUMN),
        "completion_missing": is_finished & completed_date.isNull(),
        "not_finished": ~is_finished & completed_date.isNotNull(),
        "time_differs": round_to_second(completed_date) != F.col("last_start_ts"),
    }
    return (
        items(raw)
        .join(latest_stays(raw), [*ITEM_KEY], "full")
        .withColumn("finding", first_matching_label(rules))
        .dropna(subset="finding")
        .select(*ITEM_KEY, "finding", completed_date, "last_status_id", "last_start_ts")
    )


def update_from_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the items, backfilling null completion times where the latest status is finished."""
    raw = Extracts.in_folder(spark, data_dir)
    items_df = items(raw).select(
        *ITEM_KEY,
        "assigned_to",
        "target_date",
        "completed_date",
        F.lit(False).alias("was_updated"),
    )
    repaired_df = update_from(
        items_df,
        latest_stays(raw).where(F.col("last_status_id").isin(*FINISHED)),
        ITEM_KEY,
        F.isnull("completed_date"),
        {"completed_date": F.col("last_start_ts"), "was_updated": F.lit(True)},
    )
    return write_table(
        repaired_df, f"{resolve_output_dir(spark, output_dir)}/repaired_items"
    )


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate history records, preferring closed rows over open ones, then the most recent."""
    history = Extracts.in_folder(spark, data_dir)["raw_state_history"]
    inverted_ids = (F.bitwise_not(name) for name in ("history_id", "location_id"))
    order_by = ["end_date", BATCH_COLUMN, *inverted_ids, "elapsed_days"]
    deduplicated_df = top_row_per_key(
        history, ["work_item_id", "status_id", "start_date"], order_by
    )
    return deduplicated_df.withColumnRenamed("row_count", "deliveries")
