"""Jobs that maintain a timespan fact directly from its source, without dimension lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.functions.clock import instant
from starspan.functions.rows import first_matching_label
from starspan.operators.scd import new_key_mappings
from starspan.operators.screening import earliest_snapshots, snapshot_periods
from starspan.operators.skew import HotKeys, lookup
from starspan.operators.timespan import TimespanSpec
from starspan.plans.consumption import (
    consume_table_batches,
    order_independent_repair,
    process_pending_batches,
)
from starspan.plans.extracts import Extracts
from starspan.plans.fact_load import apply_changes, fact_changes, fact_table, merge_fact
from starspan.plans.ledger import Received, register_deliveries
from starspan.plans.tracker import ITEM_KEY, STAYS, find_hot_item_keys, stay_starts
from starspan.sources.layout import Table
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.scratch import cut_lineage, resolve_output_dir
from starspan.sources.store import TableStore

# Timespan spec for a plain event log: each event sets a user's state until their next event.
USER_STATES = TimespanSpec(
    entity=("user_id",), state="event_type", start="ts", tiebreak="event_id"
)

FACT_FEED = Table("fact_changes", part_by=BATCH_COLUMN)
STAY_NUMBERS = Table("stay_numbers")

_HISTORY_TABLE = "raw_state_history"


def fact_merge_timespan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each new history batch into the stays fact table and return the table.

    Late-arriving rows for an already merged batch are merged separately.
    """
    store, raw, hot_keys = _ingest_history(spark, data_dir, output_dir)

    def merge_batch(store: TableStore, batch: Extracts) -> None:
        merge_fact(store, batch[_HISTORY_TABLE], STAYS, hot_keys)

    process_pending_batches(
        store,
        raw,
        [_HISTORY_TABLE],
        merge_batch,
        batches_per_load=1,
        repair=order_independent_repair(merge_batch),
    )
    return store.read(fact_table(STAYS)).drop(
        "history_id", "first_loaded_at", "next_start_ts"
    )


def fact_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each new history batch and publish a change feed of new stays and updated end times.

    Consumers that apply the feed in order get the same stays as the fact table. When files arrive
    late, the feed is rewritten from their batch onward.
    """
    store, raw, hot_keys = _ingest_history(spark, data_dir, output_dir)

    def merge_batch(store: TableStore, batch: Extracts) -> None:
        changes_df = cut_lineage(
            fact_changes(store, batch[_HISTORY_TABLE], STAYS, hot_keys)
        )
        apply_changes(store, changes_df, STAYS)
        visible_changes_df = changes_df.where(
            "NOT (old_end_ts <=> end_ts AND was_current <=> is_current)"
        )
        feed_df = visible_changes_df.select(
            instant(max(batch.batches, default=None)).alias(BATCH_COLUMN),
            *STAYS.grain,
            "merge_action",
            "old_end_ts",
            F.col("end_ts").alias("new_end_ts"),
            "was_current",
            "is_current",
        )
        store.append(FACT_FEED, feed_df)

    return process_pending_batches(
        store, raw, [_HISTORY_TABLE], merge_batch, batches_per_load=1
    ).read(FACT_FEED)


def fact_ordered_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign gapless IDs to new stays in item and time order, continuing from the last load."""

    def assign_ids(store: TableStore, batches: Extracts) -> None:
        incoming_df = stay_starts(batches).withColumnRenamed(
            "first_loaded_at", BATCH_COLUMN
        )
        new_ids_df = new_key_mappings(
            store.get(STAY_NUMBERS), incoming_df, [*STAYS.grain], "rn"
        )
        store.append(STAY_NUMBERS, new_ids_df)

    raw = Extracts.in_folder(spark, data_dir)
    store = consume_table_batches(
        raw,
        _HISTORY_TABLE,
        output_dir,
        assign_ids,
        repair=order_independent_repair(assign_ids),
    )
    return store.read(STAY_NUMBERS)


def fact_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List inferred members for items whose history arrived before the item itself.

    An inferred member has only its key until the item arrives, then takes its first row's values.
    """
    raw = Extracts.in_folder(spark, data_dir)
    member_columns = ["resolved_at", "priority_id", "sla", "assigned_to"]
    first_snapshots_df = earliest_snapshots(raw["raw_work_item"], ITEM_KEY)
    return (
        raw[_HISTORY_TABLE]
        .groupBy(*ITEM_KEY, BATCH_COLUMN)
        .count()
        .join(
            first_snapshots_df.withColumnRenamed(BATCH_COLUMN, "resolved_at"),
            [*ITEM_KEY],
            "left",
        )
        .where(F.isnull("resolved_at") | (F.col(BATCH_COLUMN) < F.col("resolved_at")))
        .groupBy(*ITEM_KEY, *member_columns)
        .agg(
            F.min(BATCH_COLUMN).alias("inferred_at"), F.sum("count").alias("early_rows")
        )
        .select(*ITEM_KEY, "inferred_at", *member_columns, "early_rows")
    )


def fact_event_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each stay's assignee and priority as of its start time.

    A regular load attributes a stay to the assignee at load time; this point-in-time join uses
    event time instead. A stay that predates all snapshots of its item uses the earliest one.
    """
    raw = Extracts.in_folder(spark, data_dir)
    start_ts = F.col("start_ts")
    snapshot_ts = F.col(BATCH_COLUMN)
    as_of_condition = (F.isnull("previous_loaded_at") | (snapshot_ts <= start_ts)) & (
        F.isnull("next_loaded_at") | (start_ts < F.col("next_loaded_at"))
    )
    joined_df = lookup(
        stay_starts(raw).select(*STAYS.grain),
        snapshot_periods(raw["raw_work_item"], ITEM_KEY),
        ITEM_KEY,
        where=as_of_condition,
        hot=find_hot_item_keys(raw),
    )
    match_kinds = {
        "unknown": snapshot_ts.isNull(),
        "in_force": snapshot_ts <= start_ts,
        "backfilled": snapshot_ts > start_ts,
    }
    return joined_df.select(
        *STAYS.grain,
        first_matching_label(match_kinds).alias("match_kind"),
        snapshot_ts.alias("snapshot_at"),
        "assigned_to",
        "priority_id",
    )


def _ingest_history(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[TableStore, Received, HotKeys | None]:
    """Return the store, the ingested history and, on a first run, hot keys for all its merges."""
    store = TableStore(spark, resolve_output_dir(spark, output_dir))
    raw = register_deliveries(
        store, Extracts.in_folder(spark, data_dir), [_HISTORY_TABLE]
    )
    return store, raw, None if store.consumed else find_hot_item_keys(raw)
