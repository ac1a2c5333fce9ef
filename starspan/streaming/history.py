"""Streaming writers for state history, which may contain out-of-order and duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starspan.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    floor_timestamp,
)
from starspan.operators.timespan import TimespanSpec
from starspan.plans.fact_load import merge_fact
from starspan.plans.tracker import ITEM_KEY, STAYS
from starspan.sources.layout import Table, id_range_partition_expr, month_partition_expr
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.store import TableStore
from starspan.sources.tables import union_all
from starspan.streaming.upkeep import append_new_keys, build_stream_writer

STATUS_BOARD = Table("status_board", ITEM_KEY, id_range_partition_expr("work_item_id"))
HOURLY_ACTIVITY = Table(
    "hourly_activity",
    ("window_start", "status_id"),
    month_partition_expr("window_start"),
)
BURSTS = Table("bursts", ITEM_KEY, id_range_partition_expr("work_item_id"))

_SEEN_CHANGES = Table(
    "changes",
    (*ITEM_KEY, "status_id", "start_date"),
    month_partition_expr("start_date"),
)
_ITEM_ACTIVITY = Table(
    "item_activity",
    ("window_start", *ITEM_KEY),
    id_range_partition_expr("work_item_id"),
)


def keep_fact(
    source: DataFrame, folder: str, spec: TimespanSpec = STAYS
) -> DataStreamWriter:
    """Maintain a timespan fact table. A late row is inserted and truncates the preceding span."""
    return build_stream_writer(
        source, folder, lambda store, batch_df: merge_fact(store, batch_df, spec)
    )


def keep_status_board(history: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain `STATUS_BOARD`: each item's current status and location, with history statistics.

    Spark holds one state row per item and emits only the items updated by each micro-batch.
    """
    latest = F.max(F.struct("start_date", "history_id", "status_id", "location_id"))
    status_df = (
        history.dropna(subset="start_date")
        .groupBy(*ITEM_KEY)
        .agg(
            latest["status_id"].alias("status_id"),
            latest["location_id"].alias("location_id"),
            latest["start_date"].alias("since_ts"),
            F.min("start_date").alias("first_ts"),
            F.max(BATCH_COLUMN).alias("last_loaded_at"),
            F.count("*").alias("rows_seen"),
        )
    )

    def upsert_batch(store: TableStore, batch_df: DataFrame) -> None:
        store.upsert(STATUS_BOARD, batch_df)

    return build_stream_writer(status_df, folder, upsert_batch, reads_once=True)


def keep_hourly_activity(history: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain `HOURLY_ACTIVITY`: the count of distinct changes into each status per clock hour."""

    def update_hourly_counts(store: TableStore, batch_df: DataFrame) -> None:
        _update_window_counts(
            store,
            HOURLY_ACTIVITY,
            append_new_keys(store, _SEEN_CHANGES, batch_df),
            SECONDS_PER_HOUR,
        )

    return build_stream_writer(
        history.select(*_SEEN_CHANGES.key), folder, update_hourly_counts
    )


def keep_bursts(
    history: DataFrame, folder: str, gap_minutes: int = 30, least_changes: int = 3
) -> DataStreamWriter:
    """Maintain `BURSTS`: sessions in which an item changed status repeatedly within minutes.

    Changes are pre-aggregated into tumbling windows as long as the session gap. All changes in a
    window belong to the same session, so even a hot item has only one row per window to sort.
    """
    gap_seconds = gap_minutes * SECONDS_PER_MINUTE

    def detect_bursts(store: TableStore, batch_df: DataFrame) -> None:
        new_changes = append_new_keys(store, _SEEN_CHANGES, batch_df)
        items = (
            _update_window_counts(store, _ITEM_ACTIVITY, new_changes, gap_seconds)
            .select(*ITEM_KEY)
            .distinct()
        )
        sessions = _sessionize_windows(
            store.beside(_ITEM_ACTIVITY, items).join(items, [*ITEM_KEY]), gap_seconds
        )
        # Bursts only grow or merge, so an item's new bursts always replace all of its old ones.
        store.upsert(BURSTS, sessions.where(F.col("change_count") >= least_changes))

    return build_stream_writer(
        history.select(*_SEEN_CHANGES.key), folder, detect_bursts
    )


def _update_window_counts(
    store: TableStore, table: Table, changes: DataFrame, window_seconds: int
) -> DataFrame:
    """Add new changes to the stored window counts and return only the updated rows."""
    start = F.col("start_date")
    increments = changes.withColumn(
        "window_start", floor_timestamp(start, window_seconds)
    ).select(
        *table.key,
        F.lit(1).alias("change_count"),
        start.alias("first_ts"),
        start.alias("last_ts"),
    )
    if (stored_counts := store.beside(table, increments)) is not None:
        stored_counts = stored_counts.join(
            increments.select(*table.key).distinct(), [*table.key], "semi"
        )
    return store.upsert(
        table, _aggregate_counts(union_all([increments, stored_counts]), table.key)
    )


def _aggregate_counts(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    return counts.groupBy(*key).agg(
        F.sum("change_count").alias("change_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def _sessionize_windows(windows: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each item's windows into sessions where changes are at most ``gap_seconds`` apart."""
    window_spec = Window.partitionBy(*ITEM_KEY).orderBy("window_start")
    idle_time = F.col("first_ts") - F.lag("last_ts").over(window_spec)
    flagged_df = windows.withColumn(
        "begins", idle_time > F.lit(gap_seconds).cast("interval second")
    )
    sessionized_df = flagged_df.withColumn(
        "spell", F.count_if("begins").over(window_spec)
    )
    sessions = _aggregate_counts(sessionized_df, [*ITEM_KEY, "spell"])
    return sessions.select(*ITEM_KEY, "first_ts", "last_ts", "change_count")
