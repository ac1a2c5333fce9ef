"""Streaming writers for staff and item extracts.

`keep_dimension` and `keep_sla_alerts` ingest each micro-batch through their store's ledger, just
as a batch load would. Batches may therefore arrive out of order or split across micro-batches, and
late rows update only the affected dimension members or alerts. Redelivered rows are a no-op.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starspan.concurrency import run_concurrently
from starspan.operators.skew import HotKeys, lookup
from starspan.plans.alerts import ITEMS_TABLE, update_alerts
from starspan.plans.dimension_load import update_dimensions
from starspan.plans.dimension_merge import DimensionLoad
from starspan.plans.extracts import Extracts
from starspan.plans.tracker import ITEM_KEY
from starspan.sources.layout import Table
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.store import TableStore
from starspan.sources.tables import union_all
from starspan.streaming.upkeep import append_new_keys, build_stream_writer

ASSIGNED_CHANGES = Table("assigned_changes", part_by=BATCH_COLUMN)

_CHANGES = Table(
    "changes", (BATCH_COLUMN, *ITEM_KEY, "start_date", "status_id"), BATCH_COLUMN
)
_ASSIGNEES = Table(
    "holders", (BATCH_COLUMN, *ITEM_KEY, "assigned_to", "priority_id"), BATCH_COLUMN
)


def keep_dimension(
    source: DataFrame, folder: str, load: DimensionLoad
) -> DataStreamWriter:
    """Maintain a single-source dimension. Batches that arrive together are each applied."""

    def merge_batch(store: TableStore, batch_df: DataFrame) -> None:
        update_dimensions(store, Extracts.of(**{load.source: batch_df}), [load])

    return build_stream_writer(source, folder, merge_batch)


def keep_sla_alerts(items: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain `alerts.SLA_ALERTS`: when each item was first reported overdue, and until when."""

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        update_alerts(store, Extracts.of(**{ITEMS_TABLE: batch_df}))

    return build_stream_writer(items, folder, process_batch)


def keep_assigned_changes(
    history: DataFrame, items: DataFrame, folder: str
) -> DataStreamWriter:
    """Maintain `ASSIGNED_CHANGES`: each status change joined to its batch's assignee and priority.

    Either side of the join may arrive arbitrarily late. Both are stored partitioned by batch, and
    each micro-batch appends the matches in which at least one side is new. Unlike Spark's
    stream-stream join, this spreads a hot key over many tasks and does not hold all history in state.
    """
    changes = history.select(*_CHANGES.key)
    assignees = items.select(*_ASSIGNEES.key)

    def join_batch(store: TableStore, batch_df: DataFrame) -> None:
        existing_changes = store.beside(_CHANGES, batch_df)
        existing_assignees = store.beside(_ASSIGNEES, batch_df)
        new_changes, new_assignees = run_concurrently(
            store.spark,
            lambda: append_new_keys(store, _CHANGES, batch_df),
            lambda: append_new_keys(store, _ASSIGNEES, batch_df),
        )
        all_changes = _union_and_flag_new(existing_changes, new_changes, "new_change")
        joined_df = lookup(
            all_changes,
            _union_and_flag_new(existing_assignees, new_assignees, "new_holder"),
            [BATCH_COLUMN, *ITEM_KEY],
            "inner",
            where=F.col("new_change") | F.col("new_holder"),
            hot=HotKeys.of(all_changes, *ITEM_KEY),
        )
        store.append(ASSIGNED_CHANGES, joined_df.drop("new_change", "new_holder"))

    return build_stream_writer(union_all([changes, assignees]), folder, join_batch)


def _union_and_flag_new(
    existing_df: DataFrame | None, new_df: DataFrame, flag_column: str
) -> DataFrame:
    return union_all([existing_df, new_df.withColumn(flag_column, F.lit(True))])
