"""Incrementally maintained SLA alerts: one for each item that was overdue in any extract."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.operators.screening import deduplicate_snapshots
from starspan.operators.sieve import Sieve
from starspan.operators.updates import differences
from starspan.plans.consumption import process_pending_batches
from starspan.plans.extracts import Extracts
from starspan.plans.tracker import ITEM_KEY
from starspan.sources.layout import Table, month_partition_expr
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.scratch import resolve_output_dir, staging_area
from starspan.sources.store import TableStore

SLA_ALERTS = Table(
    "sla_alerts", (*ITEM_KEY, "raised_at"), month_partition_expr("raised_at")
)
ITEMS_TABLE = "raw_work_item"


def sla_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when an extract first shows an item overdue, and record when it clears.

    An item is overdue while it is incomplete after its target date. Its alert is cleared by the
    first later extract in which it is not overdue, and is never raised again. An item with
    conflicting rows in an extract is skipped for that extract.
    """
    store = TableStore(spark, resolve_output_dir(spark, output_dir))
    return update_alerts(store, Extracts.in_folder(spark, data_dir)).read(SLA_ALERTS)


def update_alerts(store: TableStore, raw: Extracts) -> TableStore:
    """Update `SLA_ALERTS` from all unprocessed item rows and publish it.

    Late-arriving rows and missed batches give the same result as if they had arrived on time. They
    can therefore raise, re-date, reopen or delete an alert, but only for their own items.
    """
    return process_pending_batches(
        store, raw, [ITEMS_TABLE], _evaluate_alerts, repair=_reevaluate_alerts
    )


def _evaluate_alerts(store: TableStore, raw: Extracts) -> None:
    item_filter = partial(Sieve.of(raw[ITEMS_TABLE], ITEM_KEY).keep, key=ITEM_KEY)
    alerts = store.get(SLA_ALERTS, narrow=item_filter)
    store.upsert(
        SLA_ALERTS,
        _alert_changes(alerts, deduplicate_snapshots(raw[ITEMS_TABLE], ITEM_KEY)),
    )


def _reevaluate_alerts(store: TableStore, raw: Extracts, late: Extracts) -> None:
    """Recompute alerts from the full history of items with late rows, and write the changes."""
    with staging_area(store.spark) as stage:
        item_filter = partial(
            Sieve.of(late[ITEMS_TABLE], ITEM_KEY).saved(stage).keep, key=ITEM_KEY
        )
        alerts = _alert_changes(
            None, deduplicate_snapshots(item_filter(raw[ITEMS_TABLE]), ITEM_KEY)
        )
        changes = differences(
            store.read(SLA_ALERTS, narrow=item_filter), alerts, SLA_ALERTS.key
        )
        store.upsert(SLA_ALERTS, changes.drop("before"))


def _alert_changes(alerts: DataFrame | None, snapshots: DataFrame) -> DataFrame:
    """Return the alerts that snapshots raise or clear, given at most one row per item and batch."""
    days_overdue = F.datediff(BATCH_COLUMN, "target_date").alias("days_over_sla")
    is_overdue = F.coalesce(
        F.isnull("completed_date") & (days_overdue > 0), F.lit(False)
    )
    alert = F.struct(
        F.col(BATCH_COLUMN).alias("raised_at"), "assigned_to", days_overdue
    )
    item_status = snapshots.groupBy(*ITEM_KEY).agg(
        F.min(F.when(is_overdue, alert)).alias("alert"),
        F.collect_list(F.when(~is_overdue, F.col(BATCH_COLUMN))).alias("in_time"),
    )
    cleared_at = F.array_min(
        F.filter("in_time", lambda batch: batch > F.col("alert.raised_at"))
    )
    if alerts is not None:
        stored_values = F.struct("raised_at", "assigned_to", "days_over_sla")
        existing_alert = F.when(F.isnotnull("raised_at"), stored_values)
        item_status = (
            item_status.join(alerts, [*ITEM_KEY], "left")
            .where(F.isnull("cleared_at"))
            .withColumn("alert", F.coalesce(existing_alert, "alert"))
            .where(existing_alert.isNull() | cleared_at.isNotNull())
        )
    return item_status.dropna(subset="alert").select(
        *ITEM_KEY, "alert.*", cleared_at.alias("cleared_at")
    )
