"""Restatements of reported figures caused by late-arriving and amended history.

Each load reports the backlog at the end of the previous day. Instead of rebuilding the stays for
each batch, this module derives the periods in which a load would have counted each item, and in
which status. The cost therefore scales with history size, not history size times batch count.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspan.functions.clock import instant, start_of_day
from starspan.operators.timespan import deliveries
from starspan.plans.extracts import Extracts
from starspan.plans.tracker import ITEM_KEY, STAYS, stays
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.tables import union_all

_COUNT_COLUMNS = ("reported_count", "final_count")


def backlog_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the backlog each load reported with that day's backlog based on the full history."""
    raw = Extracts.in_folder(spark, data_dir)
    reported = _as_reported_periods(raw["raw_state_history"]).withColumn(
        "reported_count", F.lit(1)
    )
    final = stays(raw).select(
        "status_id",
        _next_midnight("start_ts").alias("since"),
        _next_midnight("end_ts").alias("until"),
        F.lit(1).alias("final_count"),
    )
    batches = raw.inventory(["raw_state_history"])
    counts = _sum_counts_by_batch(union_all([reported, final]).fillna(0), batches)
    return counts.where("reported_count > 0 OR final_count > 0").select(
        BATCH_COLUMN,
        "status_id",
        F.date_sub(F.to_date(BATCH_COLUMN), 1).alias("report_date"),
        *_COUNT_COLUMNS,
        (F.col("final_count") - F.col("reported_count")).alias("correction"),
    )


def _next_midnight(timestamp_col: str) -> Column:
    return start_of_day(F.date_add(F.to_date(timestamp_col), 1))


def _as_reported_periods(history: DataFrame) -> DataFrame:
    """Return the periods (``since``, ``until``) in which a load would have counted each item.

    A history record takes effect once it has been loaded and its start day has ended. From each
    effective time, the item is counted under its latest known stay until the midnight after that
    stay ends or the next record takes effect. An item has at most one effective time per day and
    batch.
    """
    effective_from = F.greatest("first_loaded_at", _next_midnight("start_ts"))
    dedup_aggs = (
        F.min("history_id").alias("history_id"),
        F.max("reported_end_ts").alias("reported_end_ts"),
    )
    records = deliveries(history, STAYS).withColumn("bears_from", effective_from)

    item_window = Window.partitionBy(*ITEM_KEY).orderBy("since")
    effective_periods = (
        records.groupBy(*ITEM_KEY, F.col("bears_from").alias("since"))
        .agg(F.max("start_ts").alias("start_ts"))
        .withColumns(
            {
                "start_ts": F.max("start_ts").over(item_window),
                "until": F.lead("since").over(item_window),
            }
        )
    )
    stay_versions = records.groupBy(*STAYS.grain, "bears_from").agg(*dedup_aggs)
    latest_stay = F.max_by(
        F.struct("status_id", "reported_end_ts"), F.struct(*STAYS.order())
    )
    return (
        effective_periods.join(stay_versions, [*ITEM_KEY, "start_ts"])
        .where("bears_from <= since")
        .groupBy(*STAYS.grain, "since", "until")
        .agg(*dedup_aggs)
        .groupBy(*ITEM_KEY, "start_ts", "since", "until")
        .agg(latest_stay.alias("stay"))
        .select(
            "stay.status_id",
            "since",
            F.least("until", _next_midnight("stay.reported_end_ts")).alias("until"),
        )
    )


def _sum_counts_by_batch(periods: DataFrame, batches: Iterable[datetime]) -> DataFrame:
    """Sum counts per status and batch over the periods that contain the batch timestamp."""
    sign = F.when(F.col("bound") == "since", 1).otherwise(-1)
    net_changes = (
        periods.where("until IS NULL OR since < until")
        .unpivot(["status_id", *_COUNT_COLUMNS], ["since", "until"], "bound", "at")
        .dropna(subset="at")
        .groupBy("status_id", "at")
        .agg(*(F.sum(sign * F.col(name)).alias(name) for name in _COUNT_COLUMNS))
    )
    status_window = Window.partitionBy("status_id").orderBy("at")
    running_totals = net_changes.withColumn(
        "until", F.lead("at").over(status_window)
    ).withColumns({name: F.sum(name).over(status_window) for name in _COUNT_COLUMNS})

    def is_in_period(batch: Column) -> Column:
        return (F.col("at") <= batch) & (F.isnull("until") | (batch < F.col("until")))

    all_batches = F.array(*map(instant, batches)).cast("array<timestamp_ntz>")
    return running_totals.withColumn(
        BATCH_COLUMN, F.explode(F.filter(all_batches, is_in_period))
    )
