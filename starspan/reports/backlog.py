"""Point-in-time reports: item state at the end of a day or as of a given timestamp."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspan.defaults import LOOKBACK_TIME, REPORT_DATE, RUN_TIME
from starspan.functions.clock import instant
from starspan.operators import periods
from starspan.operators.screening import latest_snapshots, snapshot_periods
from starspan.operators.skew import lookup
from starspan.operators.timespan import build_spans
from starspan.plans.extracts import Extracts
from starspan.plans.tracker import ITEM_KEY, STAYS, stays
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.scratch import resolve_output_dir
from starspan.sources.tables import write_table

OFFICE_AND_STATUS = ("location_id", "status_id")


def daily_backlog(
    spark: SparkSession, data_dir: str, through: date = REPORT_DATE
) -> DataFrame:
    """Count the items in each status at the end of each day."""
    raw = Extracts.in_folder(spark, data_dir)
    latest_first_order = F.struct(
        instant(date.max) - F.col(BATCH_COLUMN), "description"
    )
    status_name = F.min_by("description", latest_first_order).alias("status_name")
    status_names = raw["raw_status"].groupBy("status_id").agg(status_name)
    return (
        periods.daily_counts(stays(raw), ["status_id"], through)
        .join(status_names, "status_id", "left")
        .select("report_date", "status_id", "status_name", "item_count")
    )


def close_of_play(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: date = REPORT_DATE,
) -> DataFrame:
    """Write end-of-day snapshots of each item's status and office, partitioned by report date."""
    daily_stays = periods.closing_days(
        stays(Extracts.in_folder(spark, data_dir)), through
    )
    days_in_status = F.datediff("report_date", "start_ts").alias("days_in_status")
    snapshot = daily_stays.select(
        *ITEM_KEY, "report_date", "status_id", "location_id", "start_ts", days_in_status
    )
    return write_table(
        snapshot,
        f"{resolve_output_dir(spark, output_dir)}/close_of_play",
        "report_date",
    )


def expand_daily(
    spark: SparkSession, data_dir: str, through: date = REPORT_DATE
) -> DataFrame:
    """Split each stay into one row per calendar day, so time in status can be summed by day."""
    daily_stays = periods.touched_days(
        stays(Extracts.in_folder(spark, data_dir)), through
    )
    return daily_stays.select(
        *STAYS.grain, "report_date", "seconds_in_day", "is_close_of_play"
    )


def state_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = LOOKBACK_TIME
) -> DataFrame:
    """Return each item's status at ``as_of``, with attributes as of the stay's first load."""
    raw = Extracts.in_folder(spark, data_dir)

    def join_as_of_load(
        df: DataFrame, table: str, key: str, *columns: str
    ) -> DataFrame:
        versions = snapshot_periods(raw[table], [key]).select(
            key, *columns, BATCH_COLUMN, "next_loaded_at"
        )
        joined = lookup(
            df, versions, [key], where=_is_latest_as_of(F.col("first_loaded_at"))
        )
        return joined.drop(BATCH_COLUMN, "next_loaded_at")

    statuses = latest_snapshots(raw["raw_status"], ["status_id"]).select(
        "status_id", F.col("description").alias("status_name")
    )
    # Safe to filter early: a stay whose rounded start is after as_of cannot end another before it.
    has_started = F.col("start_date") < instant(as_of + timedelta(seconds=1))
    return (
        periods.in_force_at(
            build_spans(raw["raw_state_history"].where(has_started), STAYS), as_of
        )
        .select(*ITEM_KEY, "status_id", "location_id", "start_ts", "first_loaded_at")
        .transform(
            join_as_of_load,
            "raw_work_item",
            "work_item_id",
            "assigned_to",
            "priority_id",
        )
        .transform(join_as_of_load, "raw_location", "location_id", "office_name")
        .transform(lookup, statuses, ["status_id"])
        .drop("first_loaded_at")
    )


def month_end_snapshot(
    spark: SparkSession, data_dir: str, through: date = REPORT_DATE
) -> DataFrame:
    """Count items per office and status at each month end, with the month-over-month change."""
    daily_counts = periods.daily_totals(
        stays(Extracts.in_folder(spark, data_dir)),
        OFFICE_AND_STATUS,
        {"item_count": periods.DailyAmount.in_force()},
        through,
    )
    month_window = Window.partitionBy(*OFFICE_AND_STATUS).orderBy("month_end")
    return (
        daily_counts.where(F.col("report_date") == F.last_day("report_date"))
        .withColumnRenamed("report_date", "month_end")
        .withColumn("previous_count", F.lag("item_count", 1, 0).over(month_window))
        .withColumn("net_change", F.col("item_count") - F.col("previous_count"))
        .where("item_count > 0 OR previous_count > 0")
    )


def peak_load(
    spark: SparkSession, data_dir: str, cutoff: datetime = RUN_TIME
) -> DataFrame:
    """Return the peak number of concurrent items per office and status, and when it occurred."""
    all_stays = stays(Extracts.in_folder(spark, data_dir))
    return periods.peak_concurrency(all_stays, OFFICE_AND_STATUS, cutoff)


def _is_latest_as_of(batch: Column) -> Column:
    """Return whether a `snapshot_periods` row is the latest version as of ``batch``."""
    is_superseded = F.coalesce(F.col("next_loaded_at") <= batch, F.lit(False))
    return (F.col(BATCH_COLUMN) <= batch) & ~is_superseded
