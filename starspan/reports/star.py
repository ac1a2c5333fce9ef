"""Reports built on the published star schema rather than on raw extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.defaults import LOOKBACK_TIME
from starspan.operators.periods import DailyAmount, daily_totals, in_force_at, overnight
from starspan.operators.skew import lookup
from starspan.plans.dimensions import STATUS, WORK_ITEM
from starspan.plans.extracts import Extracts
from starspan.plans.fact_load import spans_between
from starspan.plans.star_load import DIM_DATE
from starspan.plans.tracker import ITEM_KEY
from starspan.plans.warehouse import FACT, labelled_stays, last_closed_day, run_load
from starspan.sources.scratch import resolve_output_dir
from starspan.sources.store import TableStore


def warehouse_daily_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the warehouse load and return the daily report of item and overdue counts."""
    extracts = Extracts.in_folder(spark, data_dir)
    return daily_report(run_load(extracts, resolve_output_dir(spark, output_dir)))


def warehouse_state_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = LOOKBACK_TIME,
) -> DataFrame:
    """Run the warehouse load and return each item's state as of the given timestamp."""
    extracts = Extracts.in_folder(spark, data_dir)
    return stays_in_force(
        run_load(extracts, resolve_output_dir(spark, output_dir)), as_of
    )


def daily_report(warehouse: TableStore) -> DataFrame:
    """Return end-of-day item counts, overdue counts and days over SLA by date, office and status.

    The report ends on the last complete day before the latest batch was extracted. Overdue
    measures use the target and completion dates from each item's current dimension version.
    """
    end_date = last_closed_day(warehouse)
    current_items_df = warehouse.read(WORK_ITEM.table).where(F.isnull("valid_to"))
    intervals_df = overnight(warehouse.read(FACT), end_date).join(
        current_items_df, [*ITEM_KEY], "left"
    )

    # Summing the target dates of overdue intervals gives days overdue without exploding by day.
    active = DailyAmount.in_force()
    target_date = F.col("target_date")
    overdue_start = F.when(
        target_date.isNotNull(), F.greatest(active.first, F.date_add(target_date, 1))
    )
    overdue_end = F.least(active.stop, "completed_date")
    measures = {
        "item_count": active,
        "overdue_count": DailyAmount(overdue_start, overdue_end, F.lit(1)),
        "target_sum": DailyAmount(overdue_start, overdue_end, F.unix_date(target_date)),
    }
    days_over_sla = F.col("overdue_count") * F.unix_date("report_date") - F.col(
        "target_sum"
    )

    statuses_df = warehouse.read(STATUS.table).select("status_id", "status_name")
    dates_df = (
        warehouse.read(DIM_DATE)
        .where("date_key > 0")
        .withColumnRenamed("date", "report_date")
    )
    group_cols = ["location_id", "status_id"]
    label_cols = ["status_name", "financial_year", "is_weekend"]
    return (
        daily_totals(intervals_df, group_cols, measures, end_date)
        .where("item_count > 0")
        .withColumn("days_over_sla", days_over_sla)
        .transform(lookup, statuses_df, ["status_id"])
        .join(dates_df, "report_date")
        .select(
            "report_date",
            *group_cols,
            *label_cols,
            "item_count",
            "overdue_count",
            "days_over_sla"
        )
    )


def stays_in_force(warehouse: TableStore, as_of: datetime) -> DataFrame:
    """Return each item's active state interval at a timestamp, joined to its dimension versions.

    Only files whose intervals overlap the timestamp's month are read.
    """
    intervals_df = spans_between(warehouse, FACT, as_of.date(), as_of.date())
    return labelled_stays(warehouse, in_force_at(intervals_df, as_of))
