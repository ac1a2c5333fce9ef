"""SLA reports: item performance against target dates and allowed working time."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspan.defaults import REPORT_DATE, RUN_TIME
from starspan.functions import calendar
from starspan.functions.clock import SECONDS_PER_DAY
from starspan.functions.deadlines import days_over_sla, is_overdue, is_unfinished
from starspan.functions.rows import first_matching_label
from starspan.operators.periods import clipped, closing_days, overnight
from starspan.plans.extracts import Extracts
from starspan.plans.tracker import FINISHED, ITEM_KEY, PAUSED, dated_items, items, stays

# Inclusive (min, max) age in days for each band; the last band has no upper bound.
AGE_BANDS = {"0-6": (0, 6), "7-29": (7, 29), "30-89": (30, 89), "90+": (90, None)}

_FINANCIAL_PERIOD = ("financial_year", "financial_quarter", "financial_month")


def sla_overdue(
    spark: SparkSession, data_dir: str, through: date = REPORT_DATE
) -> DataFrame:
    """Report whether each item was overdue at the end of each day, and by how many days."""
    raw = Extracts.in_folder(spark, data_dir)
    with_deadlines = overnight(stays(raw), through).join(
        dated_items(raw), [*ITEM_KEY], "left"
    )
    sla_dates = (F.col("report_date"), F.col("target_date"), F.col("completed_date"))
    return closing_days(with_deadlines, through).select(
        *ITEM_KEY,
        "report_date",
        "status_id",
        days_over_sla(*sla_dates).alias("days_over_sla"),
        is_overdue(*sla_dates).alias("is_overdue"),
    )


def sla_working_clock(
    spark: SparkSession, data_dir: str, cutoff: datetime = RUN_TIME
) -> DataFrame:
    """Compare each item's active time with its SLA, excluding pauses, weekends and holidays."""
    raw = Extracts.in_folder(spark, data_dir)
    working_seconds = calendar.working_seconds(F.col("start_ts"), F.col("end_ts"))
    is_paused = F.col("status_id").isin(*PAUSED)
    durations = (
        clipped(stays(raw), cutoff)
        .where(~F.col("status_id").isin(*FINISHED))
        .withColumn("seconds", working_seconds)
        .groupBy(*ITEM_KEY)
        .agg(
            F.sum(F.when(~is_paused, F.col("seconds"))).alias("active_seconds"),
            F.sum(F.when(is_paused, F.col("seconds"))).alias("paused_seconds"),
        )
    )
    sla_seconds = F.col("sla").cast("long") * SECONDS_PER_DAY
    return (
        items(raw)
        .join(durations, [*ITEM_KEY], "left")
        .select(
            *ITEM_KEY,
            "active_seconds",
            "paused_seconds",
            sla_seconds.alias("allowed_seconds"),
        )
        .fillna(0, ["active_seconds", "paused_seconds"])
        .withColumn("is_breached", F.col("active_seconds") > F.col("allowed_seconds"))
    )


def sla_fiscal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-time completion per financial month, quarter and year, and overall."""
    completed = F.col("completed_date")
    days_late = F.greatest(F.datediff(completed, "target_date"), F.lit(0))
    monthly_totals = (
        dated_items(Extracts.in_folder(spark, data_dir))
        .dropna(subset=["completed_date", "target_date"])
        .groupBy(
            calendar.financial_year(completed).alias("financial_year"),
            calendar.financial_quarter(completed).alias("financial_quarter"),
            calendar.financial_month(completed).alias("financial_month"),
        )
        .agg(
            F.count("*").alias("completed_items"),
            F.count_if(days_late > 0).alias("late_items"),
            F.sum(days_late).alias("days_over_sla"),
        )
    )
    sums = [
        F.sum(name).alias(name)
        for name in monthly_totals.columns
        if name not in _FINANCIAL_PERIOD
    ]
    rollup_levels = {
        "month": F.isnotnull("financial_month"),
        "quarter": F.isnotnull("financial_quarter"),
        "year": F.isnotnull("financial_year"),
        "total": F.lit(True),
    }
    return (
        monthly_totals.rollup(*_FINANCIAL_PERIOD)
        .agg(*sums)
        .select(first_matching_label(rollup_levels).alias("rollup_level"), "*")
        .fillna(0, [*_FINANCIAL_PERIOD])
        .withColumn("on_time_share", 1 - F.col("late_items") / F.col("completed_items"))
    )


def backlog_ageing(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count the items open on ``as_of`` by priority and age band, including empty bands."""
    as_of_date = F.lit(as_of)
    completed = F.col("completed_date")
    age = F.datediff(as_of_date, "start_date")
    overdue = is_overdue(as_of_date, F.col("target_date"), completed)

    def aggregate_band(name: str, min_age: int, max_age: int | None) -> Column:
        in_band = age >= min_age if max_age is None else age.between(min_age, max_age)
        return F.struct(
            F.lit(name).alias("age_band"),
            F.count_if(in_band).alias("item_count"),
            F.count_if(in_band & overdue).alias("overdue_count"),
            F.max(F.when(in_band, age)).alias("oldest_days"),
        )

    return (
        dated_items(Extracts.in_folder(spark, data_dir))
        .where((age >= 0) & is_unfinished(as_of_date, completed))
        .groupBy("priority_id")
        .agg(
            F.array(
                *(aggregate_band(name, *bounds) for name, bounds in AGE_BANDS.items())
            ).alias("bands")
        )
        .select("priority_id", F.inline("bands"))
    )


def overdue_page(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    offset: int = 10,
    limit: int = 50,
) -> DataFrame:
    """Return one page of overdue items, ordered by days overdue, then priority, both descending."""
    sla_dates = (F.lit(as_of), F.col("target_date"), F.col("completed_date"))
    sort_order = (F.desc("days_over_sla"), F.desc("priority_id"), *ITEM_KEY)
    page = (
        dated_items(Extracts.in_folder(spark, data_dir))
        .where(is_overdue(*sla_dates))
        .withColumn("days_over_sla", days_over_sla(*sla_dates))
        .select(*ITEM_KEY, "days_over_sla", "priority_id", "assigned_to")
        .orderBy(*sort_order)
        .offset(offset)
        .limit(limit)
    )
    position = F.row_number().over(Window.orderBy(*sort_order)).cast("long") + offset
    return page.select(position.alias("list_position"), "*")
