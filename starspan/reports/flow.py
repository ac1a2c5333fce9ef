"""Reports on work item arrivals, throughput and activity over time."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspan.defaults import REPORT_DATE
from starspan.functions.calendar import UNKNOWN_KEY, date_key, time_key, week_start
from starspan.functions.deadlines import is_unfinished
from starspan.operators.calendars import (
    date_dimension,
    time_dimension,
    with_unknown_member,
)
from starspan.operators.skew import lookup
from starspan.plans.extracts import Extracts
from starspan.plans.tracker import ITEM_KEY, dated_items, stay_starts, stays
from starspan.sources.scratch import cut_lineage

_ACTIVITY_COLUMNS = ["stays_begun", "stays_ended"]


def weekly_flow(
    spark: SparkSession, data_dir: str, through: date = REPORT_DATE
) -> DataFrame:
    """Count items opened and completed per priority and full week, with the running backlog."""
    current_week = week_start(F.lit(through + timedelta(days=1)))
    start = F.col("start_date")
    completed = F.col("completed_date")
    week = F.col("week")
    events = (
        dated_items(Extracts.in_folder(spark, data_dir))
        .where(start.isNotNull())
        .withColumn(
            "completed_date", F.when(completed < start, start).otherwise(completed)
        )
        .unpivot("priority_id", ["start_date", "completed_date"], "event", "day")
        .where(F.col("day") < current_week)
    )
    active_weeks = events.groupBy(
        "priority_id", week_start(F.col("day")).alias("week")
    ).agg(
        F.count_if(F.col("event") == "start_date").alias("opened"),
        F.count_if(F.col("event") == "completed_date").alias("completed"),
    )

    priority_window = Window.partitionBy("priority_id")
    next_active_week = F.coalesce(
        F.lead(week).over(priority_window.orderBy(week)), current_week
    )
    week_range = F.sequence(
        week, F.date_sub("next_busy_week", 7), F.expr("INTERVAL 7 DAYS")
    )
    is_active = (F.col("week_start") == week).cast("long")
    all_weeks = (
        active_weeks.withColumn("next_busy_week", next_active_week)
        .withColumn("week_start", F.explode(week_range))
        .withColumns(
            {name: F.col(name) * is_active for name in ("opened", "completed")}
        )
    )
    week_window = priority_window.orderBy("week_start")
    return all_weeks.select(
        "priority_id", "week_start", "opened", "completed"
    ).withColumns(
        {
            "backlog": F.sum(F.col("opened") - F.col("completed")).over(week_window),
            "completed_avg4": F.avg("completed").over(week_window.rowsBetween(-3, 0)),
        }
    )


def completion_survival(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the share of items still open at each age, per priority (Kaplan-Meier).

    Open items are right-censored at their current age. This avoids the bias of averaging over
    completed items only, which would exclude slow ones.
    """
    as_of_date = F.lit(as_of)
    completed = F.col("completed_date")
    is_open = is_unfinished(as_of_date, completed)
    counts_by_age = (
        dated_items(Extracts.in_folder(spark, data_dir))
        .withColumn(
            "age_days", F.datediff(F.least(completed, as_of_date), "start_date")
        )
        .where("age_days >= 0")
        .groupBy("priority_id", "age_days")
        .agg(
            F.count_if(~is_open).alias("completed"),
            F.count_if(is_open).alias("censored"),
        )
    )
    priority_window = Window.partitionBy("priority_id")
    exits = F.col("completed") + F.col("censored")
    survival_rate = 1 - F.col("completed") / F.col("at_risk")
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum(exits).over(priority_window.orderBy(F.desc("age_days")))
        )
        .withColumn(
            "survival",
            F.product(survival_rate).over(priority_window.orderBy("age_days")),
        )
        .select(
            "priority_id", "age_days", "at_risk", "completed", "censored", "survival"
        )
    )


def activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status changes per office, weekday and hour for shift planning, zero-filling gaps."""
    raw = Extracts.in_folder(spark, data_dir)
    location_ids = raw["raw_location"].select("location_id").dropna()
    offices = with_unknown_member(location_ids, location_id=UNKNOWN_KEY).distinct()
    grid = offices.withColumn(
        "weekday_no", F.explode(F.sequence(F.lit(1), F.lit(7)))
    ).withColumn("hour24", F.explode(F.sequence(F.lit(0), F.lit(23))))
    activity = (
        stay_starts(raw)
        .transform(
            lookup, offices.withColumn("office", F.col("location_id")), ["location_id"]
        )
        .groupBy(
            F.coalesce("office", F.lit(UNKNOWN_KEY)).alias("location_id"),
            F.dayofweek("start_ts").alias("weekday_no"),
            F.hour("start_ts").alias("hour24"),
        )
        .agg(
            F.count("*").alias("stay_count"),
            F.count_distinct(*ITEM_KEY).alias("item_count"),
        )
    )
    return grid.join(activity, grid.columns, "left").fillna(0)


def activity_by_date(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count stay starts and ends per date, joined to the date dimension.

    The result can be sliced by week, financial period, holiday or offset from ``as_of``. It covers
    every date from the first activity to the last, so averages include days with no activity. Open
    end dates and dates outside the calendar map to the unknown member.
    """
    counts = _count_starts_and_ends(
        stays(Extracts.in_folder(spark, data_dir)), "date_key", date_key
    )
    counts = cut_lineage(counts)
    key = F.col("date_key")
    min_key, max_key = (
        counts.where(key != UNKNOWN_KEY).agg(F.min(key), F.max(key)).first()
    )
    dates = date_dimension(spark, as_of).where(
        key.between(min_key, max_key) | (key == UNKNOWN_KEY)
    )
    return dates.join(counts, "date_key", "left").fillna(0, _ACTIVITY_COLUMNS)


def activity_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stay starts and ends per second of the day, joined to the time dimension.

    Spikes at fixed times indicate changes made by scheduled jobs rather than by users.
    """
    counts = _count_starts_and_ends(
        stays(Extracts.in_folder(spark, data_dir)), "time_key", time_key
    )
    return (
        time_dimension(spark)
        .join(counts, "time_key", "left")
        .fillna(0, _ACTIVITY_COLUMNS)
    )


def _count_starts_and_ends(
    spans: DataFrame, key: str, key_fn: Callable[[Column], Column]
) -> DataFrame:
    bound = F.col("bound")
    return (
        spans.unpivot([], ["start_ts", "end_ts"], "bound", "time")
        .groupBy(key_fn(F.col("time")).alias(key))
        .agg(
            F.count_if(bound == "start_ts").alias("stays_begun"),
            F.count_if(bound == "end_ts").alias("stays_ended"),
        )
    )
