"""Forecast the volume of incoming work items."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.defaults import FORECAST_AFTER
from starspan.functions.calendar import HOLIDAYS, SUNDAY
from starspan.functions.rows import any_of
from starspan.plans.extracts import Extracts
from starspan.plans.tracker import dated_items
from starspan.sources.scratch import cut_lineage

# Weight of the most recent training day. Older days decay to a minimum weight of 1.
_FULL_WEIGHT = 1_000_000


def forecast_intake(
    spark: SparkSession,
    data_dir: str,
    trained_through: date = FORECAST_AFTER,
    horizon_days: int = 28,
    half_life_days: int = 42,
) -> DataFrame:
    """Forecast the daily number of items opened per priority, alongside the actual counts.

    Each day's forecast is the weighted median of the training days with the same weekday, where
    weights halve every ``half_life_days``. This tracks growth while staying robust to spikes.
    The total is split by each priority's historical share. Holidays are treated as Sundays.
    """
    daily_counts = cut_lineage(
        dated_items(Extracts.in_folder(spark, data_dir))
        .groupBy("priority_id", F.col("start_date").alias("day"))
        .count()
    )
    history = daily_counts.where(F.col("day") <= trained_through)
    total_items = history.agg(F.sum("count")).scalar()
    day_offsets = F.sequence(F.lit(1), F.lit(horizon_days))
    return (
        history.groupBy("priority_id")
        .agg(F.sum("count").alias("past_items"))
        .withColumn("ahead", F.explode(day_offsets))
        .withColumn("day", F.date_add(F.lit(trained_through), "ahead"))
        .withColumn("kind_of_day", _day_type(F.col("day")))
        .join(
            _weighted_median_openings(history, trained_through, half_life_days),
            "kind_of_day",
            "left",
        )
        .join(daily_counts, ["priority_id", "day"], "left")
        .select(
            "priority_id",
            F.col("day").alias("forecast_date"),
            F.col("count").alias("actual_items"),
            (F.col("usual") * F.col("past_items") / total_items).alias(
                "forecast_items"
            ),
        )
        .fillna(0)
    )


def _day_type(day: Column) -> Column:
    is_holiday = any_of(holiday.falls_on(day) for holiday in HOLIDAYS)
    return F.when(is_holiday, SUNDAY).otherwise(F.dayofweek(day))


def _weighted_median_openings(
    history: DataFrame, last_day: date, half_life_days: int
) -> DataFrame:
    """Return the weighted median of items opened per day type, counting missing days as 0."""
    date_spine = history.agg(F.min("day").alias("first_day")).select(
        F.explode(F.sequence("first_day", F.lit(last_day))).alias("day")
    )
    weight = F.ceil(
        _FULL_WEIGHT * F.pow(0.5, F.datediff(F.lit(last_day), "day") / half_life_days)
    )
    return (
        date_spine.join(
            history.groupBy("day").agg(F.sum("count").alias("opened")), "day", "left"
        )
        .fillna(0)
        .groupBy(_day_type(F.col("day")).alias("kind_of_day"))
        .agg(F.percentile("opened", 0.5, F.greatest(weight, F.lit(1))).alias("usual"))
    )
