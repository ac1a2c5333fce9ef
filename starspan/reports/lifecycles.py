"""Item lifecycle reports: milestones, status transitions and durations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspan.defaults import RUN_TIME
from starspan.functions.clock import instant, seconds_between
from starspan.operators.graphs import absorption_probabilities
from starspan.operators.numbering import exact_percentiles, with_rank
from starspan.operators.timespan import merge_adjacent_spans
from starspan.plans.extracts import Extracts
from starspan.plans.tracker import (
    FINISHED,
    IN_PROGRESS,
    ITEM_KEY,
    PAUSED,
    RESOLVED,
    STAYS,
    WITHDRAWN,
    stay_starts,
    stays,
)
from starspan.sources.scratch import cut_lineage


def item_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item with its opened, first worked, first paused and finished times."""
    status = F.col("status_id")
    start = F.col("start_ts")
    is_current = F.col("is_current")
    is_reopened = status.isin(*FINISHED) & ~F.col("next_status_id").isin(*FINISHED)

    def get_first_start(condition: Column) -> Column:
        return F.min(F.when(condition, start))

    opened_ts = F.min(start)
    first_worked_ts = get_first_start(status == IN_PROGRESS)
    finished_ts = get_first_start(is_current & status.isin(*FINISHED))
    return (
        stays(Extracts.in_folder(spark, data_dir), look_ahead=["status_id"])
        .groupBy(*ITEM_KEY)
        .agg(
            opened_ts.alias("opened_ts"),
            first_worked_ts.alias("first_worked_ts"),
            get_first_start(status.isin(*PAUSED)).alias("first_paused_ts"),
            finished_ts.alias("finished_ts"),
            F.max(F.when(is_current, status)).alias("last_status_id"),
            F.count("*").alias("stay_count"),
            F.count_if(is_reopened).alias("reopen_count"),
            seconds_between(opened_ts, first_worked_ts).alias("seconds_to_work"),
            seconds_between(opened_ts, finished_ts).alias("seconds_to_finish"),
        )
    )


def stay_duration_seconds(cutoff: datetime) -> Column:
    """Return a stay's duration in seconds, or null if it had not ended by ``cutoff``."""
    end = F.col("end_ts")
    return F.when(end <= instant(cutoff), seconds_between(F.col("start_ts"), end))


def time_in_status(
    spark: SparkSession, data_dir: str, cutoff: datetime = RUN_TIME
) -> DataFrame:
    """Aggregate stay durations per office and status, with exact median and 90th percentile."""
    group_cols = ["location_id", "status_id"]
    count = F.col("count")
    seconds = F.col("seconds")
    histogram = cut_lineage(
        stays(Extracts.in_folder(spark, data_dir))
        .groupBy(*group_cols, stay_duration_seconds(cutoff).alias("seconds"))
        .count()
    )
    ended_count = F.sum(F.when(seconds.isNull(), 0).otherwise(count))
    totals = histogram.groupBy(*group_cols).agg(
        ended_count.alias("ended_stays"),
        (F.sum(count) - ended_count).alias("running_stays"),
        F.coalesce(F.sum(seconds * count), F.lit(0)).alias("total_seconds"),
        F.try_divide(F.sum(seconds * count), ended_count).alias("mean_seconds"),
    )
    percentages = {"p50_seconds": 50, "p90_seconds": 90}
    percentiles = exact_percentiles(
        histogram.dropna(), group_cols, "seconds", "count", percentages
    )
    return totals.join(percentiles, group_cols, "left")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions per status pair, with their share of outbound transitions and mean wait."""
    wait_seconds = seconds_between(F.col("start_ts"), F.col("next_start_ts"))
    outbound_count = F.sum("move_count").over(Window.partitionBy("from_status_id"))
    return (
        stays(
            Extracts.in_folder(spark, data_dir), look_ahead=["status_id", "location_id"]
        )
        .where(~F.col("is_current"))
        .withColumnsRenamed(
            {"status_id": "from_status_id", "next_status_id": "to_status_id"}
        )
        .groupBy("from_status_id", "to_status_id")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct(*ITEM_KEY).alias("item_count"),
            F.count_if(F.col("location_id") != F.col("next_location_id")).alias(
                "relocations"
            ),
            F.sum(wait_seconds).alias("total_seconds"),
        )
        .withColumn("share", F.col("move_count") / outbound_count)
        .withColumn("mean_seconds", F.col("total_seconds") / F.col("move_count"))
        .drop("total_seconds")
    )


def status_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes (statuses in first-visit order, such as ``1>2>4>3``) by item count."""
    first_visits = (
        stay_starts(Extracts.in_folder(spark, data_dir))
        .groupBy(*ITEM_KEY, "status_id")
        .agg(
            F.min(F.struct(*STAYS.order())).alias("entry"), F.count("*").alias("stays")
        )
    )
    # The collected list is bounded: one entry per status code, regardless of history length.
    visited_statuses = F.sort_array(F.collect_list("entry"))["status_id"]
    routes = first_visits.groupBy(*ITEM_KEY).agg(
        F.array_join(visited_statuses.cast("array<string>"), ">").alias("route"),
        F.sum("stays").alias("stays"),
        (F.max("stays") > 1).alias("loops"),
    )
    route_counts = routes.groupBy("route").agg(
        F.count("*").alias("item_count"),
        F.sum("stays").alias("stay_count"),
        F.count_if("loops").alias("looping_items"),
    )
    return with_rank(route_counts, "route_rank", "item_count")


def status_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive stays that have the same status and no gap between them."""
    history = Extracts.in_folder(spark, data_dir)["raw_state_history"]
    return merge_adjacent_spans(history, STAYS).withColumnRenamed(
        "span_count", "stay_count"
    )


def status_outcome_odds(
    spark: SparkSession, data_dir: str, max_steps: int = 30
) -> DataFrame:
    """Estimate the probability that an item ends up resolved or withdrawn, per office and status.

    Models the observed transitions as an absorbing Markov chain, run for up to ``max_steps`` steps.
    """
    state = F.struct("location_id", "status_id")
    next_state = F.struct(
        F.col("next_location_id").alias("location_id"),
        F.col("next_status_id").alias("status_id"),
    )
    outbound_count = F.sum(F.when(F.isnull("next_state"), 0).otherwise(F.col("count")))
    transition_counts = cut_lineage(
        stays(
            Extracts.in_folder(spark, data_dir), look_ahead=["location_id", "status_id"]
        )
        .groupBy(
            state.alias("state"),
            F.when(~F.col("is_current"), next_state).alias("next_state"),
        )
        .count()
        .withColumn("move_count", outbound_count.over(Window.partitionBy("state")))
    )

    status = F.col("state.status_id")
    outcomes = {"resolved_odds": RESOLVED, "withdrawn_odds": WITHDRAWN}
    states = transition_counts.select("state", "move_count").distinct()
    absorbing_states = states.where(status.isin(*FINISHED)).select(
        "state",
        *(
            (status == code).cast("double").alias(name)
            for name, code in outcomes.items()
        )
    )
    transition_probs = transition_counts.where(
        ~status.isin(*FINISHED) & F.isnotnull("next_state")
    ).select(
        "state",
        "next_state",
        (F.col("count") / F.col("move_count")).alias("probability"),
    )
    outcome_probs = absorption_probabilities(
        transition_probs, absorbing_states, [*outcomes], max_steps
    )
    return (
        states.join(outcome_probs, "state", "left")
        .select("state.*", "move_count", *outcomes)
        .fillna(0.0)
    )
