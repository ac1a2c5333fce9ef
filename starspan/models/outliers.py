"""Detect outliers among item lifecycles.

Each item feature is scored by its empirical tail probability, the fraction of items that are at
least as extreme (based on Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical
Cumulative Distribution Functions", 2022). The method is unsupervised, count-based and explainable.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspan.functions.clock import seconds_between
from starspan.operators.skew import HotKeys, lookup
from starspan.plans.extracts import Extracts
from starspan.plans.tracker import FINISHED, ITEM_KEY, items, stays
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.scratch import cut_lineage

# Features are discretized into this many bins per unit to bound the size of their histograms.
_BINS_PER_UNIT = 10


def unusual_lifecycles(
    spark: SparkSession, data_dir: str, tail_threshold: float = 0.005
) -> DataFrame:
    """Compute an anomaly score for each item's history and flag outliers for review.

    ``anomaly_score`` sums the features' negative log tail probabilities, ``reason`` names the most
    extreme feature, and ``is_unusual`` is true if its tail probability is below ``tail_threshold``.
    """
    features = cut_lineage(
        _compute_anomaly_features(Extracts.in_folder(spark, data_dir))
    )
    feature_names = [
        name for name in features.columns if name not in (*ITEM_KEY, "stay_count")
    ]
    binned = features.unpivot(
        [*ITEM_KEY, "stay_count"], feature_names, "measure", "value"
    ).withColumn("value", F.floor(F.col("value") * _BINS_PER_UNIT))
    feature_window = Window.partitionBy("measure")
    tail_count = F.sum("count").over(feature_window.orderBy(F.desc("value")))
    tail_probabilities = (
        binned.groupBy("measure", "value")
        .count()
        .withColumn("share", tail_count / F.sum("count").over(feature_window))
    )
    return (
        lookup(
            binned,
            tail_probabilities,
            ["measure", "value"],
            hot=HotKeys.of(binned, "measure", "value"),
        )
        .groupBy(*ITEM_KEY, "stay_count")
        .agg(
            F.round(F.sum(F.log(1 / F.col("share"))), 4).alias("anomaly_score"),
            F.min_by("measure", F.struct("share", "measure")).alias("reason"),
            (F.min("share") < tail_threshold).alias("is_unusual"),
        )
    )


def _compute_anomaly_features(raw: Extracts) -> DataFrame:
    """Return each item's ``stay_count`` and features, where higher values are more anomalous."""
    transition_key = ["status_id", "next_status_id"]
    log_wait = F.log1p(seconds_between(F.col("start_ts"), F.col("next_start_ts")))
    location_changed = F.col("location_id") != F.col("next_location_id")
    transitions = cut_lineage(
        stays(raw, look_ahead=["status_id", "location_id"]).select(
            *ITEM_KEY,
            *transition_key,
            log_wait.alias("waited"),
            location_changed.alias("moved_office")
        )
    )
    outgoing_count = F.sum("moves").over(Window.partitionBy("status_id"))
    transition_stats = (
        transitions.dropna(subset="next_status_id")
        .groupBy(*transition_key)
        .agg(
            F.count("*").alias("moves"),
            F.avg("waited").alias("usual_wait"),
            F.stddev_pop("waited").alias("spread"),
        )
        .withColumn("surprise", F.log(outgoing_count / F.col("moves")))
    )
    abs_z_score = F.abs(F.col("waited") - F.col("usual_wait")) / F.greatest(
        "spread", F.lit(0.1)
    )
    ends_finished = F.isnull("next_status_id") & F.col("status_id").isin(*FINISHED)
    history_features = (
        lookup(
            transitions,
            transition_stats,
            transition_key,
            hot=HotKeys.of(transitions, *transition_key),
        )
        .groupBy(*ITEM_KEY)
        .agg(
            F.count("*").alias("stay_count"),
            F.log(F.count("*")).alias("many_stays"),
            F.max("surprise").alias("rare_move"),
            F.max(abs_z_score).alias("odd_waiting_time"),
            F.log1p(F.count_if("moved_office")).alias("many_relocations"),
            F.bool_or(ends_finished).alias("ends_finished"),
        )
    )
    is_inconsistent = F.isnull(BATCH_COLUMN) | (
        F.col("ends_finished") == F.isnull("completed_date")
    )
    return (
        history_features.join(items(raw), [*ITEM_KEY], "left")
        .select(
            *history_features.columns,
            is_inconsistent.cast("double").alias("disagrees_with_item")
        )
        .drop("ends_finished")
        .fillna(0.0)
    )
