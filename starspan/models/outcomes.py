"""Predict item outcomes from the features available when each item was first ingested.

Items with identical features are pre-aggregated into one weighted training row, so the data scanned
per solver iteration scales with the number of distinct feature combinations, not the item count.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.defaults import RUN_TIME, SCORED_FROM
from starspan.functions.clock import days_between, instant
from starspan.functions.text import split_tags
from starspan.operators.screening import deduplicate_snapshots
from starspan.plans.extracts import Extracts
from starspan.plans.tracker import ITEM_DATES, ITEM_KEY
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.scratch import cut_lineage

_CATEGORICAL_FEATURES = ("topic", "priority_id", "weekday")
_FEATURES = (*_CATEGORICAL_FEATURES, "log_allowance")
_NUM_HASHED_FEATURES = 2**14
# Offset that avoids log(0) for items with zero duration.
_MIN_DAYS = 0.1
_EXAMPLES_PER_TASK = 1_000_000
# Round predictions because floating-point sums vary slightly with task completion order.
_DECIMALS = 4


def predict_sla_breach(
    spark: SparkSession,
    data_dir: str,
    scored_from: datetime = SCORED_FROM,
    due_before: datetime = RUN_TIME,
) -> DataFrame:
    """Predict the SLA breach probability of newer items using logistic regression.

    Trains on items started before ``scored_from``. The actual outcome is returned for comparison.
    """
    completed_late = F.to_date("completed_date") > F.to_date("target_date")
    items = (
        _extract_initial_features(Extracts.in_folder(spark, data_dir))
        .where(F.col("target_date") < instant(due_before))
        .withColumn("breached", F.isnull("completed_date") | completed_late)
    )
    training_df, scoring_df = _split_by_time(items, scored_from)
    examples = training_df.groupBy(
        *_FEATURES, F.col("breached").cast("double").alias("label")
    ).count()
    probability = vector_to_array(F.col("probability"))[1]
    return _fit_and_predict(
        LogisticRegression(), examples, scoring_df, probability, untrained=0.5
    ).select(*ITEM_KEY, "breached", F.col("estimate").alias("breach_probability"))


def predict_completion_days(
    spark: SparkSession, data_dir: str, scored_from: datetime = SCORED_FROM
) -> DataFrame:
    """Predict days to completion for newer items using linear regression on log duration.

    The log transform targets the median for similar items, which is robust to a few very slow ones.
    Trains on completed items started before ``scored_from``.
    """
    days = days_between(F.col("start_date"), F.col("completed_date"))
    items = _extract_initial_features(Extracts.in_folder(spark, data_dir)).withColumn(
        "actual_days", F.when(days >= 0, days)
    )
    training_df, scoring_df = _split_by_time(items, scored_from)
    log_days = F.log(F.col("actual_days") + _MIN_DAYS).cast("decimal(18, 9)")
    examples = (
        training_df.dropna(subset="actual_days")
        .groupBy(*_FEATURES)
        .agg(F.avg(log_days).cast("double").alias("label"), F.count("*").alias("count"))
    )
    predicted_days = F.greatest(F.exp("prediction") - _MIN_DAYS, F.lit(0.0))
    return _fit_and_predict(
        LinearRegression(), examples, scoring_df, predicted_days, untrained=0.0
    ).select(*ITEM_KEY, "actual_days", F.col("estimate").alias("predicted_days"))


def _extract_initial_features(raw: Extracts) -> DataFrame:
    """Return each item's features from its earliest extract and its dates from its latest."""
    features = {
        "topic": F.get(split_tags(F.min_by("subject", BATCH_COLUMN)), 0),
        "priority_id": F.min_by("priority_id", BATCH_COLUMN),
        "weekday": F.dayofweek(F.min_by("start_date", BATCH_COLUMN)),
        "log_allowance": F.log1p(F.greatest(F.min_by("sla", BATCH_COLUMN), F.lit(0))),
    }
    return (
        deduplicate_snapshots(raw["raw_work_item"], ITEM_KEY)
        .groupBy(*ITEM_KEY)
        .agg(
            *(feature.alias(name) for name, feature in features.items()),
            *(F.max_by(name, BATCH_COLUMN).alias(name) for name in ITEM_DATES),
        )
    )


def _split_by_time(
    items: DataFrame, scored_from: datetime
) -> tuple[DataFrame, DataFrame]:
    items = cut_lineage(items)
    is_training = F.col("start_date") < instant(scored_from)
    return items.where(is_training), items.where(~is_training)


def _fit_and_predict(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    scoring_df: DataFrame,
    estimate: Column,
    untrained: float,
) -> DataFrame:
    """Fit the estimator on weighted examples and add an ``estimate`` column to ``scoring_df``.

    Regularization has the weight of one example, which shrinks rare topics toward the mean.
    Examples are sorted deterministically, so the same input always produces the same model.
    """
    examples = cut_lineage(examples)
    num_examples, total_weight = examples.agg(F.count("*"), F.sum("count")).first()
    if not num_examples:
        return scoring_df.withColumn("estimate", F.lit(untrained))
    num_partitions = 1 + num_examples // _EXAMPLES_PER_TASK
    examples = examples.repartition(num_partitions, *_FEATURES).sortWithinPartitions(
        *_FEATURES, "label"
    )
    hasher = FeatureHasher(
        inputCols=[*_FEATURES],
        categoricalCols=[*_CATEGORICAL_FEATURES],
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="features",
    )
    estimator.setParams(
        weightCol="count", regParam=1 / total_weight, standardization=False
    )
    model = estimator.fit(hasher.transform(examples))
    predictions = model.transform(hasher.transform(scoring_df))
    return predictions.withColumn("estimate", F.round(estimate, _DECIMALS))
