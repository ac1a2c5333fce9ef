"""Partitioning and Arrow batch size helpers for the corpus operators' Python tasks."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, GroupedData, SparkSession

from starspan.session import shuffle_partitions

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 1 << 21
_TASKS_PER_PARTITION = 8


def group_round_robin(df: DataFrame, group_id_col: str, num_groups: int) -> GroupedData:
    """Group rows by a dense integer id, partitioning the groups round-robin rather than by hash."""
    num_partitions = min(
        max(num_groups, 1), _TASKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    )
    return df.repartitionById(num_partitions, group_id_col).groupBy(group_id_col)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to a few megabytes when sending wide rows to Python.

    Spark copies each batch several times off-heap, outside its own memory accounting.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_CONF_KEY)
    spark.conf.set(_BATCH_BYTES_CONF_KEY, _SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, previous_limit)
