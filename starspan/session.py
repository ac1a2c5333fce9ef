"""Spark session defaults tuned for this library. Any other session also works."""

from pyspark.sql import SparkSession

BUCKETS_SETTING = "spark.starspan.buckets"

SETTINGS = {
    # Use runtime statistics to size shuffles, choose broadcast joins and split skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep small batches spread across all cores; by default Spark coalesces to 1 MB partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Each sort and aggregation in each task first zeroes a memory page, up to 64 MB by default.
    # A task can address 8,192 pages, so raise this only if a single task has more than 16 GB.
    "spark.buffer.pageSize": "2m",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Stored tables have one folder per partition per write, too few to justify a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # One load generates more classes than Spark caches by default, and the next load reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive execution regenerates the plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` or settings."""
    builder = SparkSession.builder.appName("starspan")
    return builder.config(map=SETTINGS | (settings or {})).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession) -> int:
    """Return a new table's bucket count: `BUCKETS_SETTING`, or one per four shuffle partitions."""
    return int(
        spark.conf.get(BUCKETS_SETTING, None) or max(shuffle_partitions(spark) // 4, 1)
    )
