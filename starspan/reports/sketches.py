"""Approximate aggregations using bounded-size sketches, for when exact results are too costly."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.defaults import RUN_TIME
from starspan.functions.rows import first_matching_label
from starspan.plans.consumption import consume_table_batches
from starspan.plans.extracts import Extracts
from starspan.plans.tracker import stays
from starspan.reports.lifecycles import stay_duration_seconds
from starspan.sources.layout import Table
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.store import TableStore
from starspan.sources.tables import union_all

ITEM_SKETCHES = Table("item_sketches")

# Columns prone to data skew, by table.
WATCHED_COLUMNS = {
    "raw_state_history": ("work_item_id", "location_id"),
    "raw_work_item": ("assigned_to",),
}

# 2^15 HyperLogLog registers take at most 32 KiB and give a standard error of 0.6%.
_REGISTER_BITS = 15
_PERCENTILES = (50, 90, 99)
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# Enough counters to keep the frequency error below 0.1% of the row count.
_NUM_COUNTERS = 4_096


def approx_active_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct item counts per office and batch, per office, per batch and overall.

    Each batch is read once, to store a sketch per office. All totals are unions of stored sketches.
    """

    def append_sketches(store: TableStore, batches: Extracts) -> None:
        sketch = F.hll_sketch_agg("work_item_id", _REGISTER_BITS).alias("sketch")
        grouped = batches["raw_state_history"].groupBy("location_id", BATCH_COLUMN)
        store.append(ITEM_SKETCHES, grouped.agg(sketch))

    raw = Extracts.in_folder(spark, data_dir)
    sketches = consume_table_batches(
        raw, "raw_state_history", output_dir, append_sketches
    ).read(ITEM_SKETCHES)
    rollup_levels = {
        "office_batch": F.isnotnull("location_id") & F.isnotnull(BATCH_COLUMN),
        "office": F.isnotnull("location_id"),
        "batch": F.isnotnull(BATCH_COLUMN),
        "total": F.lit(True),
    }
    return (
        sketches.cube("location_id", BATCH_COLUMN)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("item_estimate"))
        .select(first_matching_label(rollup_levels).alias("rollup_level"), "*")
    )


def approx_stay_quantiles(
    spark: SparkSession, data_dir: str, cutoff: datetime = RUN_TIME
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile duration of ended stays, per status."""
    quantiles = F.percentile_approx(
        "seconds", [pct / 100 for pct in _PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        stays(Extracts.in_folder(spark, data_dir))
        .select("status_id", stay_duration_seconds(cutoff).alias("seconds"))
        .dropna(subset="seconds")
        .groupBy("status_id")
        .agg(F.count("*").alias("stay_count"), quantiles.alias("length_seconds"))
        .withColumn("pct", F.lit([*_PERCENTILES]))
        .select(
            "status_id", "stay_count", F.inline(F.arrays_zip("pct", "length_seconds"))
        )
        .select("status_id", "pct", "stay_count", "length_seconds")
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.015
) -> DataFrame:
    """Find items, offices and assignees with an estimated row share of at least ``min_share``."""
    raw = Extracts.in_folder(spark, data_dir)
    top_k = min(int(2 / min_share), _NUM_COUNTERS)
    summaries = union_all(
        raw[table]
        .agg(
            F.count("*").alias("table_rows"),
            *(
                F.expr(f"approx_top_k({name}, {top_k}, {_NUM_COUNTERS})").alias(name)
                for name in columns
            ),
        )
        .unpivot("table_rows", [*columns], "column_name", "commonest")
        for table, columns in WATCHED_COLUMNS.items()
    )
    return summaries.select(
        "column_name",
        F.inline("commonest").alias("key_value", "row_estimate"),
        "table_rows",
    ).where(F.col("row_estimate") >= min_share * F.col("table_rows"))
