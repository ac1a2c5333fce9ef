"""Consecutive row numbers, ranks and exact percentiles without a single-partition table sort."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starspan.functions.numbers import int_div
from starspan.operators.skew import HotKeys, lookup
from starspan.operators.windows import SlicedWindow
from starspan.sources.scratch import cut_lineage

_VALUES_PER_SLICE = 65_536
# Inlining more offsets than this would bloat the query plan, so a global sort is used instead.
_MOST_OFFSETS = 20_000


@dataclass(frozen=True, eq=False)
class KeysInUse:
    """The surrogate keys already assigned in a table.

    Attributes:
        greatest: The maximum assigned key. New keys start after it.
        former: The previous state of a table being rebuilt. Its rows keep their keys.
    """

    greatest: int = 0
    former: DataFrame | None = None

    @classmethod
    def of(cls, target: DataFrame | None, key: str) -> "KeysInUse":
        """Scan a table for its maximum key, ignoring the negative keys of special members."""
        if target is None:
            return cls()
        return cls(target.agg(F.greatest(F.max(key), F.lit(0))).first()[0])


def with_row_numbers(
    rows: DataFrame, name: str, order: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Number the rows ``after + 1``, ``after + 2``, ... in a total order.

    The rows are sorted into range partitions and checkpointed, so a task retry cannot change the
    partition boundaries. Only one count per partition is collected, to compute its offset.
    """
    partitioned = _with_row_positions(rows.orderBy(*order))
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_position"), F.count("*")).collect()
    )

    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    next_number = after + 1
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = next_number - first_position
        next_number += row_count
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
    return partitioned.withColumn(name, F.col("_position") + offset).drop(
        "_range", "_position"
    )


def assign_surrogate_keys(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    used_keys: KeysInUse,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive surrogate keys to rows that have none, starting after those in use.

    Args:
        identity: The join key used to look up a row's previous key. Defaults to ``order``.
    """
    if used_keys.former is not None:
        identity = [*(identity or order)]
        previous_keys = used_keys.former.select(*identity, F.col(key).alias("_former"))
        known_key = (
            F.coalesce(key, "_former") if key in rows.columns else F.col("_former")
        )
        rows = (
            rows.join(previous_keys, identity, "left")
            .withColumn(key, known_key)
            .drop("_former")
        )
    if key not in rows.columns:
        return with_row_numbers(rows, key, order, used_keys.greatest)
    numbered = with_row_numbers(
        rows, "_number", [F.isnotnull(key), *order], used_keys.greatest
    )
    return numbered.withColumn(key, F.coalesce(key, "_number")).drop("_number")


def assign_surrogate_keys_in_ranges(
    rows: DataFrame, key: str, batch: Column, order: Sequence[str], after: int
) -> DataFrame:
    """Assign keys like `assign_surrogate_keys`, by batch and then ``order``, without a shuffle.

    The rows must already be range-partitioned by ``order``. One count per partition and batch is
    collected, to compute its offset. Falls back to a global sort if there are too many offsets.
    """
    if key not in rows.columns:
        rows = rows.withColumn(key, F.lit(None).cast("bigint"))
    batched = rows.withColumn("_batch", batch)
    partitioned = _with_row_positions(
        batched.sortWithinPartitions("_batch", F.isnotnull(key), *order)
    )
    stats = (
        partitioned.where(F.isnull(key))
        .groupBy("_batch", "_range")
        .agg(F.min("_position").alias("first"), F.count("*").alias("size"))
        .orderBy("_batch", "_range")
        .select(F.xxhash64("_batch"), "_range", "first", "size")
        .head(_MOST_OFFSETS + 1)
    )
    num_partitions = 1 + max(
        (partition_id for _, partition_id, _, _ in stats), default=0
    )
    offsets = {
        batch_hash: [0] * num_partitions
        for batch_hash in dict.fromkeys(h for h, *_ in stats)
    }
    if len(offsets) * num_partitions > _MOST_OFFSETS:
        unindexed = partitioned.drop("_range", "_position")
        return assign_surrogate_keys(
            unindexed, key, ["_batch", *order], KeysInUse(after)
        ).drop("_batch")

    for batch_hash, partition_id, first_position, row_count in stats:
        offsets[batch_hash][partition_id] = after + 1 - first_position
        after += row_count
    if offsets:
        entries = (
            f"{h}L, array({'L, '.join(map(str, values))}L)"
            for h, values in offsets.items()
        )
        new_key = F.expr(
            f"_position + get(map({', '.join(entries)})[xxhash64(_batch)], _range)"
        )
        partitioned = partitioned.withColumn(key, F.coalesce(key, new_key))
    return partitioned.select(*rows.columns)


def preserves_range_partitioning(rows: DataFrame, key: Sequence[str]) -> bool:
    """Check if grouping by a key keeps range partitioning. Spark reshuffles floating-point keys."""
    return not re.search("float|double", rows.select(*key).schema.simpleString())


def top_and_bottom_percent(
    rows: DataFrame, order: Sequence[Column | str], percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the first and last ``percent`` of the rows in a total order, rounding the count up."""
    numbered = with_row_numbers(rows, "_number", order)
    total = numbered.count()
    size = (total * percent + 99) // 100
    top = numbered.where(F.col("_number") <= size)
    bottom = numbered.where(F.col("_number") > total - size)
    return top.drop("_number"), bottom.drop("_number")


def with_rank(rows: DataFrame, name: str, count: str) -> DataFrame:
    """Rank rows by a count in descending order; ties share a rank.

    Only the distinct counts are sorted in a single partition. Counts that sum to n have fewer than
    sqrt(2n) + 1 distinct values: about a million for a trillion counted rows.
    """
    rows = cut_lineage(rows)
    preceding = Window.orderBy(F.desc(count)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        rows.groupBy(count)
        .agg(F.count("*").alias("_tied"))
        .select(
            count,
            (F.coalesce(F.sum("_tied").over(preceding), F.lit(0)) + 1).alias(name),
        )
    )
    return lookup(rows, ranks, [count], hot=HotKeys.of(rows, count))


def exact_percentiles(
    frequencies: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str,
    percents: dict[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles of an integer column for each group.

    Spark's exact ``percentile`` holds a group's distinct values in one task's memory. This computes
    cumulative counts in slices of bounded size instead.

    Args:
        frequencies: One row per group and non-null value, with its count. Read several times.
        percents: Maps each output column name to its percentile, in percent.
    """
    window = SlicedWindow(keys, [value], int_div(F.col(value), _VALUES_PER_SLICE))
    cumulative = window.with_running_sum(frequencies, "_reached", count)
    totals = frequencies.groupBy(*keys).agg(F.sum(count).alias("_total"))
    scaled_cumsum = F.col("_reached") * 100
    percentiles = (
        F.min(F.when(scaled_cumsum >= F.col("_total") * percent, F.col(value))).alias(
            name
        )
        for name, percent in percents.items()
    )
    joined = lookup(cumulative, totals, keys, hot=HotKeys.of(frequencies, *keys))
    return joined.groupBy(*keys).agg(*percentiles)


def _with_row_positions(rows: DataFrame) -> DataFrame:
    position_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return cut_lineage(rows.withColumns(position_cols))
