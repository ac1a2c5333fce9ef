"""Transaction fact: one row per business event, with its measures."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starspan.functions.calendar import date_key
from starspan.functions.rows import fingerprint
from starspan.operators.skew import HotKeys
from starspan.operators.updates import filter_new_rows
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.tables import union_all


@dataclass(frozen=True)
class TransactionSpec:
    """Maps source columns to a transaction. Rows with equal ``key`` and ``details`` are duplicates.

    Attributes:
        key: Non-null, high-cardinality columns, such as an order number.
        details: The measures and other columns of the transaction itself. Comparison is null-safe.
        dates: Pairs of a date key to add and its source date or timestamp column. The first must be
            one of the details; the fact is partitioned by its month.
        attributes: Columns taken from the first batch that contains the transaction.
    """

    key: tuple[str, ...]
    details: tuple[str, ...]
    dates: tuple[tuple[str, str], ...]
    attributes: tuple[str, ...] = ()

    def __post_init__(self):
        if not self.dates or self.dates[0][1] not in self.details:
            raise ValueError(
                "the first date of a transaction must be one of its details"
            )

    @property
    def required(self) -> tuple[str, ...]:
        """The source columns that must be non-null for a row to be loaded."""
        return self.key

    @property
    def grain(self) -> tuple[str, ...]:
        """The columns that identify a transaction. Within a key, details compare by 64-bit hash."""
        return (*self.key, "details_hash")


def as_transactions(source: DataFrame, spec: TransactionSpec) -> DataFrame:
    """Map source rows to the fact's schema, without deduplicating them."""
    return source.select(
        *spec.key,
        fingerprint(source, spec.details).alias("details_hash"),
        *spec.details,
        *spec.attributes,
        *(date_key(F.col(column)).alias(name) for name, column in spec.dates),
        F.col(BATCH_COLUMN).alias("first_loaded_at"),
    )


def new_transactions(
    target: DataFrame | None, incoming: DataFrame, spec: TransactionSpec
) -> DataFrame:
    """Deduplicate `as_transactions` rows, keeping the earliest, and drop those in the target."""
    value_cols = (name for name in incoming.columns if name not in spec.grain)
    earliest = F.min_by(F.struct(*value_cols), "first_loaded_at").alias("first")
    deduplicated = (
        incoming.groupBy(*spec.grain).agg(earliest).select(*spec.grain, "first.*")
    )
    return filter_new_rows(target, deduplicated, spec.grain)


def new_transactions_range_partitioned(
    target: DataFrame | None,
    incoming: DataFrame,
    spec: TransactionSpec,
    partition_exprs: Sequence[Column],
) -> DataFrame:
    """Compute `new_transactions` in one shuffle, range-partitioned by storage partition and key.

    Rows with hot keys are also deduplicated beforehand, so duplicates cannot skew a partition.

    Args:
        partition_exprs: The storage partition expressions. They must depend only on the grain and
            the first date key.
    """
    if hot := HotKeys.of(incoming, *spec.key):
        deduplicated_hot = new_transactions(None, incoming.where(hot.hold_row()), spec)
        incoming = incoming.where(~hot.hold_row().eqNullSafe(True)).unionByName(
            deduplicated_hot
        )
    if target is not None:
        target = target.select(
            *spec.grain, spec.dates[0][0], F.lit(True).alias("_stored")
        )
    partition_cols = {f"_place_{i}": expr for i, expr in enumerate(partition_exprs)}
    window = Window.partitionBy(*partition_cols, *spec.grain).orderBy(
        F.desc("_stored"), "first_loaded_at"
    )
    # Hashes do not compress, so rows that carry their details recompute the hash after the shuffle.
    return (
        union_all([incoming.withColumn("_stored", F.lit(False)), target])
        .withColumns(partition_cols)
        .withColumn("details_hash", F.when(F.col("_stored"), F.col("details_hash")))
        .repartitionByRange(*partition_cols, *spec.key)
        .withColumn(
            "details_hash",
            F.coalesce("details_hash", fingerprint(incoming, spec.details)),
        )
        .withColumn("_turn", F.row_number().over(window))
        .where("_turn = 1 AND NOT _stored")
        .select(*incoming.columns)
    )
