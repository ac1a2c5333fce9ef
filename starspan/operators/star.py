"""Surrogate key lookups, date and time keys, and current-row flags for a star schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starspan.functions.calendar import UNKNOWN_KEY, date_key, time_key
from starspan.operators.scd import DimensionSpec
from starspan.operators.skew import NO_HOT_KEYS, HotKeys, lookup
from starspan.operators.windows import SlicedWindow
from starspan.sources.schemas import BATCH_COLUMN

START_KEYS = ("start_date_key", "start_time_key")
END_KEYS = ("end_date_key", "end_time_key")

# Sentinel that makes an unknown end key sort after every date or time key.
_OPEN_END_KEY = 99_999_999


@dataclass(frozen=True)
class DimensionLookup:
    """Configuration for a surrogate key lookup against a dimension.

    Attributes:
        dimension: The referenced dimension.
        by: The input columns that hold its business key.
        key: The output column for the version's surrogate key.
        valid_from: An optional output column for the version's ``valid_from``.
        current_only: Whether to match only versions that were flagged current when opened.
    """

    dimension: DimensionSpec
    by: tuple[str, ...]
    key: str
    valid_from: str | None = None
    current_only: bool = False


def lookup_surrogate_keys(
    rows: DataFrame,
    dimension: DataFrame,
    dim_lookup: DimensionLookup,
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Add the surrogate key of the version valid as of each row's batch, or null if none."""
    spec = dim_lookup.dimension
    eligible = (
        dimension.where("opened_current") if dim_lookup.current_only else dimension
    )
    versions = eligible.select(
        *(
            F.col(name).alias(alias)
            for name, alias in zip(spec.business_key, dim_lookup.by, strict=True)
        ),
        F.col(spec.surrogate_key).alias(dim_lookup.key),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
    )
    batch = F.col(BATCH_COLUMN)
    valid_at_batch = (F.col("_from") <= batch) & (
        F.isnull("_to") | (batch < F.col("_to"))
    )
    joined = lookup(rows, versions, dim_lookup.by, where=valid_at_batch, hot=hot)
    if dim_lookup.valid_from:
        joined = joined.withColumn(dim_lookup.valid_from, F.col("_from"))
    return joined.drop("_from", "_to")


def with_date_time_keys(spans: DataFrame) -> DataFrame:
    """Add date and time keys for ``start_ts`` and ``end_ts``, computed without a join."""
    start, end = F.col("start_ts"), F.col("end_ts")
    keys = (date_key(start), time_key(start), date_key(end), time_key(end))
    return spans.withColumns(dict(zip((*START_KEYS, *END_KEYS), keys, strict=True)))


def flag_current(
    rows: DataFrame,
    entity: Sequence[str],
    tiebreaker: str,
    hot: HotKeys = NO_HOT_KEYS,
    distinct: bool = False,
) -> DataFrame:
    """Flag exactly one row per entity as ``is_current``.

    The current row is the last when ordered by start keys, then end keys (an open end sorts last),
    then ``tiebreaker``.

    Args:
        distinct: Whether to drop duplicates first. This needs no extra shuffle and leaves the rows
            range-partitioned by the entity columns.
    """
    order = [*START_KEYS, *map(_end_sort_key, END_KEYS), tiebreaker]
    window = SlicedWindow.cutting(hot, entity, order, F.col("start_date_key"))
    if distinct:
        with_next_date = window.reduced_with_next(
            rows, lambda df, _: df.distinct(), "_next_date"
        )
    else:
        with_next_date = window.with_next(rows, {"_next_date": "start_date_key"})
    return with_next_date.withColumn("is_current", F.isnull("_next_date")).drop(
        "_next_date"
    )


def flag_current_as_text(
    rows: DataFrame, entity: Sequence[str], hot: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Flag rows as ``is_current`` by string comparison, to reproduce legacy warehouse behavior.

    A row is current if its start keys and its end keys are each the entity's maximum as unpadded
    strings. So 09:59:59 sorts after 10:00:00, and an entity can have several current rows or none.
    """
    start = F.concat_ws("", *START_KEYS)
    end = F.concat_ws("", *map(_end_sort_key, END_KEYS))
    max_keys = rows.groupBy(*entity).agg(
        F.max(start).alias("_start"), F.max(end).alias("_end")
    )
    is_current = (start == F.col("_start")) & (end == F.col("_end"))
    joined = lookup(rows, max_keys, entity, hot=hot)
    return joined.withColumn("is_current", is_current).drop("_start", "_end")


def _end_sort_key(key: str) -> Column:
    return F.when(F.col(key) == UNKNOWN_KEY, _OPEN_END_KEY).otherwise(F.col(key))
