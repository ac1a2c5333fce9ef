"""A broadcast Bloom filter for filtering a large table by key at scan time, without a shuffle."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most 2^21 blocks of 64 bits are broadcast. The false positive rate is 1% at ten million keys.
_BLOCK_BITS = 21
_BITS_PER_KEY = 4

Key = Sequence[Column | str]


@dataclass(frozen=True, eq=False)
class Sieve:
    """A blocked Bloom filter, stored as a DataFrame with one row per non-empty block.

    False positives are possible, but false negatives are not. Matching is null-safe and depends
    only on the key, so tables passed through the same filter keep all rows of the same keys. The
    filter's size is bounded: adding keys only raises the false positive rate.

    Attributes:
        blocks: Each ``_block`` with its ``_bits`` and, optionally, a column's minimum as ``_least``.
        types: The data types of the key columns.
    """

    blocks: DataFrame
    types: tuple[str, ...]

    @classmethod
    def of(
        cls, rows: DataFrame, key: Key, least: Column | str | None = None
    ) -> "Sieve":
        """Build a filter from the rows' keys. Keys are aggregated map-side before the shuffle."""
        types = tuple(dtype for _, dtype in rows.select(*key).dtypes)
        block, mask = _block_and_mask(key, types)
        extra_aggs = [] if least is None else [F.min(least).alias("_least")]
        grouped = rows.groupBy(block.alias("_block"))
        return cls(grouped.agg(F.bit_or(mask).alias("_bits"), *extra_aggs), types)

    def saved(self, materialize: Callable[[DataFrame], DataFrame]) -> "Sieve":
        """Return a copy of the filter with its blocks materialized for reuse."""
        return replace(self, blocks=materialize(self.blocks))

    def keep(
        self, rows: DataFrame, key: Key, reaching: Column | None = None
    ) -> DataFrame:
        """Return the rows whose key might be in the filter.

        Args:
            reaching: A value that must be null or no less than the minimum ``least`` for the row's
                key. This check also allows false positives.
        """
        return self._join(rows, key, reaching, "semi")

    def drop(self, rows: DataFrame, key: Key) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(rows, key, None, "anti")

    def _join(
        self, rows: DataFrame, key: Key, reaching: Column | None, how: str
    ) -> DataFrame:
        block, mask = _block_and_mask(key, self.types)
        # A join condition re-evaluates the key at every reference, so use the mask only once.
        condition = (block == F.col("_block")) & (
            mask.bitwiseAND(F.bitwise_not("_bits")) == 0
        )
        if reaching is not None:
            condition &= reaching.isNull() | (reaching >= F.col("_least"))
        return rows.join(F.broadcast(self.blocks), condition, how)


def _block_and_mask(key: Key, types: Sequence[str]) -> tuple[Column, Column]:
    """Return the block index and bitmask for a row's key."""
    columns = (F.col(col) if isinstance(col, str) else col for col in key)
    key_hash = F.xxhash64(
        *(col.try_cast(dtype) for col, dtype in zip(columns, types, strict=True))
    )
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.expr("1L"), pos.cast("int"))
        for pos in bit_positions
    )
    return F.shiftrightunsigned(key_hash, 64 - _BLOCK_BITS), reduce(
        Column.bitwiseOR, bits
    )
