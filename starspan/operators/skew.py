"""Hot key detection and salted joins for skewed data."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starspan.functions.rows import hashable_columns, quoted
from starspan.session import shuffle_partitions

_PROBE_FRACTION = 0.01
# Counts below this could be sampling noise.
_LEAST_SIGHTINGS = 10
# A key is hot if its row count exceeds this fraction of the average rows per task.
_SHARE_OF_A_TASK = 0.25


@dataclass(frozen=True)
class HotKeys:
    """Key values with too many rows to process in a single task.

    They only affect how rows are distributed across tasks. Operators return the same result for any
    set of hot keys, including an empty one.

    Attributes:
        key: A SQL expression for a row's key as an integer. A single integer column is used as is,
            to allow predicate pushdown; any other key is hashed.
        routes: Each hot value, with the number of salt buckets that a join spreads it over.
    """

    key: str = ""
    routes: tuple[tuple[int | None, int], ...] = ()

    @classmethod
    def of(cls, rows: DataFrame, *columns: str) -> "HotKeys":
        """Detect hot keys by counting a sample of the key columns, ideally straight from a scan.

        The threshold is relative to the rows per task, so there are at most four hot keys per task.
        """
        return cls.of_each(rows, [columns])[0]

    @classmethod
    def of_each(cls, rows: DataFrame, keys: Sequence[Sequence[str]]) -> list["HotKeys"]:
        """Detect the hot keys of several column sets from a single sample."""
        keys = [_integer_key_expr(rows, columns) for columns in keys]
        max_hot_keys = round(shuffle_partitions(rows.sparkSession) / _SHARE_OF_A_TASK)
        key_df = rows.selectExpr(*(f"{key} AS _{i}" for i, key in enumerate(keys)))
        # Each row is also counted once under index -1, which gives the sample size.
        stack_args = "".join(f", {i}, bigint(_{i})" for i in range(len(keys)))
        counts = (
            key_df.sample(_PROBE_FRACTION, seed=0)
            .selectExpr(f"stack({len(keys) + 1}, -1, 0L{stack_args}) AS (number, key)")
            .groupBy("number", "key")
            .count()
            .where(f"count >= {_LEAST_SIGHTINGS}")
            .orderBy(F.desc("count"), "number")
        )
        total, *top_counts = (
            keys and counts.head(max_hot_keys * len(keys) + 1) or [None]
        )
        salt_buckets = [[] for _ in keys]
        for key_index, value, count in top_counts:
            if skew_factor := count * max_hot_keys // total["count"]:
                salt_buckets[key_index].append((value, 4 << skew_factor.bit_length()))
        return [cls(key, tuple(buckets)) for key, buckets in zip(keys, salt_buckets)]

    @staticmethod
    def can_show_in(row_count: int) -> bool:
        """Return whether ``row_count`` rows yield a sample large enough to detect a hot key."""
        return row_count * _PROBE_FRACTION >= _LEAST_SIGHTINGS

    def __bool__(self) -> bool:
        return bool(self.routes)

    def hold_row(self) -> Column:
        """Return a predicate matching rows with a hot key. Requires at least one hot key."""
        return self._among(value for value, _ in self.routes)

    def route_count(self) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if it is not hot."""
        by_count = defaultdict(list)
        for value, count in self.routes:
            by_count[count].append(value)
        return F.coalesce(
            *(F.when(self._among(keys), n) for n, keys in by_count.items()), F.lit(1)
        )

    def _among(self, values: Iterable[int | None]) -> Column:
        values = list(values)
        predicates = [f"{self.key} IS NULL"] if None in values else []
        if in_list := ", ".join(str(value) for value in values if value is not None):
            predicates.append(f"{self.key} IN ({in_list})")
        return F.expr(" OR ".join(predicates))


NO_HOT_KEYS = HotKeys()


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table that has few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise both sides are shuffled on the key
    and a bucket column derived from it. Rows with ``hot`` keys are salted across many buckets, and
    the matching table rows are replicated to each. The salt is a hash of a row's content and input
    partition, so it also spreads exact duplicates and stays the same when a task is retried.

    The bucket column also helps with undeclared skew. Adaptive query execution can split a skewed
    join only if its partitioning is not shared with an upstream or downstream operator, and no
    other operator partitions by this column.

    Args:
        on: Join key columns, with the same names and types on both sides.
        how: ``"left"``, ``"inner"``, ``"semi"`` or ``"anti"``.
        where: An additional join condition.
        hot: Hot keys of ``rows``, on some or all of the join key columns.
    """
    row_types = dict(rows.dtypes)
    table_types = dict(table.dtypes)
    if mismatched := [name for name in on if row_types[name] != table_types[name]]:
        raise TypeError(
            f"the key columns {mismatched} differ in type between the two sides"
        )

    # The key is shuffled too, so one bit is enough. A full hash compresses well only for hot keys.
    key_hash = F.xxhash64(*on)
    bucket = table_bucket = key_hash.bitwiseAND(1)
    if hot:
        bucket = F.when(hot.hold_row(), key_hash).otherwise(bucket)
        salt = F.pmod(
            F.hash(F.spark_partition_id(), *hashable_columns(rows)), hot.route_count()
        )
        table = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), hot.route_count() - 1))
        )
        bucket, table_bucket = bucket.bitwiseXOR(salt), bucket.bitwiseXOR(
            F.col("_salt")
        )

    aliases = {name: f"_table_{name}" for name in (*on, "_route")}
    table = table.withColumn("_route", table_bucket).withColumnsRenamed(aliases)
    condition = F.expr(
        " AND ".join(f"{quoted(name)} = {quoted(aliases[name])}" for name in aliases)
    )
    joined = rows.withColumn("_route", bucket).join(
        table, condition if where is None else condition & where, how
    )
    return joined.drop("_route", "_salt", *aliases.values())


def _integer_key_expr(rows: DataFrame, columns: Sequence[str]) -> str:
    key = ", ".join(map(quoted, columns))
    is_integer = [dtype for _, dtype in rows.select(*columns).dtypes] in (
        ["int"],
        ["bigint"],
    )
    return key if is_integer else f"xxhash64({key})"
