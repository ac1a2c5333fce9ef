"""Queries that report table constraint violations, since Parquet does not enforce constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starspan.functions.rows import all_not_null, quoted
from starspan.functions.text import concat_matching_names
from starspan.sources.tables import union_all


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column, with a SQL predicate that matches violating rows."""

    column: str
    name: str
    broken_if: str


def not_null(column: str) -> Rule:
    """Require a non-null value. Empty strings are allowed."""
    return Rule(column, "not_null", f"{quoted(column)} IS NULL")


def max_length(column: str, limit: int) -> Rule:
    """Require at most ``limit`` code points, ignoring trailing spaces."""
    return Rule(column, "max_length", f"length(rtrim({quoted(column)})) > {limit}")


def in_range(column: str, low: int, high: int) -> Rule:
    """Require a value between ``low`` and ``high``, inclusive."""
    return Rule(column, "range", f"{quoted(column)} NOT BETWEEN {low} AND {high}")


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Return a row's violations as comma-separated ``column:rule`` pairs, or null if it is valid."""
    return concat_matching_names(
        {f"{rule.column}:{rule.name}": F.expr(rule.broken_if) for rule in rules}
    )


def count_rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count checked rows and violations in a single scan, returning one row per rule."""
    rule_counts = (
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(F.expr(rule.broken_if)).alias("violations"),
        )
        for rule in rules
    )
    return df.agg(F.array(*rule_counts).alias("findings")).select(F.inline("findings"))


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with their ``row_count`` and ``distinct_rows``."""
    row_counts = (
        df.where(all_not_null(key))
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
    )
    key_counts = row_counts.groupBy(*key).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return key_counts.where(F.col("row_count") > 1)


def find_conflicting_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The non-null keys with differing rows, with ``distinct_rows`` and ``conflict_columns``."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    conflicts = concat_matching_names(
        {name: has_conflict(name) for name in df.columns if name not in key}
    )
    return (
        df.where(all_not_null(key))
        .distinct()
        .groupBy(*key)
        .agg(F.count("*").alias("distinct_rows"), conflicts.alias("conflict_columns"))
        .where(F.col("distinct_rows") > 1)
    )


def find_key_violations(
    primary_keys: DataFrame, foreign_keys: Sequence[DataFrame] = ()
) -> DataFrame:
    """Check key uniqueness and referential integrity in a single pass.

    All inputs must contain only the key columns. Null foreign keys are not violations.
    Returns the key values whose ``row_count`` in ``primary_keys`` is not 1.
    """
    return (
        union_all(
            [
                primary_keys.withColumn("_held", F.lit(True)),
                *(df.dropna() for df in foreign_keys),
            ]
        )
        .groupBy(*primary_keys.columns)
        .agg(F.count("_held").alias("row_count"))
        .where("row_count != 1")
    )


def dense_keys_are_valid(primary_keys: DataFrame, foreign_keys: DataFrame) -> bool:
    """Return whether the integer ``key`` of each ``table`` would pass `find_key_violations`.

    Adjacent keys are first packed into 64-bit bitmaps. For sequentially assigned keys, this
    reduces the number of shuffled rows by a factor of 64.
    """
    bitmask = "shiftleft(1L, int(key & 63))"
    key_bits = (
        df.selectExpr("table", "shiftright(key, 6) AS block", f"{bitmask} AS {role}")
        for role, df in (("held", primary_keys), ("wanted", foreign_keys))
    )
    has_violation = F.expr(
        "count(held) > bit_count(bit_or(held)) OR bit_or(wanted) & ~zeroifnull(bit_or(held)) != 0"
    )
    blocks = (
        union_all(key_bits)
        .groupBy("table", "block")
        .agg(has_violation.alias("is_broken"))
    )
    return blocks.where("is_broken").isEmpty()
