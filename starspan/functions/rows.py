"""Row-level expressions over multiple columns."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, LongType, StringType

from starspan.functions.text import normalize_text

_MAX_DECIMAL_PRECISION = 38


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def first_matching_label(conditions: dict[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def hashable_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> list[Column]:
    """Make columns (default: all) hashable in Spark by casting any that contain maps to strings."""
    return [F.expr(expr) for expr in _hashable_exprs(df, columns)]


def fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Compute a 64-bit hash of the columns (default: all) that is sensitive to null positions.

    Plain ``xxhash64`` skips nulls, so ``('a', null)`` and ``(null, 'a')`` would collide.
    """
    hash_args = ", ".join(
        f"{expr}, {expr} IS NULL" for expr in _hashable_exprs(df, columns)
    )
    return F.expr(f"xxhash64({hash_args})")


def widest_type(data_type: DataType) -> DataType:
    """Return the widest type that a column of ``data_type`` can be promoted to."""
    if isinstance(data_type, DecimalType):
        return DecimalType(_MAX_DECIMAL_PRECISION, data_type.scale)
    return LongType() if isinstance(data_type, IntegralType) else data_type


def checksum(df: DataFrame) -> Column:
    """Return `content_hash` as a decimal so it can be summed across rows without overflow."""
    return content_hash(df).cast("decimal(20, 0)")


def content_hash(df: DataFrame) -> Column:
    """Compute a 64-bit hash of a row.

    The hash ignores column order and null values, and casts numbers to their `widest_type`, so it
    is stable when schema evolution adds or widens a column.
    """
    names = sorted(df.columns)
    columns = dict(zip(names, hashable_columns(df, names), strict=True))
    for field in df.schema:
        if (widened_type := widest_type(field.dataType)) != field.dataType:
            columns[field.name] = columns[field.name].cast(widened_type)
    hash_args = (
        arg
        for name, col in columns.items()
        for arg in (F.when(col.isNotNull(), name), col)
    )
    return F.xxhash64(*hash_args)


def comparison_struct(
    df: DataFrame, columns: Sequence[str], ignore_case: bool = True
) -> Column:
    """Build a struct of the columns for change detection. Equal structs mean a row is unchanged.

    The comparison is null-safe. With ``ignore_case``, `normalize_text` is applied to strings.
    """
    schema = df.schema
    return F.struct(
        *(
            (
                normalize_text(F.col(name)).alias(name)
                if ignore_case and isinstance(schema[name].dataType, StringType)
                else name
            )
            for name in columns
        )
    )


def _hashable_exprs(df: DataFrame, columns: Sequence[str] | None) -> list[str]:
    dtypes = dict(df.dtypes)
    return [
        f"string({quoted(name)})" if "map<" in dtypes[name] else quoted(name)
        for name in columns or dtypes
    ]
