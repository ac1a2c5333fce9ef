"""Row-level inserts and updates, as transformations that return a table's new state."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starspan.functions.rows import first_matching_label
from starspan.operators.skew import lookup


def filter_new_rows(
    target: DataFrame | None, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in the target, or all rows if there is no target yet."""
    if target is None:
        return rows
    return rows.join(target.select(*key), [*key], "anti").select(*rows.columns)


def upsert(target: DataFrame | None, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the target with the rows added, replacing any existing rows with the same key."""
    return (
        rows if target is None else filter_new_rows(rows, target, key).unionByName(rows)
    )


def differences(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row-level changes between two table snapshots, on the columns of ``after``.

    Keys and values use null-safe comparison. Each row has its ``merge_action`` (``INSERT``,
    ``UPDATE`` or ``DELETE``), its new values (old values for a delete), and the full previous row,
    if any, in ``before``.
    """
    value_cols = [name for name in after.columns if name not in key]
    old = before.select(F.struct(*key).alias("_key"), F.struct("*").alias("before"))
    new = after.select(
        F.struct(*key).alias("_key"), F.struct(*value_cols).alias("_after")
    )
    old_values = F.struct(*(F.col("before")[name].alias(name) for name in value_cols))
    actions = {
        "INSERT": F.isnull("before"),
        "DELETE": F.isnull("_after"),
        "UPDATE": old_values != F.col("_after"),
    }
    changed = old.join(new, "_key", "full").withColumns(
        {
            "merge_action": first_matching_label(actions),
            "_after": F.coalesce("_after", old_values),
        }
    )
    changed = changed.dropna(subset="merge_action")
    return changed.select("_key.*", "_after.*", "merge_action", "before")


def update_where(
    rows: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns in the rows that match a condition. All assignments see the old values."""
    return rows.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def update_from(
    rows: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    condition: Column,
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Update the rows that have a match in ``source``, which must have one row per join key.

    The condition and the assignments may use the columns of both tables.
    """
    joined = lookup(rows, source.withColumn("_matched", F.lit(True)), on)
    return update_where(joined, F.col("_matched") & condition, assignments).select(
        *rows.columns
    )
