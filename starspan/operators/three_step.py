"""The legacy fact merge: insert, transition, close.

It reproduces a warehouse loaded by these rules, including their bugs: it loses state changes that
fall on the same date or at the same time of day, and can leave overlapping intervals. New
warehouses should use `starspan.operators.timespan`.

Source and target both have the four date and time keys and ``is_current``. Source rows are
distinct, and at most one per entity is current. Every join matches a row to at most one other.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starspan.functions.rows import all_of, any_of
from starspan.operators.sieve import Sieve
from starspan.operators.skew import NO_HOT_KEYS, HotKeys, lookup
from starspan.operators.star import END_KEYS, START_KEYS
from starspan.operators.updates import update_where
from starspan.sources.scratch import cut_lineage
from starspan.sources.tables import union_all


@dataclass(frozen=True)
class ThreeStepSpec:
    """The three join keys used by the merge.

    Attributes:
        identity: Columns that determine whether a source row already exists in the fact table.
        entity: Columns that identify the entity whose current row is closed by a state change.
        guard: Columns on which an existing current row blocks step 1 from inserting another.
    """

    identity: tuple[str, ...]
    entity: tuple[str, ...]
    guard: tuple[str, ...]


def merge_three_step(
    target: DataFrame | None,
    source: DataFrame,
    spec: ThreeStepSpec,
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Merge one batch and return the fact table. Each step runs on the previous step's output.

    Args:
        hot: The source's hot keys, on columns of ``spec.guard``.
    """
    fact = source if target is None else insert_new(target, source, spec, hot)
    return close_intervals(apply_transitions(fact, source, spec), source, spec)


def three_step_changes(
    target: DataFrame | None,
    source: DataFrame,
    spec: ThreeStepSpec,
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Return the `merge_three_step` result for each identity that the batch may insert or update.

    A non-current row with a unique identity matches nothing in any step. Such target rows are
    unchanged and omitted. Such source rows are returned without a shuffle, with ``merge_action``
    ``INSERT``. All other rows have ``UPDATE`` and replace the stored rows with the same identity.
    """
    identity_hash = F.xxhash64(*spec.identity)
    counts = (
        union_all([target, source]).groupBy(identity_hash.alias("identity")).count()
    )
    duplicate_filter = Sieve.of(counts.where("count > 1"), ["identity"]).saved(
        cut_lineage
    )

    def get_merge_candidates(df: DataFrame) -> DataFrame:
        historical = duplicate_filter.keep(df.where("NOT is_current"), [identity_hash])
        return cut_lineage(df.where("is_current IS NOT FALSE").unionByName(historical))

    target_candidates = None if target is None else get_merge_candidates(target)
    merged = merge_three_step(
        target_candidates, get_merge_candidates(source), spec, hot
    )
    inserts = duplicate_filter.drop(source.where("NOT is_current"), [identity_hash])
    actions = {"UPDATE": merged, "INSERT": inserts}
    return union_all(
        df.withColumn("merge_action", F.lit(action)) for action, df in actions.items()
    )


def insert_new(
    target: DataFrame,
    source: DataFrame,
    spec: ThreeStepSpec,
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Step 1: insert source rows with a new identity, except current rows blocked by the guard."""
    guard_keys = target.where("is_current").select(*spec.guard).distinct()
    new_rows = lookup(source, target.select(*spec.identity), spec.identity, "anti")
    inserts = lookup(
        new_rows, guard_keys, spec.guard, "anti", where=F.col("is_current"), hot=hot
    )
    return target.unionByName(cut_lineage(inserts))


def apply_transitions(
    target: DataFrame, source: DataFrame, spec: ThreeStepSpec
) -> DataFrame:
    """Step 2: close an entity's current rows where its current source row starts, and insert it.

    This applies only if both the start date and the start time differ.
    """
    successors = source.where("is_current").select(
        *spec.entity, F.struct(*source.columns).alias("_successor")
    )
    successor = F.col("_successor")
    start_changed = all_of(F.col(key) != successor[key] for key in START_KEYS)
    current = lookup(
        target.where("is_current"), successors, spec.entity, where=start_changed
    )

    new_end = {
        end: successor[start] for start, end in zip(START_KEYS, END_KEYS, strict=True)
    }
    updated = update_where(
        current, successor.isNotNull(), {**new_end, "is_current": F.lit(False)}
    )
    inserts = current.where(successor.isNotNull()).select("_successor.*").distinct()
    return (
        target.where(~F.col("is_current"))
        .unionByName(updated.drop("_successor"))
        .unionByName(inserts)
    )


def close_intervals(
    target: DataFrame, source: DataFrame, spec: ThreeStepSpec
) -> DataFrame:
    """Step 3: copy end keys and ``is_current`` from a matching source row with a greater end key.

    If several rows qualify, the one with the latest end is used. Only the latest time on each end
    date can be selected, so an interval has at most one candidate per calendar day.
    """
    join_key = list(dict.fromkeys((*spec.identity, *spec.entity)))
    end_date, end_time = END_KEYS
    update_cols = (*END_KEYS, "is_current")
    candidates = (
        source.groupBy(*join_key, end_date)
        .agg(
            F.max(end_time).alias(end_time),
            F.max_by("is_current", end_time).alias("is_current"),
        )
        .groupBy(*join_key)
        .agg(F.collect_list(F.struct(*update_cols)).alias("_ends"))
    )

    def has_greater_end_key(end: Column) -> Column:
        return any_of(end[key] > F.col(key) for key in END_KEYS)

    latest_end = F.array_max(F.filter("_ends", has_greater_end_key))
    joined = lookup(target, candidates, join_key).withColumn("_end", latest_end)
    new_values = {name: F.col("_end")[name] for name in update_cols}
    return update_where(joined, F.isnotnull("_end"), new_values).select(*target.columns)
