"""Fact loading: look up dimension keys, quarantine rejected rows, and merge the rest."""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starspan.concurrency import run_concurrently
from starspan.functions.clock import instant, timestamp_array
from starspan.functions.rows import first_matching_label
from starspan.operators.skew import NO_HOT_KEYS, HotKeys
from starspan.operators.star import (
    DimensionLookup,
    with_date_time_keys,
    lookup_surrogate_keys,
)
from starspan.operators.timespan import (
    TimespanSpec,
    affected_spans_filter,
    timespan_changes,
)
from starspan.operators.transactions import (
    TransactionSpec,
    as_transactions,
    new_transactions_range_partitioned,
)
from starspan.operators.updates import filter_new_rows
from starspan.plans.dimension_merge import get_used_keys, read_member_versions
from starspan.plans.extracts import Extracts
from starspan.sources.layout import (
    PARTITION_GROUP,
    Table,
    month_partition_expr,
    get_partition_group,
)
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.scratch import Stage, cut_lineage, staging_area
from starspan.sources.store import TableStore

# Adds a lookup's surrogate key to a DataFrame: ``fn(df, lookup)`` or ``fn(df, lookup, hot_keys)``.
KeyLookupFn = Callable[..., DataFrame]
RowListener = Callable[[DataFrame], None]


@dataclass(frozen=True)
class FactLoad:
    """Configuration for a fact load: its source table and dimension lookups.

    Attributes:
        name: Name of the load. Its quarantine table is ``rejected_<name>``.
        spec: The fact spec. Its attributes must include each lookup's surrogate key.
        source: Name of the raw source table.
        links: Dimension lookups. Unmatched rows are rejected as ``<dimension>_unknown``.
        columns: Source columns to select. Defaults to all.
        shape: Enriches rows with the columns that the lookups need from other tables. It must not
            add or drop rows or change source keys. It may run lookups itself where that involves
            fewer rows.
        also_reads: The tables that ``shape`` reads, with their join columns as in `DimensionLoad`.
        faults: Returns additional rejection conditions by reason. These are checked first.
        retry: Whether to retry a rejected row in every later batch until it is accepted.
    """

    name: str
    spec: TimespanSpec | TransactionSpec
    source: str
    links: tuple[DimensionLookup, ...]
    columns: tuple[str, ...] = ("*",)
    shape: Callable[[DataFrame, Extracts, KeyLookupFn], DataFrame] | None = None
    also_reads: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    faults: Callable[[], dict[str, Column]] = dict
    retry: bool = False

    def __post_init__(self):
        if missing := [
            lookup.key
            for lookup in self.links
            if lookup.key not in self.spec.attributes
        ]:
            raise ValueError(
                f"the fact of {self.name} does not keep the keys {missing}"
            )
        if isinstance(self.spec, TimespanSpec) and self.spec.batch != BATCH_COLUMN:
            raise ValueError(
                f"the fact of {self.name} must take its batch from {BATCH_COLUMN}"
            )

    @property
    def table(self) -> Table:
        """The target fact table."""
        return fact_table(self.spec)

    @property
    def quarantine(self) -> Table:
        """The table of source rows rejected in their original batch, each with its ``reason``."""
        return Table(f"rejected_{self.name}", part_by=BATCH_COLUMN)

    @property
    def recoveries(self) -> Table:
        """The table of distinct ``rejected`` rows accepted on retry in batch ``recovered_at``."""
        return Table(f"recovered_{self.name}")


def fact_table(spec: TimespanSpec | TransactionSpec) -> Table:
    """Return the fact's layout, partitioned by transaction month or by span start and end month.

    The table is bucketed by its full grain, because the durable key alone would put a hot entity
    in a single bucket and therefore a single task.
    """
    if isinstance(spec, TransactionSpec):
        return Table("fact", spec.grain, f"{spec.dates[0][0]} div 100", bucketed=True)
    partitioning = {
        "part_by": month_partition_expr("start_ts"),
        "shelf_by": _end_month("end_ts"),
    }
    return Table(
        "fact", spec.grain, numbered_by=spec.row_id, bucketed=True, **partitioning
    )


def spans_between(
    store: TableStore, fact: Table, start_date: date, end_date: date
) -> DataFrame:
    """Return the stored spans that overlap the inclusive range ``start_date`` to ``end_date``.

    Partition pruning skips the files of spans that start in a later month or end in an earlier one.
    """
    stored_table = store[fact]
    months = [day.replace(day=1).isoformat() for day in (start_date, end_date)]
    folders = stored_table.folders(
        partition for partition in stored_table.parts if partition <= months[1]
    )
    spans_df = stored_table.read(
        [folder for folder in folders if get_partition_group(folder) >= months[0]]
    )
    ends_after_start = F.isnull("end_ts") | (F.col("end_ts") > instant(start_date))
    return spans_df.where(ends_after_start & (F.to_date("start_ts") <= end_date))


def resolve_dimension_keys(
    load: FactLoad, raw: Extracts, dimensions: TableStore, rows: DataFrame | None = None
) -> DataFrame:
    """Return every source row with its surrogate keys or its rejection ``reason``.

    The dimensions must already be loaded for all of the rows' batches.

    Args:
        rows: Rows to use instead of the source table.
    """

    def lookup_key(
        df: DataFrame, lookup: DimensionLookup, hot: HotKeys = NO_HOT_KEYS
    ) -> DataFrame:
        versions_df = read_member_versions(
            dimensions, lookup.dimension, lookup.by, *input_dfs
        )
        return lookup_surrogate_keys(df, versions_df, lookup, hot)

    rows = raw[load.source].select(*load.columns) if rows is None else rows
    input_dfs = [rows, *(raw[name] for name in load.also_reads)]
    source_join_keys = [
        lookup.by for lookup in load.links if set(lookup.by) <= set(rows.columns)
    ]
    raw.probe(load.source, source_join_keys)
    rows = load.shape(rows, raw, lookup_key) if load.shape else rows
    reasons = load.faults()
    for lookup in load.links:
        if lookup.key not in rows.columns:
            hot = (
                raw.hot_keys(load.source, *lookup.by)
                if lookup.by in source_join_keys
                else NO_HOT_KEYS
            )
            rows = lookup_key(rows, lookup, hot)
        reasons[f"{lookup.dimension.name}_unknown"] = F.isnull(lookup.key)
    reasons |= {f"no_{name}": F.isnull(name) for name in load.spec.required}
    return rows.withColumn("reason", first_matching_label(reasons))


def accepted_rows(resolved_df: DataFrame) -> DataFrame:
    """Return the rows from `resolve_dimension_keys` that have no rejection reason."""
    return resolved_df.where(F.isnull("reason"))


def rejected_rows(load: FactLoad, raw: Extracts, resolved_df: DataFrame) -> DataFrame:
    """Return the source columns and ``reason`` of the rows rejected by `resolve_dimension_keys`."""
    source_columns = raw[load.source].select(*load.columns).columns
    return resolved_df.where(F.isnotnull("reason")).select(*source_columns, "reason")


def load_fact(
    store: TableStore,
    raw: Extracts,
    load: FactLoad,
    on_accept: RowListener | None = None,
) -> DataFrame:
    """Resolve keys for complete new batches, quarantine rejects, and `merge_accepted` the rest.

    Args:
        on_accept: Called with the accepted rows, before they are merged.
    """

    def merge(accepted_df: DataFrame) -> DataFrame:
        if on_accept:
            on_accept(accepted_df)
        return merge_accepted(store, accepted_df, load.spec)

    with staging_area(store.spark) as stage:
        unused_columns = {lookup.valid_from for lookup in load.links} - {
            None,
            *load.spec.attributes,
        }
        resolved_df = stage(
            resolve_dimension_keys(load, raw, store).drop(*unused_columns)
        )
        accepted_df = accepted_rows(resolved_df)
        quarantine_rejects = partial(
            store.append, load.quarantine, rejected_rows(load, raw, resolved_df)
        )
        if not load.retry:
            return run_concurrently(
                store.spark, partial(merge, accepted_df), quarantine_rejects
            )[0]
        quarantine_rejects()
        recovered_df = _retry_rejects(store, raw, load, stage).drop(*unused_columns)
        return merge(accepted_df.unionByName(recovered_df))


def merge_accepted(
    store: TableStore, source: DataFrame, spec: TimespanSpec | TransactionSpec
) -> DataFrame:
    """Merge rows with resolved dimension keys into the store's fact table.

    Returns:
        The changed rows, each with its ``merge_action`` and its ``old_loaded_at``.
    """
    if isinstance(spec, TransactionSpec):
        table = fact_table(spec)
        incoming_df = as_transactions(source, spec)
        existing_df = store.beside(table, incoming_df)
        inserts_df = new_transactions_range_partitioned(
            existing_df, incoming_df, spec, store.places(table)
        )
        inserts_df = store.append(table, inserts_df, gather=False)
        return inserts_df.withColumns(
            {"merge_action": F.lit("INSERT"), "old_loaded_at": instant(None)}
        )
    changes = fact_changes(store, source, spec)
    # Assigning row IDs has already materialized the rows.
    changes = changes if spec.row_id else cut_lineage(changes)
    apply_changes(store, changes, spec)
    return changes


def fact_growth(changes: DataFrame) -> Counter:
    """Return the net row count change per batch, attributing each row to its earliest batch."""
    owning_batch = F.when(F.col("merge_action") != "DELETE", F.col("first_loaded_at"))
    growth = Counter()
    for old_batch, batch, row_count in (
        changes.groupBy("old_loaded_at", owning_batch).count().collect()
    ):
        growth[batch] += row_count
        growth[old_batch] -= row_count
    return growth


def merge_fact(
    store: TableStore, source: DataFrame, spec: TimespanSpec, hot: HotKeys | None = None
) -> DataFrame:
    """Merge source rows into the store's timespan fact and return the changed rows."""
    return apply_changes(store, fact_changes(store, source, spec, hot), spec)


def fact_changes(
    store: TableStore, source: DataFrame, spec: TimespanSpec, hot: HotKeys | None = None
) -> DataFrame:
    """Compute the `timespan_changes` needed to merge source rows into the store's fact table."""
    table = fact_table(spec)
    affected_df = store.get(table, narrow=affected_spans_filter(source, spec))
    return timespan_changes(affected_df, source, spec, hot, get_used_keys(store, table))


def apply_changes(
    store: TableStore, changes: DataFrame, spec: TimespanSpec
) -> DataFrame:
    """Upsert only the `fact_changes`: new spans as inserts, changed spans as correction rows.

    A correction's partition group is the later of its old and new end months. This ensures that a
    read pruned by end month never sees a span without the correction that shortens it.
    """
    old_end_month = F.when(
        F.col("merge_action") != "INSERT", F.expr(_end_month("old_end_ts"))
    )
    partition_group = F.greatest(F.expr(_end_month("end_ts")), old_end_month).alias(
        PARTITION_GROUP
    )
    upserts_df = changes.select(*spec.columns, "merge_action", partition_group)
    return store.upsert(fact_table(spec), upserts_df, derive=with_date_time_keys)


def _end_month(end: str) -> str:
    """Return a SQL expression for the month of ``end``, or 9999-12-01 if it is null."""
    return f"least({month_partition_expr(end)}, DATE '9999-12-01')"


def _retry_rejects(
    store: TableStore, raw: Extracts, load: FactLoad, stage: Stage
) -> DataFrame:
    """Retry pending rejects; record and return each recovered row in its first accepting batch."""
    rejected_df = (
        store.read(load.quarantine).select(F.struct("*").alias("rejected")).distinct()
    )
    later_batches = F.filter(
        timestamp_array(raw.batches),
        lambda batch: batch > F.col("rejected")[BATCH_COLUMN],
    )
    attempts_df = (
        filter_new_rows(store.get(load.recoveries), rejected_df, ["rejected"])
        .select("rejected", "rejected.*")
        .withColumn(BATCH_COLUMN, F.explode(later_batches))
    )
    accepted_df = accepted_rows(resolve_dimension_keys(load, raw, store, attempts_df))
    first_accepted = F.min_by(
        F.struct(*accepted_df.drop("rejected").columns), BATCH_COLUMN
    ).alias("first")
    recovered_df = stage(accepted_df.groupBy("rejected").agg(first_accepted))
    recovery_log_df = recovered_df.select(
        "rejected", F.col("first")[BATCH_COLUMN].alias("recovered_at")
    )
    store.append(load.recoveries, recovery_log_df)
    return recovered_df.select("first.*")
