"""Define dimension sources and merge whole batches into the stored dimension tables."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.concurrency import run_concurrently
from starspan.functions.clock import instant
from starspan.operators.numbering import KeysInUse
from starspan.operators.scd import DimensionSpec, dimension_changes
from starspan.operators.screening import deduplicate_snapshots, get_rejected_rows
from starspan.operators.sieve import Sieve
from starspan.operators.skew import NO_HOT_KEYS
from starspan.operators.star import DimensionLookup, lookup_surrogate_keys
from starspan.plans.extracts import Extracts
from starspan.sources.layout import Table
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.store import TableStore

# Below this many versions, joining directly is faster than building a key prefilter (`Sieve`).
_VERSIONS_WORTH_SIEVING = 1_000_000
# The prefilter needs its own shuffle and broadcast, so it only pays off if it drops most versions.
_VERSIONS_PER_FILTER_ROW = 10


@dataclass(frozen=True)
class DimensionLoad:
    """Source and transformation settings for loading a dimension.

    Attributes:
        spec: The dimension specification.
        source: The raw source table, which contains the business key columns.
        shape: Optional transform from validated raw rows to dimension rows. It must leave the
            business key and the join keys used by ``links`` unchanged.
        links: Lookups to the parent dimensions that this one references. Parents are merged first.
        faults: Returns the named conditions under which ``shape`` rejects a raw row.
        also_reads: Other raw tables that ``shape`` reads, each with the join keys used within a
            batch, as a mapping from source columns to that table's columns. A late row in such a
            table affects only matching source rows, or its whole batch if no keys are given.
        columns: The source columns that describe a member. Defaults to all. A member is skipped
            in any batch where its rows conflict on these columns.
    """

    spec: DimensionSpec
    source: str
    shape: Callable[[DataFrame, Extracts], DataFrame] | None = None
    links: tuple[DimensionLookup, ...] = ()
    faults: Callable[[], dict[str, Column]] = dict
    also_reads: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    columns: tuple[str, ...] = ("*",)

    @property
    def table(self) -> Table:
        """The target dimension table."""
        return dimension_table(self.spec)

    @property
    def quarantine(self) -> Table:
        """The table of rejected raw rows and their rejection reasons."""
        return Table(f"rejected_{self.spec.name}", part_by=BATCH_COLUMN)


def dimension_table(spec: DimensionSpec) -> Table:
    """Return the table definition for a dimension."""
    key = spec.surrogate_key
    return Table(f"dim_{spec.name}", (key,), numbered_by=key, bucketed=True)


def read_member_versions(
    store: TableStore, spec: DimensionSpec, by: Sequence[str], *tables: DataFrame
) -> DataFrame:
    """Read the stored versions of at least the dimension members referenced by the given rows.

    Args:
        by: The columns that hold a member's business key.
        tables: Candidate DataFrames. The first with all ``by`` columns supplies the filter keys.
            All versions are read if there is none, or if the dimension is small or not much
            larger than that DataFrame.
    """
    table = dimension_table(spec)
    key_sources = [df for df in tables if {*by} <= {*df.columns}]
    size = store.greatest_number(table)
    if not key_sources or size < _VERSIONS_WORTH_SIEVING:
        return store.read(table)
    if size < _VERSIONS_PER_FILTER_ROW * key_sources[0].count():
        return store.read(table)
    return store.read(
        table, narrow=partial(Sieve.of(key_sources[0], by).keep, key=spec.business_key)
    )


def get_used_keys(store: TableStore, table: Table) -> KeysInUse:
    """Return the surrogate keys already allocated for a table, without scanning it."""
    return KeysInUse(
        store.greatest_number(table), store.superseded and store.superseded.get(table)
    )


def evolve_dimension_schemas(
    store: TableStore, raw: Extracts, loads: Sequence[DimensionLoad]
) -> None:
    """Publish the columns and dimensions declared since the store's last run.

    No rows are written: existing versions read as null in a new column. The last batch loaded
    without the column is recorded so that they stay null when late rows cause them to be rebuilt.
    """
    new_columns = {
        load.table.name: {*load.spec.attributes} - {*store[load.table].columns}
        for load in loads
        if load.table in store
    }
    outdated = [
        load
        for load in loads
        if new_columns.get(load.table.name) or load.quarantine not in store
    ]
    if not (store.version and outdated):
        return
    with store.all_or_nothing():
        for batch in store.batches[-1:]:
            cutoffs = {
                f"{table}.{column}": batch.isoformat()
                for table in new_columns
                for column in new_columns[table]
            }
            store.notes["added_after"] = store.notes.get("added_after", {}) | cutoffs
        merge_dimensions(store, raw.only([]), outdated)
    store.publish()


def merge_dimensions(
    store: TableStore, raw: Extracts, loads: Sequence[DimensionLoad]
) -> dict[Table, DataFrame]:
    """Merge whole new batches into the store's dimensions and quarantine invalid rows.

    Returns:
        The versions inserted or updated in each dimension.
    """

    def merge_dimension(load: DimensionLoad) -> DataFrame:
        existing = None
        used_keys = get_used_keys(store, load.table)
        if load.table in store:
            existing = read_member_versions(
                store, load.spec, load.spec.business_key, raw[load.source]
            )
        changes = dimension_changes(
            existing, stage_dimension_rows(store, raw, load), load.spec, used_keys
        )
        return store.upsert(load.table, changes)

    def quarantine_rows(load: DimensionLoad) -> None:
        store.append(load.quarantine, skipped_rows(raw, load))

    run_merges = partial(in_dependency_order, store.spark, loads, merge_dimension)
    return run_concurrently(
        store.spark, run_merges, *(partial(quarantine_rows, load) for load in loads)
    )[0]


def in_dependency_order(
    spark: SparkSession,
    loads: Sequence[DimensionLoad],
    work: Callable[[DimensionLoad], object],
) -> dict:
    """Run ``work`` for each load, parent dimensions first, and return the results by table."""
    loads_by_name = {load.spec.name: load for load in loads}
    parents = {
        name: [link.dimension.name for link in load.links]
        for name, load in loads_by_name.items()
    }
    order = TopologicalSorter(
        {name: deps for name, deps in parents.items() if deps}
    ).static_order()
    linked_loads = [loads_by_name[name] for name in order if name in loads_by_name]

    def run_sequentially(group: Sequence[DimensionLoad]) -> dict:
        return {load.table: work(load) for load in group}

    groups = [linked_loads, *([load] for load in loads if load not in linked_loads)]
    return dict(
        ChainMap(
            *run_concurrently(
                spark, *(partial(run_sequentially, group) for group in groups)
            )
        )
    )


def stage_dimension_rows(
    store: TableStore, raw: Extracts, load: DimensionLoad
) -> DataFrame:
    """Build a dimension's merge source: deduplicate, transform and look up parent surrogate keys."""
    source = raw[load.source].select(*load.columns)
    staged = deduplicate_snapshots(source, load.spec.business_key)
    if load.shape:
        staged = load.shape(staged, raw)
    for link in load.links:
        has_join_keys = set(link.by) <= set(source.columns)
        hot_keys = raw.hot_keys(load.source, *link.by) if has_join_keys else NO_HOT_KEYS
        parents = read_member_versions(store, link.dimension, link.by, source)
        staged = lookup_surrogate_keys(staged, parents, link, hot_keys)
    for name in load.spec.attributes:
        if cutoff := store.notes.get("added_after", {}).get(
            f"{load.table.name}.{name}"
        ):
            is_after_cutoff = F.col(BATCH_COLUMN) > instant(
                datetime.fromisoformat(cutoff)
            )
            staged = staged.withColumn(name, F.when(is_after_cutoff, F.col(name)))
    return staged


def skipped_rows(raw: Extracts, load: DimensionLoad) -> DataFrame:
    """Return the raw rows that `stage_dimension_rows` rejects, each with its ``reason``."""
    source = raw[load.source].select(*load.columns)
    key = load.spec.business_key
    return get_rejected_rows(
        source, key, load.faults(), raw.hot_keys(load.source, *key)
    )
