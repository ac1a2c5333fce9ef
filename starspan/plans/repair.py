"""Apply late-arriving rows to a published star by business key, without reloading any batch.

A late row affects the source rows it is joined to during transformation, and an inserted or deleted
dimension version affects the rows that reference it. The members and spans of affected rows are
rebuilt from all their received rows, and only the differences are written. Dimensions are repaired
first, parents before children.

`Sieve` filters rows at scan time, so unrelated rows are not shuffled. False-positive keys are also
rebuilt, but produce no changes.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspan.concurrency import run_concurrently
from starspan.functions.clock import instant, timestamp_array
from starspan.functions.rows import checksum
from starspan.operators.scd import DimensionSpec, restate_dimension_members
from starspan.operators.sieve import Key, Sieve
from starspan.operators.timespan import (
    TimespanSpec,
    affected_spans_filter,
    restate_spans,
)
from starspan.operators.transactions import as_transactions, new_transactions
from starspan.operators.updates import differences
from starspan.plans.dimension_merge import (
    DimensionLoad,
    in_dependency_order,
    get_used_keys,
    skipped_rows,
    stage_dimension_rows,
)
from starspan.plans.extracts import Extracts, in_batches
from starspan.plans.fact_load import (
    FactLoad,
    accepted_rows,
    apply_changes,
    resolve_dimension_keys,
    rejected_rows,
)
from starspan.plans.ledger import Received
from starspan.sources.layout import Table
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.scratch import Stage, cut_lineage
from starspan.sources.store import TableStore
from starspan.sources.tables import union_all


class LateArrivalRepair:
    """Apply late rows to one store. Call `repair_dimensions`, then `repair_fact` if there is a fact.

    Args:
        raw: All rows received for the store's batches.
        late: The subset of those rows not yet reflected in the store's tables.
        stage: Materializes a DataFrame for the duration of the repair.
    """

    def __init__(self, store: TableStore, raw: Received, late: Received, stage: Stage):
        self._store = store
        self._raw = raw
        self._late = late
        self._stage = stage
        self._recent = raw.where(lambda delivery: delivery.batch >= late.batches[0])
        # Per dimension, the (business key, batch) pairs that now resolve to a different version.
        self._moved: dict[str, Sieve] = {}

    def repair_dimensions(
        self, loads: Sequence[DimensionLoad]
    ) -> dict[Table, DataFrame]:
        """Restate the members affected by late rows and return each dimension's `differences`."""
        changes = in_dependency_order(self._store.spark, loads, self._repair_dimension)
        return {table: df for table, df in changes.items() if df is not None}

    def repair_fact(self, load: FactLoad) -> dict[Table, DataFrame]:
        """Re-resolve dimension keys for the affected spans or transactions and return their changes.

        Their source rows are revalidated and moved into or out of quarantine accordingly.
        """
        if (affected_rows := self._stirred(load)) is None:
            return {}
        has_spans = isinstance(load.spec, TimespanSpec)
        key = load.spec.source_grain() if has_spans else load.spec.key
        key_filter = Sieve.of(affected_rows, key).saved(self._stage)
        raw = self._narrowed(self._raw, load, key_filter, key, reread=True)
        resolved = self._stage(resolve_dimension_keys(load, raw, self._store))
        restate = self._restate_spans if has_spans else self._restate_transactions
        rejected = rejected_rows(load, raw, resolved)
        changes, _ = run_concurrently(
            self._store.spark,
            partial(restate, load, key_filter, resolved),
            partial(
                self._restate_rejects,
                load.quarantine,
                key_filter,
                key,
                rejected,
                self._raw,
            ),
        )
        return {load.table: changes}

    def _repair_dimension(self, load: DimensionLoad) -> DataFrame | None:
        if (affected_rows := self._stirred(load)) is None:
            return None
        store = self._store
        spec = load.spec
        key = load.spec.business_key
        key_filter = Sieve.of(affected_rows, key).saved(self._stage)
        # Type 1 overwrites erase the original values from old versions, so rebuild those too.
        replayed = self._raw if spec.overwritten else self._recent
        raw = self._narrowed(replayed, load, key_filter, key)

        def restate_members() -> DataFrame:
            stored = store.read(load.table, narrow=partial(key_filter.keep, key=key))
            source = stage_dimension_rows(store, raw, load)
            used_keys = get_used_keys(store, load.table)
            changes = restate_dimension_members(
                stored, source, spec, replayed.batches[0], used_keys
            )
            store.upsert(load.table, changes.select(*spec.columns, "merge_action"))
            self._note_moves(spec, changes)
            return changes

        def update_quarantine() -> None:
            self._restate_rejects(
                load.quarantine, key_filter, key, skipped_rows(raw, load), replayed
            )

        return run_concurrently(store.spark, restate_members, update_quarantine)[0]

    def _note_moves(self, spec: DimensionSpec, changes: DataFrame) -> None:
        """Record the (business key, batch) pairs that now resolve to a different version.

        Updates to only a version's dates or attributes are skipped, because an adjacent version
        already covers any lookups they affect.
        """
        remapped = changes.where(
            "merge_action != 'UPDATE' OR opened_current != before.opened_current"
        )
        remapped = remapped.withColumn(
            BATCH_COLUMN, F.explode(timestamp_array(self._recent.batches))
        )
        remapped = remapped.where(
            f"valid_from <= {BATCH_COLUMN} AND ({BATCH_COLUMN} < valid_to) IS NOT FALSE"
        )
        key_filter = Sieve.of(remapped, [*spec.business_key, BATCH_COLUMN]).saved(
            self._stage
        )
        if not key_filter.blocks.isEmpty():
            self._moved[spec.name] = key_filter

    def _stirred(self, load: DimensionLoad | FactLoad) -> DataFrame | None:
        """Return the source rows that may be affected, or None if none can be."""
        recent = self._recent
        late_tables = {delivery.table for delivery in self._late.deliveries.values()}
        tables = [load.source, *load.also_reads]
        affected_by_table = {
            name: [self._late[name]] if name in late_tables else [] for name in tables
        }
        for link in (link for link in load.links if link.dimension.name in self._moved):
            tables_with_key = [
                name for name in tables if set(link.by) <= set(recent[name].columns)
            ]
            if tables_with_key:
                remapped_filter, name = (
                    self._moved[link.dimension.name],
                    tables_with_key[0],
                )
                affected_by_table[name].append(
                    remapped_filter.keep(recent[name], [*link.by, BATCH_COLUMN])
                )
            else:
                # The transform derives this lookup's join keys, so any source row could match.
                affected_by_table[load.source].append(recent[load.source])

        affected_dfs = affected_by_table[load.source]
        for name, join_keys in load.also_reads.items():
            if affected_by_table[name]:
                join_filter = Sieve.of(
                    union_all(affected_by_table[name]),
                    [*join_keys.values(), BATCH_COLUMN],
                )
                affected_dfs.append(
                    join_filter.keep(recent[load.source], [*join_keys, BATCH_COLUMN])
                )
        return union_all(affected_dfs) if affected_dfs else None

    def _narrowed(
        self,
        raw: Received,
        load: DimensionLoad | FactLoad,
        key_filter: Sieve,
        key: Key,
        reread: bool = False,
    ) -> Extracts:
        """Filter a load's tables to the source rows of the given keys and the lookup rows they need.

        Args:
            reread: Whether the lookup rows are read multiple times and should be materialized.
                Otherwise only the columns that the transform uses are read.
        """
        source = self._stage(key_filter.keep(raw[load.source], key))
        tables = {load.source: source}
        for name, join_keys in load.also_reads.items():
            lookup_df = Sieve.of(source, [*join_keys, BATCH_COLUMN]).keep(
                raw[name], [*join_keys.values(), BATCH_COLUMN]
            )
            tables[name] = self._stage(lookup_df) if reread else lookup_df
        return Extracts.of(**tables)

    def _restate_spans(
        self, load: FactLoad, key_filter: Sieve, resolved: DataFrame
    ) -> DataFrame:
        store, spec = self._store, load.spec
        stored = store.read(
            load.table, narrow=affected_spans_filter(resolved, spec)
        ).select(*spec.columns)
        # Spans that predate all received batches were imported and count as their own first delivery.
        is_imported = F.col("first_loaded_at") < instant(self._raw.batches[0])
        loaded = stored.where(~is_imported)
        retained = key_filter.drop(loaded, spec.grain).union(stored.where(is_imported))
        stage_tasks = (
            partial(self._stage, df)
            for df in (retained, key_filter.keep(loaded, spec.grain))
        )
        retained, to_rebuild = run_concurrently(store.spark, *stage_tasks)
        rejected = resolved.where(F.isnotnull("reason"))
        used_keys = get_used_keys(store, load.table)
        changes = restate_spans(
            retained, to_rebuild, accepted_rows(resolved), rejected, spec, used_keys
        )
        # Assigning row ids has already materialized the rows.
        changes = changes if spec.row_id else cut_lineage(changes)
        apply_changes(store, changes, spec)
        return changes

    def _restate_transactions(
        self, load: FactLoad, key_filter: Sieve, resolved: DataFrame
    ) -> DataFrame:
        store, spec = self._store, load.spec
        stored = store.read(load.table, narrow=partial(key_filter.keep, key=spec.key))
        rebuilt = new_transactions(
            None, as_transactions(accepted_rows(resolved), spec), spec
        )
        changes = cut_lineage(differences(stored, rebuilt, spec.grain))
        store.upsert(load.table, changes.drop("before"))
        return changes.withColumn("old_loaded_at", F.col("before.first_loaded_at"))

    def _restate_rejects(
        self,
        table: Table,
        key_filter: Sieve,
        key: Key,
        rejected: DataFrame,
        replayed: Received,
    ) -> None:
        """Replace the given keys' quarantined rows, rewriting only replayed batches that changed."""

        def compute_signed_checksums(df: DataFrame, sign: int) -> DataFrame:
            signed = df.select(table.part(), F.lit(sign), sign * checksum(df))
            return signed.toDF("part", "rows", "total")

        store = self._store
        rejected = self._stage(rejected)
        previous_rejects = key_filter.keep(
            store.read(table).where(in_batches(replayed.batches)), key
        )
        diff = compute_signed_checksums(rejected, 1).union(
            compute_signed_checksums(previous_rejects, -1)
        )
        diff = diff.groupBy("part").agg(F.expr("sum(rows) != 0 OR sum(total) != 0"))
        if partitions := [
            partition for partition, has_changed in diff.collect() if has_changed
        ]:
            unaffected = key_filter.drop(store.read(table, partitions), key)
            replacement = union_all(
                [unaffected, rejected.where(table.part().isin(partitions))]
            )
            store.replace_parts(table, replacement, partitions)
