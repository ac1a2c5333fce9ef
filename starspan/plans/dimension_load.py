"""Load any set of declared dimensions from raw extracts into a store."""

from collections.abc import Sequence
from functools import partial

from starspan.plans.consumption import process_pending_batches
from starspan.plans.dimension_merge import (
    DimensionLoad,
    evolve_dimension_schemas,
    merge_dimensions,
)
from starspan.plans.extracts import Extracts
from starspan.plans.ledger import Received, register_deliveries
from starspan.plans.repair import LateArrivalRepair
from starspan.sources.scratch import resolve_output_dir, staging_area
from starspan.sources.store import TableStore


def load_dimensions(
    raw: Extracts, loads: Sequence[DimensionLoad], output_dir: str | None = None
) -> TableStore:
    """Run `update_dimensions` on the store in ``output_dir``, which defaults to a new directory."""
    store = TableStore(raw.spark, resolve_output_dir(raw.spark, output_dir))
    return update_dimensions(store, raw, loads)


def update_dimensions(
    store: TableStore, raw: Extracts, loads: Sequence[DimensionLoad]
) -> TableStore:
    """Merge all unprocessed rows into the stored dimensions and publish them.

    Batches are loaded even if incomplete; only the warehouse load waits for all tables.
    Late-arriving rows and missed batches trigger a repair of only the affected members.
    """

    def repair_late_rows(store: TableStore, raw: Received, late: Received) -> None:
        with staging_area(store.spark) as stage:
            LateArrivalRepair(store, raw, late, stage).repair_dimensions(loads)

    sources = [load.source for load in loads]
    lookup_tables = [name for load in loads for name in load.also_reads]
    raw = register_deliveries(store, raw, [*sources, *lookup_tables])
    evolve_dimension_schemas(store, raw, loads)
    merge = partial(merge_dimensions, loads=loads)
    return process_pending_batches(
        store, raw, sources, merge, also_reads=lookup_tables, repair=repair_late_rows
    )
