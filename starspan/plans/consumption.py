"""Incremental batch loading that processes every row exactly once across runs.

Each run first registers landed data in the store's append-only `ledger`. The store tracks its
progress per table and batch. Anything beyond that is a new batch, a batch that was completed late,
or an additional delivery for a batch that was already loaded.
"""

import logging
from collections import deque
from collections.abc import Callable, Sequence
from datetime import datetime

from starspan.plans.extracts import Extracts
from starspan.plans.ledger import Received, register_deliveries
from starspan.sources.scratch import resolve_output_dir
from starspan.sources.store import BatchSizes, TableStore

# Loads whole batches: ``apply_fn(store, batches)``.
ApplyFn = Callable[[TableStore, Received], object]
# Applies late-arriving rows: ``repair(store, all rows of the consumed batches, late rows only)``.
RepairFn = Callable[[TableStore, Received, Received], object]

_log = logging.getLogger(__name__)


class MissingRowsError(RuntimeError):
    """The ledger is missing rows the store has consumed, so new rows cannot be identified."""


class BatchError(RuntimeError):
    """A failure in a known ``batch``, so the loader does not need to bisect to find it."""

    def __init__(self, batch: datetime):
        super().__init__(f"stopped in batch {batch}")
        self.batch = batch


def consume_table_batches(
    raw: Extracts, table: str, output_dir: str | None, apply_fn: ApplyFn, **options
) -> TableStore:
    """Run `process_pending_batches` for one table, using the store in ``output_dir``."""
    store = TableStore(raw.spark, resolve_output_dir(raw.spark, output_dir))
    return process_pending_batches(store, raw, [table], apply_fn, **options)


def order_independent_repair(apply_fn: ApplyFn) -> RepairFn:
    """Build a repair function for order-independent loads, which apply late rows like any others."""
    return lambda store, _, late: apply_fn(store, late)


def process_pending_batches(
    store: TableStore,
    raw: Extracts,
    tables: Sequence[str],
    apply_fn: ApplyFn,
    *,
    also_reads: Sequence[str] = (),
    wait_for_all: bool = False,
    batches_per_load: int | None = None,
    repair: RepairFn | None = None,
    after: datetime = datetime.min,
) -> TableStore:
    """Pass whole batches to ``apply_fn``, oldest first, until all landed data is consumed.

    Each load's output is published atomically with its progress record. A failed multi-batch load
    is bisected and retried, so everything before a bad batch is published before that batch's
    error is raised. After a `BatchError`, this takes only one more load. The result is always the
    same as processing everything in a single run.

    Args:
        tables: The tables whose rows make up a batch.
        also_reads: Other tables that ``apply_fn`` reads, which are also checked for late rows.
        wait_for_all: Whether to defer a batch until all ``tables`` have rows for it. A deferred
            batch does not block others.
        batches_per_load: Maximum number of batches per load. Defaults to all pending batches.
        repair: Handles out-of-order rows. Without it, the store rolls back to before their batch
            and reprocesses from there. Readers see the old tables until it has caught up.
        after: Batches at or before this time are never loaded.

    Raises:
        MissingRowsError: If the store's ledger was lost. Nothing is changed.
    """
    table_names = [*tables, *also_reads]
    raw = register_deliveries(store, raw, table_names).where(
        lambda delivery: delivery.batch > after
    )
    batch_sizes = raw.inventory(table_names)
    is_ready = all if wait_for_all else any
    for batch, consumed in store.consumed.items():
        received = batch_sizes.get(batch, {})
        if incomplete := {
            name
            for name in table_names
            if received.get(name, 0) < consumed.get(name, 0)
        }:
            raise MissingRowsError(
                f"the ledger lacks rows of {sorted(incomplete)} in batch {batch}"
            )
    target_sizes = store.consumed | {
        batch: counts
        for batch, counts in batch_sizes.items()
        if is_ready(table in counts for table in tables)
    }

    published = set(store.consumed)
    watermark = max(store.consumed, default=after)
    history = raw.only(batch for batch in target_sizes if batch <= watermark)
    if (late := history.beyond(store.consumed)).batches:
        if repair:
            with store.all_or_nothing():
                store.consumed |= {batch: target_sizes[batch] for batch in late.batches}
                repair(store, history, late)
            store.publish()
        else:
            store.return_to(_latest_in_order_version(store, target_sizes))

    pending = sorted(target_sizes.keys() - store.consumed.keys())
    load_size = batches_per_load or max(len(pending), 1)
    loads = deque(
        pending[start : start + load_size]
        for start in range(0, len(pending), load_size)
    )
    if not loads and not store.version:
        loads.append([])
    deferred_error = None
    while loads:
        batches = loads.popleft()
        try:
            with store.all_or_nothing():
                store.consumed |= {batch: target_sizes[batch] for batch in batches}
                apply_fn(store, raw.only(batches))
        except Exception as error:
            if len(batches) < 2:
                raise
            if isinstance(error, BatchError) and error.batch in batches:
                preceding = batches[: batches.index(error.batch)]
                deferred_error, loads = error, deque([preceding] if preceding else [])
                continue
            _log.warning(
                "%d batches failed together and go on in halves: %s",
                len(batches),
                error,
            )
            midpoint = (len(batches) + 1) // 2
            loads.extendleft([batches[midpoint:], batches[:midpoint]])
        else:
            if store.consumed.keys() >= published:
                store.publish()
    if deferred_error:
        raise deferred_error
    return store


def _latest_in_order_version(store: TableStore, target_sizes: BatchSizes) -> TableStore:
    """Return the latest store version whose consumed batches are a prefix of the target batches."""
    oldest_first = sorted(target_sizes.items())
    snapshots = (
        TableStore(store.spark, store.folder, version)
        for version in range(store.version, -1, -1)
    )
    return next(
        snapshot
        for snapshot in snapshots
        if sorted(snapshot.consumed.items()) == oldest_first[: len(snapshot.consumed)]
    )
