"""Exactly-once ingestion of landed rows into a ledger that survives landing area cleanup.

A *delivery* is all rows of one table and batch that have landed since the last run, regardless of
how they are split into files. It is identified by its row count and checksum (the sum of its row
hashes). A duplicate of an earlier delivery is a *redelivery* and is skipped; any other delivery is
ingested in full.

The ledger tracks deliveries and seen files, and stores a copy of the ingested rows. Loads read that
copy, so each landed file is read in only one run, and late-arriving rows can be combined with the
rest of their batch after the original files have been deleted.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import partial
from operator import eq, lshift
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starspan.concurrency import run_concurrently
from starspan.functions.clock import instant
from starspan.functions.rows import content_hash
from starspan.operators.skew import HotKeys
from starspan.plans.extracts import (
    FILE_IDENTITY_SCHEMA,
    Extracts,
    LandedFiles,
    in_batches,
)
from starspan.sources.layout import Table
from starspan.sources.schemas import BATCH_COLUMN, RAW_TABLES
from starspan.sources.store import BatchSizes, TableStore
from starspan.sources.tables import create_literal_df, union_all

SEEN_FILES = Table("seen_files")

_DELIVERY_NO = "delivery_no"
# Hash chunks keyed by bit offset. Their sums are exact for up to 2^41 rows without slow decimals.
_HASH_PIECES = {0: "hash & 4194303", 22: "(hash >> 22) & 4194303", 44: "hash >> 44"}


class Delivery(NamedTuple):
    """Row count and checksum for the rows of one table and batch that landed together."""

    batch: datetime
    table: str
    rows: int
    checksum: int


class Received(Extracts):
    """Extracts that read only the selected deliveries from a ledger (all by default).

    Attributes:
        deliveries: The selected deliveries, keyed by IDs assigned in arrival order.
    """

    def __init__(
        self, ledger: TableStore, deliveries: dict[int, Delivery] | None = None
    ):
        if deliveries is None:
            entries = enumerate(ledger.notes.get("deliveries", []))
            deliveries = {
                delivery_id: Delivery(datetime.fromisoformat(batch), *rest)
                for delivery_id, (batch, *rest) in entries
            }
        super().__init__(
            ledger.spark,
            self._open,
            {delivery.batch for delivery in deliveries.values()},
        )
        self._ledger, self.deliveries = ledger, deliveries

    def only(self, batches: Iterable[datetime]) -> "Received":
        selected_batches = set(batches)
        return self.where(lambda delivery: delivery.batch in selected_batches)

    def where(self, predicate: Callable[[Delivery], bool]) -> "Received":
        """Return the deliveries that match a predicate."""
        matching = {
            delivery_id: delivery
            for delivery_id, delivery in self.deliveries.items()
            if predicate(delivery)
        }
        return self if matching == self.deliveries else Received(self._ledger, matching)

    def beyond(self, consumed: BatchSizes) -> "Received":
        """Return the deliveries not covered by the consumed row counts per batch and table."""
        cumulative_counts, pending = Counter(), {}
        for delivery_id, delivery in self.deliveries.items():
            cumulative_counts[delivery.batch, delivery.table] += delivery.rows
            if cumulative_counts[delivery.batch, delivery.table] > consumed.get(
                delivery.batch, {}
            ).get(delivery.table, 0):
                pending[delivery_id] = delivery
        return Received(self._ledger, pending)

    def inventory(self, tables: Sequence[str] = RAW_TABLES) -> BatchSizes:
        sizes = {}
        for batch, table, row_count, _ in sorted(self.deliveries.values()):
            if table in tables:
                sizes[batch][table] = (
                    sizes.setdefault(batch, {}).get(table, 0) + row_count
                )
        return sizes

    def probe(self, table: str, keys: Iterable[Sequence[str]]) -> None:
        row_count = sum(
            delivery.rows
            for delivery in self.deliveries.values()
            if delivery.table == table
        )
        if HotKeys.can_show_in(row_count):
            super().probe(table, keys)

    def _open(self, name: str) -> DataFrame:
        partitions = [
            str(delivery_id)
            for delivery_id, delivery in self.deliveries.items()
            if delivery.table == name
        ]
        return self._ledger.read(_raw_copy_table(name), partitions).drop(_DELIVERY_NO)


def get_ledger(store: TableStore) -> TableStore:
    """Return the ingestion ledger for a store."""
    return TableStore(store.spark, f"{store.folder}/ledger")


def register_deliveries(
    store: TableStore, raw: Extracts, tables: Sequence[str]
) -> Received:
    """Record the tables' new deliveries in the store's ledger and return all their deliveries.

    For `LandedFiles`, only unseen files are read; files must land atomically and be immutable.
    Other sources are compared with the ledger by content. When a batch differs, its delivery is its
    current rows minus those already received, so a batch may be appended to or reloaded. A
    redelivery that remains in such a source is tracked and excluded from later deliveries. Input
    that is already `Received` is passed through without being registered again.

    Raises:
        ValueError: If a row has a null batch timestamp. Nothing is recorded.
    """
    if not isinstance(raw, Received):
        raw = _update_ledger(get_ledger(store), raw, [*dict.fromkeys(tables)])
    return raw.where(lambda delivery: delivery.table in tables)


def _update_ledger(
    ledger: TableStore, raw: Extracts, tables: Sequence[str]
) -> Received:
    received, writes = Received(ledger), []
    redelivery_ids = previous_redelivery_ids = ledger.notes.get(
        "standing_redeliveries", []
    )
    if isinstance(raw, LandedFiles):
        new_files = _find_new_files(ledger, raw, tables).collect()
        new_extracts = raw.within(new_files)
        incoming = _summarize_deliveries(new_extracts, {name for name, *_ in new_files})
        if new_files:
            seen_df = create_literal_df(
                ledger.spark, new_files, FILE_IDENTITY_SCHEMA
            ).coalesce(1)
            writes.append(partial(ledger.append, SEEN_FILES, seen_df))
    else:
        new_extracts, incoming, redelivery_ids = _detect_new_rows_by_content(
            received, raw, tables, previous_redelivery_ids
        )

    existing = set(received.deliveries.values())
    new_deliveries = dict(
        enumerate(sorted(set(incoming) - existing), start=len(existing))
    )
    for name in tables:
        ids_by_batch = {
            delivery.batch: delivery_id
            for delivery_id, delivery in new_deliveries.items()
            if delivery.table == name
        }
        if ids_by_batch or _raw_copy_table(name) not in ledger:
            new_df = (
                new_extracts[name]
                .where(in_batches(ids_by_batch))
                .withColumn(_DELIVERY_NO, _lookup_by_batch(ids_by_batch))
            )
            writes.append(partial(ledger.append, _raw_copy_table(name), new_df))
    if writes or redelivery_ids != previous_redelivery_ids:
        run_concurrently(ledger.spark, *writes)
        entries = (
            [batch.isoformat(), *rest] for batch, *rest in new_deliveries.values()
        )
        ledger.notes["deliveries"] = [*ledger.notes.get("deliveries", []), *entries]
        ledger.notes["standing_redeliveries"] = redelivery_ids
        ledger.publish()
    return Received(ledger)


def _find_new_files(
    ledger: TableStore, raw: LandedFiles, tables: Sequence[str]
) -> DataFrame:
    """Return landed files not yet in the ledger. Folders of known tables may be missing."""
    files_df = raw.files(
        tables, optional=[name for name in tables if _raw_copy_table(name) in ledger]
    )
    seen_df = ledger.get(SEEN_FILES)
    return (
        files_df
        if seen_df is None
        else files_df.join(seen_df, files_df.columns, "anti")
    )


def _raw_copy_table(name: str) -> Table:
    """Return the table for the ledger's copy of raw rows, which is written without a shuffle."""
    return Table(name, part_by=_DELIVERY_NO, gathered=False)


def _lookup_by_batch(ids_by_batch: dict[datetime, int]) -> Column:
    """Map each row's batch to its delivery ID, or -1 if it has none."""
    cases = (
        F.when(F.col(BATCH_COLUMN) == instant(batch), delivery_id)
        for batch, delivery_id in ids_by_batch.items()
    )
    return F.coalesce(*cases, F.lit(-1))


def _summarize_deliveries(raw: Extracts, tables: Iterable[str]) -> list[Delivery]:
    """Compute one `Delivery` (row count and checksum) per batch and table."""
    if not (dfs_by_table := raw.opened(tables)):
        return []
    hashed_df = union_all(
        df.select(
            BATCH_COLUMN,
            F.lit(table_index).alias("table"),
            content_hash(df).alias("hash"),
        )
        for table_index, df in enumerate(dfs_by_table.values())
    )
    sum_exprs = (F.sum(F.expr(chunk)) for chunk in _HASH_PIECES.values())
    totals_df = hashed_df.groupBy(BATCH_COLUMN, "table").agg(F.count("*"), *sum_exprs)
    table_names = [*dfs_by_table]
    deliveries = [
        Delivery(
            batch,
            table_names[table_index],
            row_count,
            sum(map(lshift, chunk_sums, _HASH_PIECES)),
        )
        for batch, table_index, row_count, *chunk_sums in totals_df.collect()
    ]
    if null_batch_tables := sorted(
        delivery.table for delivery in deliveries if delivery.batch is None
    ):
        raise ValueError(
            f"rows of {', '.join(null_batch_tables)} have no {BATCH_COLUMN}"
        )
    return deliveries


def _aggregate_deliveries(
    deliveries: Iterable[Delivery],
) -> dict[tuple[datetime, str], Delivery]:
    """Sum delivery row counts and checksums per batch and table."""
    totals = {}
    for batch, table, row_count, checksum in deliveries:
        subtotal = totals.get((batch, table), Delivery(batch, table, 0, 0))
        totals[batch, table] = Delivery(
            batch, table, subtotal.rows + row_count, subtotal.checksum + checksum
        )
    return totals


def _detect_new_rows_by_content(
    received: Received,
    raw: Extracts,
    tables: Sequence[str],
    previous_redelivery_ids: Sequence[int],
) -> tuple[Extracts, list[Delivery], list[int]]:
    """Find new rows in non-file sources by comparing their content with the ledger.

    Args:
        previous_redelivery_ids: One delivery ID per duplicate copy in the source at the last check.

    Returns:
        The new rows, their deliveries, and the IDs of the redeliveries currently in the source.
    """
    actual = _aggregate_deliveries(_summarize_deliveries(raw, tables))
    recorded = received.deliveries
    expected = _aggregate_deliveries(
        recorded[delivery_id] for delivery_id in (*recorded, *previous_redelivery_ids)
    )
    already_seen = {
        *recorded.values(),
        *_aggregate_deliveries(recorded.values()).values(),
        *expected.values(),
    }
    changed = set(actual.values()) - already_seen
    updated = {delivery for delivery in changed if delivery[:2] in expected}
    # A batch with fewer rows than before was truncated, which also removed its redeliveries.
    retained_keys = {
        key
        for key in actual.keys() & expected.keys()
        if actual[key].rows >= expected[key].rows
    }
    retained_keys |= {
        (batch, table) for batch, table in expected if table not in tables
    }
    redelivery_ids = [
        delivery_id
        for delivery_id in previous_redelivery_ids
        if recorded[delivery_id][:2] in retained_keys
    ]

    def read_added_rows(name: str) -> DataFrame:
        batches = [delivery.batch for delivery in updated if delivery.table == name]
        source_df = raw.only(batches)[name]
        if not batches:
            return source_df
        existing = received.only(batches)
        redelivered_dfs = (
            existing.where(partial(eq, recorded[delivery_id]))[name]
            for delivery_id in redelivery_ids
        )
        return source_df.exceptAll(
            union_all([source_df.limit(0), existing[name], *redelivered_dfs])
        )

    def read_all_new_rows(name: str) -> DataFrame:
        batches = [
            delivery.batch for delivery in changed - updated if delivery.table == name
        ]
        return raw.only(batches)[name].unionByName(read_added_rows(name))

    added = _summarize_deliveries(
        Extracts(raw.spark, read_added_rows), {delivery.table for delivery in updated}
    )
    new_redelivery_ids = [
        delivery_id for delivery_id, delivery in recorded.items() if delivery in added
    ]
    return (
        Extracts(raw.spark, read_all_new_rows),
        [*changed - updated, *added],
        [*redelivery_ids, *new_redelivery_ids],
    )
