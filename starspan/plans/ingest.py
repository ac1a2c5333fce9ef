"""Ingest landed files into a raw table, enforcing its column constraints."""

from starspan.concurrency import run_concurrently
from starspan.operators.constraints import broken_rules
from starspan.plans.consumption import consume_table_batches, order_independent_repair
from starspan.plans.extracts import Extracts
from starspan.plans.rules import COLUMN_RULES
from starspan.sources.layout import Table
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.store import TableStore


def raw_table(name: str) -> Table:
    """Return the table for raw rows that satisfy the column constraints."""
    return Table(name, part_by=BATCH_COLUMN)


def invalid_rows_table(name: str) -> Table:
    """Return the table for invalid rows, each with its ``broken_rules`` as ``column:rule``."""
    return Table(f"rejected_{name}", part_by=BATCH_COLUMN)


def ingest(landed: Extracts, name: str, output_dir: str | None = None) -> TableStore:
    """Append each new batch of a landed table. Re-ingesting a batch is a no-op.

    Invalid rows are quarantined unchanged; values are never truncated. Late-arriving rows are
    appended to their original batch.
    """
    violations = broken_rules(COLUMN_RULES.get(name, ()))

    def append_batches(store: TableStore, batches: Extracts) -> None:
        invalid_df = (
            batches[name]
            .withColumn("broken_rules", violations)
            .dropna(subset="broken_rules")
        )
        run_concurrently(
            store.spark,
            lambda: store.append(
                raw_table(name), batches[name].where(violations.isNull())
            ),
            lambda: store.append(invalid_rows_table(name), invalid_df),
        )

    return consume_table_batches(
        landed,
        name,
        output_dir,
        append_batches,
        repair=order_independent_repair(append_batches),
    )
