"""Load a separate warehouse for each downstream system once its mapped raw tables have landed."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspan.concurrency import run_concurrently
from starspan.functions.clock import instant
from starspan.functions.text import normalize_text
from starspan.operators.timespan import affected_spans_filter, open_span_growth
from starspan.plans.extracts import Extracts
from starspan.plans.fact_load import fact_growth
from starspan.plans.ledger import register_deliveries
from starspan.plans.star_load import Star, load_star, log_step
from starspan.plans.warehouse import WORK_ITEM_STAR
from starspan.sources.layout import Table
from starspan.sources.schemas import BATCH_COLUMN, RAW_TABLES
from starspan.sources.scratch import resolve_output_dir
from starspan.sources.store import TableStore
from starspan.sources.tables import create_literal_df, union_all

GROWTH_LOG = Table("growth_log")

_GROWTH_SCHEMA = f"table_name string, row_count bigint, open_rows bigint, {BATCH_COLUMN} timestamp_ntz"
_REPORT_SCHEMA = f"""
    system_name string, table_name string, {BATCH_COLUMN} timestamp_ntz, row_count bigint,
    open_rows bigint, is_last boolean
"""


def load_mapped_systems(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each system's ready batches independently of other systems, and report row counts.

    A system gets the work-item star tables whose inputs are mapped to it in ``system_table_map``.
    The result has each table's total and open row counts after every batch the system loaded.
    All systems share one ledger, so a landed file is read once even if several systems need it.
    """
    raw, folder = Extracts.in_folder(spark, data_dir), resolve_output_dir(
        spark, output_dir
    )
    stars = {
        system: WORK_ITEM_STAR.within(required_tables)
        for system, required_tables in required_tables_by_system(raw).collect()
        if set(required_tables) <= set(RAW_TABLES)
    }
    loadable_systems = [name for name, star in stars.items() if star.dimensions]
    raw = register_deliveries(
        TableStore(spark, folder),
        raw,
        [table for name in loadable_systems for table in stars[name].tables],
    )
    jobs = (
        partial(_load_system, raw, folder, name, stars[name])
        for name in loadable_systems
    )
    return union_all(
        [create_literal_df(spark, [], _REPORT_SCHEMA), *run_concurrently(spark, *jobs)]
    )


def required_tables_by_system(raw: Extracts) -> DataFrame:
    """Normalize the manually maintained mapping into raw tables ``needed`` per ``system_name``."""
    return (
        raw["system_table_map"]
        .dropna(subset="system_name")
        .groupBy(normalize_text(F.col("system_name")).alias("system_name"))
        .agg(F.collect_set(normalize_text(F.col("raw_table"))).alias("needed"))
    )


def system_folder(folder: str, system: str) -> str:
    """Return a system's unique warehouse path, sanitized so that it stays inside ``folder``."""
    slug = re.sub(r"[^a-z0-9]+", "-", system)[:40]
    return f"{folder}/system-{slug}-{sha256(system.encode()).hexdigest()[:8]}"


def _load_system(raw: Extracts, folder: str, system: str, star: Star) -> DataFrame:
    """Merge all pending batches together, and log the row count deltas of each batch.

    Late-arriving rows change the deltas of later batches, so those batches are replayed.
    """
    store = TableStore(raw.spark, system_folder(folder, system))
    current_batches, open_span_deltas = [], Counter()

    def record_step(step: str, batches: Sequence[datetime]) -> None:
        nonlocal current_batches
        current_batches = batches
        log_step(f"{system} {step}", batches)

    def record_open_span_deltas(accepted_df: DataFrame) -> None:
        nonlocal open_span_deltas
        existing_df = store.get(
            star.fact.table, narrow=affected_spans_filter(accepted_df, star.fact.spec)
        )
        open_span_deltas = Counter(
            dict(open_span_growth(existing_df, accepted_df, star.fact.spec).collect())
        )

    def build_growth_entries(table: Table, changed_df: DataFrame) -> list[tuple]:
        is_fact = star.fact and table == star.fact.table
        row_deltas, open_deltas = (
            (fact_growth(changed_df), open_span_deltas)
            if is_fact
            else _count_growth_by_batch(changed_df)
        )
        return [
            (table.name, row_deltas[batch], open_deltas[batch], batch)
            for batch in current_batches
        ]

    def log_growth(changed: Mapping[Table, DataFrame]) -> None:
        entries_per_table = run_concurrently(
            raw.spark,
            *(partial(build_growth_entries, *item) for item in changed.items()),
        )
        growth = [entry for entries in entries_per_table for entry in entries]
        store.append(
            GROWTH_LOG, create_literal_df(raw.spark, growth, _GROWTH_SCHEMA).coalesce(1)
        )

    load_star(
        store,
        raw,
        star,
        replay=True,
        on_step=record_step,
        on_accept=record_open_span_deltas,
        on_change=log_growth,
    )
    running_window = Window.partitionBy("table_name").orderBy(BATCH_COLUMN)
    running_totals = {
        name: F.sum(name).over(running_window) for name in ("row_count", "open_rows")
    }
    is_last = F.col(BATCH_COLUMN) == instant(max(store.batches, default=None))
    labels = {"system_name": F.lit(system), "is_last": is_last}
    return store.read(GROWTH_LOG).withColumns(running_totals | labels)


def _count_growth_by_batch(changed_df: DataFrame) -> tuple[Counter, Counter]:
    """Return the per-batch change in a dimension's total and open version counts."""
    bounds = changed_df.selectExpr(
        "stack(2, valid_from, 1, valid_to, -1) AS (batch, step)"
    )
    row_deltas, open_deltas = Counter(), Counter()
    for batch, sign, version_count in bounds.groupBy("batch", "step").count().collect():
        row_deltas[batch] += max(sign, 0) * version_count
        open_deltas[batch] += sign * version_count
    return row_deltas, open_deltas
