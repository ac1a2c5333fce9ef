"""Load any declared star schema from landed extracts and publish its tables atomically."""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspan.concurrency import run_concurrently
from starspan.functions.calendar import CALENDAR_START_DATE
from starspan.functions.clock import instant
from starspan.operators.calendars import date_dimension, time_dimension
from starspan.operators.constraints import dense_keys_are_valid, find_key_violations
from starspan.operators.sieve import Sieve
from starspan.operators.skew import HotKeys, lookup
from starspan.operators.star import (
    END_KEYS,
    START_KEYS,
    DimensionLookup,
    with_date_time_keys,
)
from starspan.operators.timespan import TimespanSpec
from starspan.plans.consumption import process_pending_batches
from starspan.plans.dimension_merge import (
    DimensionLoad,
    dimension_table,
    evolve_dimension_schemas,
    merge_dimensions,
    read_member_versions,
)
from starspan.plans.extracts import Extracts
from starspan.plans.fact_load import FactLoad, RowListener, fact_growth, load_fact
from starspan.plans.ledger import Received, register_deliveries
from starspan.plans.repair import LateArrivalRepair
from starspan.sources.layout import ADDED, CORRECTED, Table
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.scratch import staging_area
from starspan.sources.store import TableStore
from starspan.sources.tables import create_literal_df, union_with_label, union_all

DIM_DATE = Table("dim_date")
DIM_TIME = Table("dim_time")
LOAD_LOG = Table("load_log")

_CALENDAR_KEYS = {DIM_DATE: "date_key", DIM_TIME: "time_key"}
_LOAD_LOG_SCHEMA = (
    f"{BATCH_COLUMN} timestamp_ntz, run_no int, raw_rows bigint, fact_rows bigint"
)
_MAX_VIOLATIONS_SHOWN = 10

StepListener = Callable[[str, Sequence[datetime]], None]
ChangeListener = Callable[[Mapping[Table, DataFrame]], None]

_log = logging.getLogger(__name__)


class IntegrityError(RuntimeError):
    """Raised when a load would publish a duplicate key or an orphaned foreign key."""


@dataclass(frozen=True)
class Star:
    """Declarative definition of a star schema.

    Attributes:
        tables: The raw tables that must all have rows for a batch before it is loaded.
        dimensions: The dimensions, in any order.
        fact: The optional fact. The calendar dimensions it references are included automatically.
    """

    tables: tuple[str, ...]
    dimensions: tuple[DimensionLoad, ...]
    fact: FactLoad | None = None

    def __post_init__(self):
        dim_names = {load.spec.name for load in self.dimensions}
        for load in filter(None, (*self.dimensions, self.fact)):
            if not _can_load(load, self.tables, dim_names):
                raise ValueError(
                    f"the star lacks a table or dimension that {load.source} needs"
                )

    def within(self, tables: Collection[str]) -> "Star":
        """Return a star that requires the given raw tables, limited to what they can populate."""
        dimensions, dim_names = self.dimensions, None
        while dim_names != (dim_names := {load.spec.name for load in dimensions}):
            dimensions = tuple(
                load for load in dimensions if _can_load(load, tables, dim_names)
            )
        has_fact = self.fact and _can_load(self.fact, tables, dim_names)
        return Star(tuple(sorted(tables)), dimensions, self.fact if has_fact else None)

    def with_columns(self, dimension: str, **roles: Sequence[str]) -> "Star":
        """Declare more ``versioned``, ``overwritten`` or ``untracked`` columns for a dimension."""
        loads = {load.spec.name: load for load in self.dimensions}
        spec = loads[dimension].spec
        columns = {
            role: (*getattr(spec, role), *added) for role, added in roles.items()
        }
        loads[dimension] = replace(loads[dimension], spec=replace(spec, **columns))
        return replace(self, dimensions=tuple(loads.values()))


def log_step(step: str, batches: Sequence[datetime]) -> None:
    """Report the progress of a load to the Python logger."""
    _log.info("%s: %s", step, ", ".join(map(str, batches)))


def load_star(
    store: TableStore,
    raw: Extracts,
    star: Star,
    *,
    batches_per_load: int | None = None,
    run_no: int | None = None,
    replay: bool = False,
    on_step: StepListener = log_step,
    on_accept: RowListener | None = None,
    on_change: ChangeListener | None = None,
) -> TableStore:
    """Load and publish the landed data for the star's ready batches, oldest first.

    Batches missing a table stay pending without blocking others. Late-arriving batches and files
    give the same result as if they had arrived on time. Only affected rows are corrected, and
    remaining versions and spans keep their surrogate keys. If a batch fails, earlier batches are
    published, the error is raised, and the next run resumes from the failed batch. Newly declared
    dimension columns are added first. See `consumption.process_pending_batches`, `repair` and
    `evolve_dimension_schemas`.

    Args:
        batches_per_load: Number of batches to merge and publish together. Defaults to all pending
            batches, which is fastest. Does not affect the result.
        run_no: Run number for the load log. Defaults to the highest logged number plus one.
        replay: Whether to handle late-arriving rows by reloading their batch and all later ones.
            Always enabled for a fact that retries rejected rows.
        on_step: Called with the batches before each step: ``dimensions``, ``fact``, ``checks`` and
            ``log``.
        on_accept: Called with the accepted fact rows of whole batches, before they are merged.
        on_change: Called with the changed rows of each table, before they are published.
    """
    raw = register_deliveries(store, raw, star.tables)
    evolve_dimension_schemas(store, raw, star.dimensions)
    run_by_batch = {
        entry[BATCH_COLUMN]: entry.run_no for entry in _read_load_log(store)
    }
    run_no = run_no or max(run_by_batch.values(), default=0) + 1

    def run_steps(
        batches: Sequence[datetime], dim_step: Callable, fact_step: Callable
    ) -> None:
        on_step("dimensions", batches)
        changed = dim_step(star.dimensions)
        on_step("fact", batches)
        table = star.fact and star.fact.table
        written = {}
        count_growth = Counter
        existing_folders = (
            {*store[table].folders()} if table and table in store else set()
        )
        changed |= fact_step(star.fact) if star.fact else {}
        on_step("checks", batches)
        if table in changed:
            # Scan the new files: they already contain the calendar keys and allow column pruning.
            new_folders = (
                folder
                for folder in store[table].folders()
                if folder not in existing_folders
            )
            written[table] = store[table].scan(new_folders, kinds=(ADDED, CORRECTED))
            count_growth = partial(fact_growth, changed[table])
        validate_keys = partial(check_keys, store, star, changed | written)
        _, growth = run_concurrently(store.spark, validate_keys, count_growth)
        on_step("log", batches)
        write_load_log(
            store, dict.fromkeys(store.batches, run_no) | run_by_batch, growth
        )
        if on_change:
            on_change(changed)

    def load_batches(_: TableStore, raw: Received) -> None:
        def run_dim_step(loads: Sequence[DimensionLoad]) -> dict[Table, DataFrame]:
            merge = partial(merge_dimensions, store, raw, loads)
            return run_concurrently(
                store.spark, merge, partial(write_calendars, store, star)
            )[0]

        def run_fact_step(fact: FactLoad) -> dict[Table, DataFrame]:
            return {fact.table: load_fact(store, raw, fact, on_accept)}

        run_steps(raw.batches, run_dim_step, run_fact_step)

    def repair_late_arrivals(_: TableStore, raw: Received, late: Received) -> None:
        with staging_area(store.spark) as stage:
            repairer = LateArrivalRepair(store, raw, late, stage)
            run_steps(late.batches, repairer.repair_dimensions, repairer.repair_fact)

    return process_pending_batches(
        store,
        raw,
        star.tables,
        load_batches,
        wait_for_all=True,
        batches_per_load=batches_per_load,
        repair=(
            None if replay or (star.fact and star.fact.retry) else repair_late_arrivals
        ),
        after=adopted_at(store),
    )


def adopted_at(store: TableStore) -> datetime:
    """Return the cutoff up to which the star was built externally, or ``datetime.min`` if none."""
    return datetime.fromisoformat(
        store.notes.get("adopted_at", datetime.min.isoformat())
    )


def get_star_tables(star: Star) -> list[Table]:
    """Return the tables published by a load of the star."""
    loads = [*filter(None, (star.fact, *star.dimensions))]
    calendars = dict.fromkeys(_calendar_foreign_keys(star).values())
    return [
        *(load.table for load in loads),
        *calendars,
        *(load.quarantine for load in loads),
        LOAD_LOG,
    ]


def check_keys(
    store: TableStore,
    star: Star,
    changed: Mapping[Table, DataFrame],
    other_fact: DataFrame | None = None,
) -> None:
    """Raise `IntegrityError` if the changed rows violate uniqueness or referential integrity.

    Keys must be unique, each member may have at most one open version, and foreign keys must
    resolve. Rows whose ``merge_action`` is ``DELETE`` must not be referenced. The stored fact is
    read only for that last check, and only key columns are read from the dimensions.

    Args:
        other_fact: External fact rows, for which only the foreign keys are checked.
    """
    fact = star.fact
    loads = [load for load in star.dimensions if load.table in changed]
    upserts = {table: _exclude_deletes(df) for table, df in changed.items()}
    key_columns = {load.table: load.spec.surrogate_key for load in star.dimensions}
    checks = [_open_version_violations(store, loads, changed)] if loads else []
    references = [
        (
            upserts[load.table],
            {key_columns[load.table]: load.table} | _dimension_foreign_keys(load.links),
        )
        for load in loads
    ]
    references += _references_to_deleted(store, star, changed)
    if fact and (fact_df := upserts.get(fact.table, other_fact)) is not None:
        calendar_fks = _calendar_foreign_keys(star)
        key_columns |= {table: _CALENDAR_KEYS[table] for table in calendar_fks.values()}
        fact_df = (
            fact_df
            if calendar_fks.keys() <= set(fact_df.columns)
            else with_date_time_keys(fact_df)
        )
        references.append((fact_df, _dimension_foreign_keys(fact.links) | calendar_fks))
        if fact.table in upserts:
            checks.append(
                find_key_violations(
                    union_with_label(
                        "table", {"fact": fact_df.select(*fact.spec.grain)}
                    )
                )
            )
    if not checks:
        return

    # Each fact row has many foreign keys, so group by integer table ID, which is cheaper than name.
    table_ids = {table: table_id for table_id, table in enumerate(key_columns)}
    primary_keys = union_all(
        store.read(table).select(F.lit(table_ids[table]), key).toDF("table", "key")
        for table, key in key_columns.items()
    )
    foreign_keys = [
        _unpivot_foreign_keys(df, targets, table_ids) for df, targets in references
    ]
    violations, keys_valid = run_concurrently(
        store.spark,
        lambda: _sample_violations(checks),
        lambda: dense_keys_are_valid(primary_keys, union_all(foreign_keys)),
    )
    if not keys_valid:
        table_name = F.lit([table.name for table in key_columns])[F.col("table")]
        violations += _sample_violations(
            [
                find_key_violations(primary_keys, foreign_keys).withColumn(
                    "table", table_name
                )
            ]
        )
    if violations:
        raise IntegrityError("; ".join(violations))


def write_calendars(store: TableStore, star: Star) -> None:
    """Write the calendar dimensions the fact references, with offsets from the latest batch."""
    as_of = store.batches[-1].date() if store.batches else CALENDAR_START_DATE
    calendars = _calendar_foreign_keys(star).values()
    jobs = []
    if DIM_DATE in calendars:
        jobs.append(lambda: store.replace(DIM_DATE, date_dimension(store.spark, as_of)))
    if DIM_TIME in calendars and DIM_TIME not in store:
        jobs.append(lambda: store.replace(DIM_TIME, time_dimension(store.spark)))
    run_concurrently(store.spark, *jobs)


def write_load_log(
    store: TableStore, run_by_batch: Mapping[datetime, int], growth: Counter
) -> None:
    """Log the fact row count after each batch, adding cumulative growth to the logged counts."""
    row_counts = {
        entry[BATCH_COLUMN]: entry.fact_rows for entry in _read_load_log(store)
    }
    entries, logged_count, total_growth = [], 0, 0
    for batch in store.batches:
        logged_count = row_counts.get(batch, logged_count)
        total_growth = total_growth + growth[batch]
        entries.append(
            (
                batch,
                run_by_batch[batch],
                sum(store.consumed[batch].values()),
                logged_count + total_growth,
            )
        )
    store.replace(
        LOAD_LOG, create_literal_df(store.spark, entries, _LOAD_LOG_SCHEMA).coalesce(1)
    )


def with_labels(
    df: DataFrame, store: TableStore, labels: Mapping[DimensionLookup, Sequence[str]]
) -> DataFrame:
    """Replace surrogate keys with columns or SQL expressions from the referenced dimension rows."""
    labelled_df = df
    hot_keys_per_link = HotKeys.of_each(df, [[link.key] for link in labels])
    for (link, columns), hot_keys in zip(labels.items(), hot_keys_per_link):
        spec = link.dimension
        versions = store.read(dimension_table(spec))
        versions = versions.selectExpr(f"{spec.surrogate_key} AS {link.key}", *columns)
        labelled_df = lookup(labelled_df, versions, [link.key], hot=hot_keys).drop(
            link.key
        )
    return labelled_df


def table_sizes(store: TableStore, star: Star) -> DataFrame:
    """Return total and open row counts for each dimension and the fact, with the latest batch."""

    def count_rows(table: Table, open_condition: str) -> DataFrame:
        if (df := store.get(table)) is None:
            df, open_condition = store.spark.range(0), "false"
        return df.selectExpr(
            "count(*) AS row_count", f"count_if({open_condition}) AS open_rows"
        )

    counts = {
        load.table.name: count_rows(load.table, "valid_to IS NULL")
        for load in star.dimensions
    }
    if fact := star.fact:
        is_timespan = isinstance(fact.spec, TimespanSpec)
        counts[fact.table.name] = count_rows(
            fact.table, "end_ts IS NULL" if is_timespan else "false"
        )
    latest_batch = instant(max(store.batches, default=None))
    return union_with_label("table_name", counts).withColumn(
        "last_loaded_at", latest_batch
    )


def _can_load(
    load: DimensionLoad | FactLoad, tables: Collection[str], dim_names: set
) -> bool:
    has_tables = {load.source, *load.also_reads}.issubset(tables)
    return has_tables and all(link.dimension.name in dim_names for link in load.links)


def _calendar_foreign_keys(star: Star) -> dict[str, Table]:
    """Map each date or time key of the fact to the calendar dimension it references."""
    if star.fact is None:
        return {}
    if isinstance(star.fact.spec, TimespanSpec):
        return dict(zip((*START_KEYS, *END_KEYS), (DIM_DATE, DIM_TIME) * 2))
    return {name: DIM_DATE for name, _ in star.fact.spec.dates}


def _dimension_foreign_keys(links: Sequence[DimensionLookup]) -> dict[str, Table]:
    return {link.key: dimension_table(link.dimension) for link in links}


def _unpivot_foreign_keys(
    df: DataFrame, targets: dict[str, Table], table_ids: dict[Table, int]
) -> DataFrame:
    """Unpivot foreign-key columns into rows of ``table`` ID and ``key``, in a single scan."""
    pairs = ", ".join(
        f"{table_ids[table]}, bigint({column})" for column, table in targets.items()
    )
    return df.selectExpr(f"stack({len(targets)}, {pairs}) AS (table, key)")


def _sample_violations(checks: Sequence[DataFrame]) -> list[str]:
    violations = union_all(
        check.selectExpr("to_json(struct(*)) AS finding") for check in checks
    )
    return [
        violation
        for (violation,) in violations.orderBy("finding").head(_MAX_VIOLATIONS_SHOWN)
    ]


def _open_version_violations(
    store: TableStore,
    loads: Sequence[DimensionLoad],
    changed: Mapping[Table, DataFrame],
) -> DataFrame:
    """Return the changed dimension members that have more than one open version."""

    def get_open_version_keys(load: DimensionLoad) -> DataFrame:
        key = [*load.spec.business_key]
        label = F.lit(f"open {load.table.name}")
        changed_keys = changed[load.table].select(*key)
        open_versions = read_member_versions(store, load.spec, key, changed_keys).where(
            "valid_to IS NULL"
        )
        affected_df = open_versions.join(changed_keys, key, "semi")
        return affected_df.select(
            label.alias("table"), F.to_json(F.struct(*key)).alias("key")
        )

    return find_key_violations(union_all(map(get_open_version_keys, loads)))


def _exclude_deletes(df: DataFrame) -> DataFrame:
    return df.where("merge_action != 'DELETE'") if "merge_action" in df.columns else df


def _references_to_deleted(
    store: TableStore, star: Star, changed: Mapping[Table, DataFrame]
) -> Iterator[tuple[DataFrame, dict[str, Table]]]:
    """Yield stored rows that may reference a deleted version, with their foreign-key mapping."""
    for load in filter(None, (*star.dimensions, star.fact)):
        for link in load.links:
            parent_df = changed.get(dimension_table(link.dimension))
            if parent_df is None or "merge_action" not in parent_df.columns:
                continue
            if not (deleted_df := parent_df.where("merge_action = 'DELETE'")).isEmpty():
                key_filter = Sieve.of(deleted_df, [link.dimension.surrogate_key])
                child_df = store.read(
                    load.table, narrow=partial(key_filter.keep, key=[link.key])
                )
                yield child_df, _dimension_foreign_keys([link])


def _read_load_log(store: TableStore) -> list:
    return [] if (log_df := store.get(LOAD_LOG)) is None else log_df.collect()
