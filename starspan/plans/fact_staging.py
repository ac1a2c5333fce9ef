"""Fact staging: resolve each history row to the dimension versions current in its batch."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.functions.clock import round_to_second
from starspan.operators.screening import flag_conflicts
from starspan.operators.skew import HotKeys, lookup
from starspan.operators.star import (
    END_KEYS,
    START_KEYS,
    DimensionLookup,
    flag_current,
    with_date_time_keys,
)
from starspan.plans.consumption import ApplyFn, process_pending_batches
from starspan.plans.dimension_load import load_dimensions
from starspan.plans.dimensions import DIMENSIONS, EMPLOYEE, LOCATION, STATUS, WORK_ITEM
from starspan.plans.extracts import Extracts
from starspan.plans.fact_load import (
    FactLoad,
    KeyLookupFn,
    accepted_rows,
    resolve_dimension_keys,
    rejected_rows,
)
from starspan.plans.ledger import Received, register_deliveries
from starspan.plans.tracker import ITEM_KEY, STAYS, find_hot_item_keys
from starspan.sources.layout import Table
from starspan.sources.schemas import BATCH_COLUMN, RAW_TABLES
from starspan.sources.scratch import resolve_output_dir, staging_area
from starspan.sources.store import TableStore

ITEM_LOOKUP = DimensionLookup(
    WORK_ITEM.spec, ITEM_KEY, "work_item_sk", "item_valid_from", current_only=True
)
STAFF_LOOKUP = DimensionLookup(
    EMPLOYEE.spec, ("assigned_to",), "staff_sk", "staff_valid_from", current_only=True
)
LOCATION_LOOKUP = DimensionLookup(
    LOCATION.spec,
    ("location_id",),
    "location_sk",
    "location_valid_from",
    current_only=True,
)
STATUS_LOOKUP = DimensionLookup(
    STATUS.spec, ("status_id",), "status_sk", current_only=True
)
FACT_LOOKUPS = (ITEM_LOOKUP, STAFF_LOOKUP, LOCATION_LOOKUP, STATUS_LOOKUP)
SURROGATE_KEYS = tuple(dim_lookup.key for dim_lookup in FACT_LOOKUPS)

# Staging flags one row as current per combination of these columns.
STAGED_ENTITY = (BATCH_COLUMN, *ITEM_KEY, "location_id")
_CURRENT_FLAG_COLUMNS = (*STAGED_ENTITY, "status_id")

# Computing the current flag already clusters the rows by batch.
STAGED_FACT = Table("stg_fact", part_by=BATCH_COLUMN, gathered=False)

# Natural keys and valid-from timestamps of the dimension versions that a staged row references.
VERSION_COLUMNS = (
    "work_item_id",
    "item_valid_from",
    "staff_id",
    "staff_valid_from",
    "location_id",
    "location_valid_from",
    "status_id",
)

# The history columns used by the fact load.
HISTORY_COLUMNS = (
    BATCH_COLUMN,
    "history_id",
    "work_item_id",
    "status_id",
    "location_id",
    "start_date",
    "end_date",
)


def shape_history(history: DataFrame, raw: Extracts, point: KeyLookupFn) -> DataFrame:
    """Enrich each row with the dimension versions of its item and its assignee in that batch."""
    items_df = (
        flag_conflicts(raw["raw_work_item"], ITEM_KEY)
        .select(*ITEM_KEY, BATCH_COLUMN, "assigned_to", "is_conflict")
        .transform(point, ITEM_LOOKUP)
        .transform(point, STAFF_LOOKUP, raw.hot_keys("raw_work_item", "assigned_to"))
        .withColumnRenamed("assigned_to", "staff_id")
    )
    return lookup(
        history, items_df, [*ITEM_KEY, BATCH_COLUMN], hot=find_hot_item_keys(raw)
    )


def history_faults() -> dict[str, Column]:
    """Return rejection conditions for history rows, other than an unknown location or status."""
    return {
        "no_start": F.isnull("start_date"),
        "item_missing": F.isnull("is_conflict"),
        "item_conflict": F.col("is_conflict"),
        "staff_not_current": F.isnull(STAFF_LOOKUP.key),
    }


HISTORY = FactLoad(
    name="history",
    spec=replace(STAYS, attributes=("location_id", *SURROGATE_KEYS), row_id="rn"),
    source="raw_state_history",
    links=FACT_LOOKUPS,
    columns=HISTORY_COLUMNS,
    shape=shape_history,
    also_reads={"raw_work_item": {"work_item_id": "work_item_id"}},
    faults=history_faults,
)


def ingest_and_load_dimensions(
    raw: Extracts, folder: str
) -> tuple[Received, TableStore]:
    """Register all raw tables in a ledger shared by the folder's stores, then load dimensions."""
    raw = register_deliveries(TableStore(raw.spark, folder), raw, RAW_TABLES)
    return raw, load_dimensions(raw, DIMENSIONS, f"{folder}/dimensions")


def consume_history(
    raw: Extracts, folder: str, apply_fn: ApplyFn, **options
) -> TableStore:
    """Process pending history batches for a job that also depends on the dimensions."""
    return process_pending_batches(
        TableStore(raw.spark, folder), raw, RAW_TABLES, apply_fn, **options
    )


def with_reported_calendar_keys(history: DataFrame) -> DataFrame:
    """Add date and time keys for the start and end reported in each history row."""
    start = round_to_second(F.col("start_date"))
    end = round_to_second(F.col("end_date"))
    return with_date_time_keys(history.withColumns({"start_ts": start, "end_ts": end}))


def stage_fact_rows(
    resolved_df: DataFrame, hot: HotKeys, labels: Sequence[str] = VERSION_COLUMNS
) -> DataFrame:
    """Add calendar keys to accepted rows, deduplicate, and flag the latest per `STAGED_ENTITY`.

    Args:
        labels: The `VERSION_COLUMNS` to keep. All are determined by the surrogate keys.
    """
    output_columns = (BATCH_COLUMN, *labels, *SURROGATE_KEYS, *START_KEYS, *END_KEYS)
    keyed_df = with_reported_calendar_keys(accepted_rows(resolved_df)).select(
        *dict.fromkeys(output_columns + _CURRENT_FLAG_COLUMNS)
    )
    flagged_df = flag_current(keyed_df, STAGED_ENTITY, "status_id", hot, distinct=True)
    return flagged_df.select(*output_columns, "is_current")


def load_staged_fact(
    raw: Extracts,
    dimensions: TableStore,
    folder: str,
    labels: Sequence[str] = VERSION_COLUMNS,
) -> DataFrame:
    """Append the `stage_fact_rows` output for any new batches and return the full staging table."""
    unused_columns = {"history_id", *VERSION_COLUMNS} - {
        *labels,
        *_CURRENT_FLAG_COLUMNS,
    }

    def stage_batches(store: TableStore, batches: Extracts) -> None:
        with staging_area(store.spark) as stage:
            resolved_df = stage(
                accepted_rows(
                    resolve_dimension_keys(HISTORY, batches, dimensions)
                ).drop(*unused_columns)
            )
            store.append(
                STAGED_FACT,
                stage_fact_rows(resolved_df, find_hot_item_keys(batches), labels),
            )

    return consume_history(raw, folder, stage_batches).read(STAGED_FACT)


def fact_stage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the dimensions, then stage each history batch as fact rows that reference them."""
    raw = Extracts.in_folder(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    raw, dimensions = ingest_and_load_dimensions(raw, folder)
    return load_staged_fact(raw, dimensions, f"{folder}/staged").drop(*SURROGATE_KEYS)


def fact_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the history rows that staging rejects, so that none is silently dropped."""
    raw = Extracts.in_folder(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    raw, dimensions = ingest_and_load_dimensions(raw, folder)

    def quarantine_rejects(store: TableStore, batches: Extracts) -> None:
        resolved_df = resolve_dimension_keys(HISTORY, batches, dimensions)
        store.append(HISTORY.quarantine, rejected_rows(HISTORY, batches, resolved_df))

    return consume_history(raw, f"{folder}/quarantine", quarantine_rejects).read(
        HISTORY.quarantine
    )
