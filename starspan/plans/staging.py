"""Staging transforms that convert raw extracts into dimension rows.

Each transform takes the source rows and the extracts that hold its lookup tables. Lookups join
within the same batch and never add or drop rows. Other raw columns pass through unchanged, so a
dimension only has to declare a column to include it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.functions.calendar import UNKNOWN_DATE
from starspan.functions.clock import instant
from starspan.functions.text import full_name, has_latin_letter
from starspan.operators.skew import lookup
from starspan.plans.consumption import consume_table_batches
from starspan.plans.extracts import Extracts
from starspan.plans.tracker import ITEM_DATES
from starspan.sources.layout import Table
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.store import TableStore
from starspan.sources.tables import conform_to_schema

STAGED_WORK_ITEMS = Table("stg_work_item")

_STAGED_WORK_ITEM_SCHEMA = """
    source_work_item_id string, start_date date, target_date date, completed_date date, sla int,
    priority string, valid_from timestamp_ntz, valid_to timestamp_ntz, current_flag boolean
"""
# Output columns of the staging jobs.
_ITEM_COLUMNS = (BATCH_COLUMN, "work_item_id", *ITEM_DATES, "sla", "priority")
_PERSON_COLUMNS = (
    "staff_id",
    "staff_name",
    "role_name",
    "image_url",
    "start_date",
    "end_date",
)
_STAFF_COLUMNS = (BATCH_COLUMN, *_PERSON_COLUMNS, "manager_id", "current_flag")


def shape_work_items(items: DataFrame, raw: Extracts) -> DataFrame:
    """Cast each work item's timestamps to dates and look up its priority label."""
    priorities = _code_names(
        raw["raw_priority"], "priority_id", "description", "priority"
    )
    date_columns = {name: F.to_date(name) for name in ITEM_DATES}
    return lookup(items, priorities, ["priority_id", BATCH_COLUMN]).withColumns(
        date_columns
    )


def shape_staff(staff: DataFrame, raw: Extracts) -> DataFrame:
    """Add full names and role names, and flag staff still employed at the batch time as current.

    Placeholder entries, whose names have no Latin letter, are dropped.
    """
    roles = _code_names(raw["raw_staff_role"], "role_id", "role_name", "role_name")
    staff_with_role = lookup(
        staff.where(has_latin_letter(staff_name())), roles, ["role_id", BATCH_COLUMN]
    )
    return staff_with_role.withColumns(
        {
            "staff_name": staff_name(),
            "start_date": F.to_date("start_date"),
            "end_date": F.to_date("end_date"),
            "current_flag": F.coalesce("end_date", instant(UNKNOWN_DATE))
            > F.col(BATCH_COLUMN),
        }
    )


def shape_employees(staff: DataFrame, raw: Extracts) -> DataFrame:
    """Apply `shape_staff` to employees assigned at least one work item in the same batch."""
    assignees = (
        raw["raw_work_item"]
        .select(F.col("assigned_to").alias("staff_id"), BATCH_COLUMN)
        .distinct()
    )
    return shape_staff(
        lookup(staff, assignees, ["staff_id", BATCH_COLUMN], "semi"), raw
    )


def shape_locations(locations: DataFrame, raw: Extracts) -> DataFrame:
    """Add the county and postcode columns as nulls if they are missing from the source."""
    missing_columns = (
        name for name in ("county", "office_postcode") if name not in locations.columns
    )
    return locations.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    )


def shape_statuses(statuses: DataFrame, raw: Extracts) -> DataFrame:
    """Use the raw description as both the status name and the status description."""
    description = F.col("description")
    return statuses.withColumns(
        {"status_name": description, "status_description": description}
    )


def staff_name() -> Column:
    """Return the full name expression for a raw staff row."""
    return full_name(F.col("forename"), F.col("surname"))


def staff_faults() -> dict[str, Column]:
    """Return the conditions under which `shape_staff` drops a raw row, keyed by rejection reason."""
    return {"no_latin_letter": ~has_latin_letter(staff_name())}


def stage_work_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw work items, transformed for the work item dimension."""
    raw = Extracts.in_folder(spark, data_dir)
    return shape_work_items(raw["raw_work_item"], raw).select(*_ITEM_COLUMNS)


def stage_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw managers, transformed for the manager dimension."""
    raw = Extracts.in_folder(spark, data_dir)
    return shape_staff(raw["raw_manager"], raw).select(*_STAFF_COLUMNS)


def stage_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw employees with assigned work items, transformed for the employee dimension."""
    raw = Extracts.in_folder(spark, data_dir)
    return shape_employees(raw["raw_employee"], raw).select(*_STAFF_COLUMNS)


def truncate_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with each new batch of work items and return its contents.

    The table never mixes rows from different loads, and readers never see a partial write.
    """

    def overwrite_staging(store: TableStore, batch: Extracts) -> None:
        transformed = shape_work_items(batch["raw_work_item"], batch)
        renamed = transformed.withColumnRenamed("work_item_id", "source_work_item_id")
        defaults = {"valid_from": F.col(BATCH_COLUMN), "current_flag": F.lit(True)}
        store.replace(
            STAGED_WORK_ITEMS,
            conform_to_schema(renamed, _STAGED_WORK_ITEM_SCHEMA, defaults),
        )

    raw = Extracts.in_folder(spark, data_dir)
    options = {"also_reads": ["raw_priority"], "batches_per_load": 1}
    store = consume_table_batches(
        raw, "raw_work_item", output_dir, overwrite_staging, **options
    )
    return store.read(STAGED_WORK_ITEMS)


def _code_names(
    codes: DataFrame, key: str, label_column: str, output_column: str
) -> DataFrame:
    """Deduplicate a code table to one label per code and batch, keeping the minimum."""
    return codes.groupBy(key, BATCH_COLUMN).agg(
        F.min(label_column).alias(output_column)
    )
