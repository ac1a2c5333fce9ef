"""The five dimensions of the work-item star schema, and standalone jobs to load them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspan.operators.scd import DimensionSpec
from starspan.operators.skew import HotKeys, lookup
from starspan.operators.star import DimensionLookup
from starspan.plans import staging
from starspan.plans.dimension_load import load_dimensions
from starspan.plans.dimension_merge import DimensionLoad
from starspan.plans.extracts import Extracts
from starspan.plans.tracker import ITEM_DATES, ITEM_KEY
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.store import TableStore
from starspan.sources.tables import union_all

_STAFF_DETAILS = ("staff_name", "role_name", "start_date", "end_date")
_STAFF_COLUMNS = ("staff_sk", "staff_id", "staff_name", "role_name", "image_url")
_VALIDITY = ("valid_from", "valid_to", "current_flag")
_ROLES = {"raw_staff_role": {"role_id": "role_id"}}

WORK_ITEM = DimensionLoad(
    DimensionSpec(
        name="work_item",
        surrogate_key="work_item_sk",
        business_key=ITEM_KEY,
        versioned=(*ITEM_DATES, "sla", "priority"),
    ),
    source="raw_work_item",
    shape=staging.shape_work_items,
    also_reads={"raw_priority": {"priority_id": "priority_id"}},
)
MANAGER = DimensionLoad(
    DimensionSpec(
        name="manager",
        surrogate_key="staff_sk",
        business_key=("staff_id",),
        versioned=_STAFF_DETAILS,
        overwritten=("image_url",),
    ),
    source="raw_manager",
    shape=staging.shape_staff,
    also_reads=_ROLES,
    faults=staging.staff_faults,
)
EMPLOYEE = DimensionLoad(
    DimensionSpec(
        name="employee",
        surrogate_key="staff_sk",
        business_key=("staff_id",),
        versioned=(*_STAFF_DETAILS, "manager_sk"),
        overwritten=("image_url",),
    ),
    source="raw_employee",
    shape=staging.shape_employees,
    also_reads=_ROLES | {"raw_work_item": {"staff_id": "assigned_to"}},
    links=(DimensionLookup(MANAGER.spec, by=("manager_id",), key="manager_sk"),),
    faults=staging.staff_faults,
)
LOCATION = DimensionLoad(
    DimensionSpec(
        name="location",
        surrogate_key="location_sk",
        business_key=("location_id",),
        versioned=("office_name", "city", "county", "office_postcode"),
    ),
    source="raw_location",
    shape=staging.shape_locations,
)
STATUS = DimensionLoad(
    DimensionSpec(
        name="status",
        surrogate_key="status_sk",
        business_key=("status_id",),
        overwritten=("status_name", "status_description"),
    ),
    source="raw_status",
    shape=staging.shape_statuses,
)
DIMENSIONS = (WORK_ITEM, MANAGER, EMPLOYEE, LOCATION, STATUS)


def read_dimension(store: TableStore, load: DimensionLoad) -> DataFrame:
    """Read a stored dimension, dropping the ``opened_current`` column used internally by merges."""
    return store.read(load.table).drop("opened_current")


def load_dim_work_item(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the work item dimension, tracking dates, SLA and priority as SCD Type 2."""
    store = load_dimensions(
        Extracts.in_folder(spark, data_dir), [WORK_ITEM], output_dir
    )
    return read_dimension(store, WORK_ITEM)


def load_dim_manager(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the manager dimension: name, role and dates are SCD Type 2, the image URL is Type 1."""
    store = load_dimensions(Extracts.in_folder(spark, data_dir), [MANAGER], output_dir)
    return read_dimension(store, MANAGER).select(
        *_STAFF_COLUMNS, "start_date", "end_date", *_VALIDITY
    )


def load_dim_employee(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load managers, then employees, and return each employee version with its manager version.

    An employee version references one manager version, so a new manager version also creates a new
    employee version.
    """
    store = load_dimensions(
        Extracts.in_folder(spark, data_dir), [EMPLOYEE, MANAGER], output_dir
    )
    managers = read_dimension(store, MANAGER).select(
        F.col("staff_sk").alias("manager_sk"),
        F.col("staff_id").alias("manager_id"),
        F.col("valid_from").alias("manager_valid_from"),
    )
    employees = read_dimension(store, EMPLOYEE)
    hot_keys = HotKeys.of(employees, "manager_sk")
    return lookup(employees, managers, ["manager_sk"], hot=hot_keys).select(
        *_STAFF_COLUMNS,
        "start_date",
        "end_date",
        "manager_id",
        "manager_valid_from",
        *_VALIDITY
    )


def load_dim_location(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the location dimension, tracking office name and address as SCD Type 2."""
    store = load_dimensions(Extracts.in_folder(spark, data_dir), [LOCATION], output_dir)
    return read_dimension(store, LOCATION)


def load_dim_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the status dimension, keeping the latest name and description per code (SCD Type 1)."""
    store = load_dimensions(Extracts.in_folder(spark, data_dir), [STATUS], output_dir)
    return read_dimension(store, STATUS)


def merge_all_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all five dimensions and report their growth per batch."""
    store = load_dimensions(Extracts.in_folder(spark, data_dir), DIMENSIONS, output_dir)
    return dimension_growth(store, DIMENSIONS)


def dimension_growth(store: TableStore, loads: Sequence[DimensionLoad]) -> DataFrame:
    """Count new keys, new versions and cumulative rows per dimension and batch that added rows.

    Counts come from the validity columns: a version that expires in a batch has a successor there.
    """
    periods = union_all(
        store.read(load.table).select(
            F.lit(load.spec.name).alias("dimension_name"), "opened_current", *_VALIDITY
        )
        for load in loads
    )
    events = periods.unpivot(
        ["dimension_name", "opened_current"],
        ["valid_from", "valid_to"],
        "bound",
        BATCH_COLUMN,
    ).dropna(subset=BATCH_COLUMN)
    row_delta = F.when(F.col("bound") == "valid_from", 1).otherwise(-1)
    per_batch = events.groupBy("dimension_name", BATCH_COLUMN).agg(
        F.sum(row_delta).alias("new_keys"),
        F.count_if(row_delta < 0).alias("new_versions"),
        F.count_if(row_delta > 0).alias("total_rows"),
        F.sum(F.when(F.col("opened_current"), row_delta).otherwise(0)).alias(
            "current_rows"
        ),
    )
    cumulative_window = Window.partitionBy("dimension_name").orderBy(BATCH_COLUMN)
    return per_batch.withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in ("total_rows", "current_rows")
        }
    )
