"""Additional change-tracking jobs for work items and staff, each defined declaratively."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.concurrency import run_concurrently
from starspan.functions.rows import first_matching_label
from starspan.operators import scd
from starspan.operators.scd import DimensionSpec
from starspan.operators.screening import earliest_snapshots, deduplicate_snapshots
from starspan.operators.updates import filter_new_rows
from starspan.plans.consumption import consume_table_batches, order_independent_repair
from starspan.plans.dimension_load import load_dimensions
from starspan.plans.dimension_merge import DimensionLoad, dimension_table, get_used_keys
from starspan.plans.dimensions import read_dimension
from starspan.plans.extracts import Extracts
from starspan.plans.tracker import ITEM_KEY
from starspan.sources.layout import Table, month_partition_expr
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.scratch import staging_area
from starspan.sources.store import TableStore

ITEM_ASSIGNMENT = DimensionLoad(
    DimensionSpec(
        name="item_assignment",
        surrogate_key="work_item_sk",
        business_key=ITEM_KEY,
        versioned=("assigned_to", "priority_id"),
        overwritten=("description", "subject"),
        untracked=("sla",),
    ),
    source="raw_work_item",
)
REPORTING_LINE = DimensionLoad(
    DimensionSpec(
        name="reporting_line",
        surrogate_key="staff_sk",
        business_key=("staff_id",),
        versioned=("role_id", "manager_id"),
    ),
    source="raw_employee",
)
STAFF_POSTING = DimensionLoad(
    DimensionSpec(
        name="staff_posting",
        surrogate_key="staff_sk",
        business_key=("staff_id",),
        versioned=("role_id", "location_id", "manager_id"),
    ),
    source="raw_employee",
)
ITEM_OWNERSHIP = DimensionSpec(
    name="item_ownership",
    surrogate_key="work_item_sk",
    business_key=ITEM_KEY,
    versioned=("assigned_to", "priority_id"),
    overwritten=("description",),
)
ITEM_DETAILS = DimensionSpec(
    name="item_details",
    surrogate_key="work_item_sk",
    business_key=ITEM_KEY,
    overwritten=(
        "description",
        "subject",
        "assigned_to",
        "completed_date",
        "paused_until_date",
    ),
)
PERSONNEL_RECORD = DimensionSpec(
    name="personnel_record",
    surrogate_key="staff_sk",
    business_key=("staff_id",),
    versioned=(
        "forename",
        "surname",
        "role_id",
        "start_date",
        "end_date",
        "manager_id",
    ),
    overwritten=("image_url",),
)

COMMITMENTS = Table("dim_item_commitment")
CURRENT_ITEMS = Table("item_details", ITEM_KEY, month_partition_expr("inserted_at"))
ASSIGNMENT_KEYS = Table("assignment_keys")
ITEM_FEED = Table("item_changes", part_by=BATCH_COLUMN)


def scd_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track item assignee and priority as SCD Type 2, and description and subject as Type 1."""
    store = load_dimensions(
        Extracts.in_folder(spark, data_dir), [ITEM_ASSIGNMENT], output_dir
    )
    return read_dimension(store, ITEM_ASSIGNMENT)


def scd_type2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each employee's role, office and manager as SCD Type 2."""
    store = load_dimensions(
        Extracts.in_folder(spark, data_dir), [STAFF_POSTING], output_dir
    )
    return read_dimension(store, STAFF_POSTING)


def scd_type1(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each item's latest details (SCD Type 1) and count how often the values changed."""

    def upsert_items(store: TableStore, batches: Extracts) -> None:
        source = deduplicate_snapshots(batches["raw_work_item"], ITEM_KEY)
        changes = scd.type1_changes(store.get(CURRENT_ITEMS), source, ITEM_DETAILS)
        store.upsert(CURRENT_ITEMS, changes)

    raw = Extracts.in_folder(spark, data_dir)
    return consume_table_batches(raw, "raw_work_item", output_dir, upsert_items).read(
        CURRENT_ITEMS
    )


def scd_insert_new(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record each item's original priority, SLA, target date and assignee.

    The table is append-only, so later extracts cannot change the original values.
    """
    commitment_columns = ("priority_id", "sla", "target_date", "assigned_to")

    def append_new_items(store: TableStore, batches: Extracts) -> None:
        earliest = earliest_snapshots(batches["raw_work_item"], ITEM_KEY).select(
            *ITEM_KEY, *commitment_columns, F.col(BATCH_COLUMN).alias("valid_from")
        )
        store.append(
            COMMITMENTS, filter_new_rows(store.get(COMMITMENTS), earliest, ITEM_KEY)
        )

    raw = Extracts.in_folder(spark, data_dir)
    return consume_table_batches(
        raw, "raw_work_item", output_dir, append_new_items
    ).read(COMMITMENTS)


def surrogate_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each (item, assignee) pair to a stable, gap-free surrogate key."""

    def add_keys(store: TableStore, batches: Extracts) -> None:
        existing = store.get(ASSIGNMENT_KEYS)
        business_key = [*ITEM_KEY, "assigned_to"]
        mappings = scd.new_key_mappings(
            existing, batches["raw_work_item"], business_key, "assignment_sk"
        )
        store.append(ASSIGNMENT_KEYS, mappings)

    raw = Extracts.in_folder(spark, data_dir)
    store = consume_table_batches(
        raw,
        "raw_work_item",
        output_dir,
        add_keys,
        repair=order_independent_repair(add_keys),
    )
    return store.read(ASSIGNMENT_KEYS)


def scd_detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each employee snapshot by merge action and report which columns changed."""
    employees = Extracts.in_folder(spark, data_dir)["raw_employee"]
    snapshots = deduplicate_snapshots(employees, PERSONNEL_RECORD.business_key)
    return scd.classify_changes(None, snapshots, PERSONNEL_RECORD)


def merge_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new items and publish a change feed of inserted, expired and overwritten versions.

    A downstream copy of the dimension stays in sync by applying one batch partition at a time.
    """
    table = dimension_table(ITEM_OWNERSHIP)

    def merge_batches(store: TableStore, batches: Extracts) -> None:
        with staging_area(spark) as stage:
            snapshots = stage(deduplicate_snapshots(batches["raw_work_item"], ITEM_KEY))
            merge_args = (store.get(table), snapshots, ITEM_OWNERSHIP)
            used_keys = get_used_keys(store, table)
            run_concurrently(
                spark,
                lambda: store.append(ITEM_FEED, scd.dimension_change_feed(*merge_args)),
                lambda: store.upsert(
                    table, scd.dimension_changes(*merge_args, used_keys)
                ),
            )

    raw = Extracts.in_folder(spark, data_dir)
    return consume_table_batches(raw, "raw_work_item", output_dir, merge_batches).read(
        ITEM_FEED
    )


def backfill_effects(
    before: DataFrame, after: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Label each version after a backfill as ``added``, ``redated`` or ``kept``."""
    version_key = [*spec.business_key, "valid_from"]
    previous = before.select(*version_key, F.struct("valid_to").alias("before"))
    effects = {
        "added": F.isnull("before"),
        "kept": F.col("before.valid_to").eqNullSafe(F.col("valid_to")),
        "redated": F.lit(True),
    }
    return after.join(previous, version_key, "left").select(
        *version_key,
        "valid_to",
        *spec.attributes,
        first_matching_label(effects).alias("effect")
    )
