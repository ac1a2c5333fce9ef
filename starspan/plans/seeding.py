"""Seed the raw tables from operational tables, for a warehouse that has no extracts yet."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.concurrency import run_concurrently
from starspan.defaults import RUN_TIME
from starspan.functions.clock import instant
from starspan.functions.numbers import first_digit
from starspan.functions.text import concat_non_null, normalize_text, initials
from starspan.operators.numbering import top_and_bottom_percent, with_row_numbers
from starspan.operators.skew import HotKeys, lookup
from starspan.plans.dimensions import WORK_ITEM
from starspan.plans.extracts import Extracts
from starspan.plans.fact_staging import (
    HISTORY,
    LOCATION_LOOKUP,
    STAFF_LOOKUP,
    STATUS_LOOKUP,
)
from starspan.plans.star_load import with_labels
from starspan.plans.tracker import ITEM_KEY
from starspan.plans.warehouse import FACT, run_load
from starspan.sources.files import TemporaryFolder
from starspan.sources.schemas import BATCH_COLUMN, RAW_KEYS, SCHEMAS
from starspan.sources.scratch import resolve_output_dir, get_checkpoint_dir
from starspan.sources.store import TableStore
from starspan.sources.tables import (
    conform_to_schema,
    create_literal_df,
    union_with_label,
    union_all,
    write_table,
)

# The text of a product review work item, and the first product id that gets a higher priority.
_REVIEW_DESCRIPTION = "Review manuals for: "
_REVIEW_SUBJECT = "Manual Review"
_FIRST_URGENT_PRODUCT = 50

# Seed data for the code tables: each table's label column and its values, with ids starting at 1.
_SEED_CODES = {
    "raw_status": (
        "description",
        ("Not Started", "In Progress", "Completed", "Paused", "Cancelled"),
    ),
    "raw_priority": ("description", ("Low", "Medium", "High")),
    "raw_location": (
        "office_name",
        "Zurich Quebec Tokyo Sydney London Washington Malmo Copenhagen Oslo Frankfurt".split(),
    ),
}
_SEED_LABELS = {
    STAFF_LOOKUP: ("staff_name", "role_name"),
    LOCATION_LOOKUP: ("office_name",),
    STATUS_LOOKUP: ("status_name",),
}


def build_code_table(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Build a code table of a column's distinct values, numbered in normalized (``folded``) order.

    Values that differ only in case or trailing spaces share one code, labelled with their minimum.
    """
    codes = df.groupBy(normalize_text(F.col(column)).alias("folded")).agg(
        F.min(column).alias(column)
    )
    return with_row_numbers(codes, id_column, ["folded"])


def derive_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    author: str = "loader",
) -> DataFrame:
    """Write the raw role table, with one role id per distinct job title in the HR system."""
    employments = Extracts.in_folder(spark, data_dir)["src_employment"]
    roles = build_code_table(employments, "job_title", "role_id").select(
        "role_id",
        F.col("job_title").alias("role_name"),
        instant(run_time).alias("created_date"),
        F.lit(author).alias("created_by"),
    )
    return _write_raw(
        roles, resolve_output_dir(spark, output_dir), "raw_staff_role", run_time
    )


def derive_staff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    percent: int = 49,
) -> DataFrame:
    """Write the raw staff tables: the lowest ``percent`` of ids are employees, the highest managers.

    Role ids match those from `derive_lookup`. The location id is the first digit of the person id.
    """
    source = Extracts.in_folder(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir)
    employments = source["src_employment"]
    roles = build_code_table(employments, "job_title", "role_id").select(
        "folded", "role_id"
    )
    normalized = employments.withColumn("folded", normalize_text(F.col("job_title")))
    employed = source["src_person"].join(normalized, "person_id")
    staff = lookup(
        employed, roles, ["folded"], "inner", hot=HotKeys.of(normalized, "folded")
    ).select(
        F.col("person_id").alias("staff_id"),
        F.col("first_name").alias("forename"),
        F.col("last_name").alias("surname"),
        initials(F.col("first_name"), F.col("last_name")).alias("initials"),
        "role_id",
        first_digit(F.col("person_id")).alias("location_id"),
        F.col("hire_date").alias("start_date"),
    )
    employees, managers = top_and_bottom_percent(staff, ["staff_id"], percent)
    staff_by_kind = {
        "employee": _write_raw(employees, target_dir, "raw_employee", run_time),
        "manager": _write_raw(managers, target_dir, "raw_manager", run_time),
    }
    return union_with_label("staff_kind", staff_by_kind).drop("manager_id")


def derive_work_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write one raw work item per catalogue product, requesting a review of its manuals."""
    product_id = F.col("p_partkey")
    sla_days = first_digit(product_id)
    priority_offset = F.pmod(product_id, F.lit(2)) + (
        product_id >= _FIRST_URGENT_PRODUCT
    ).cast("int")
    reviews = Extracts.in_folder(spark, data_dir)["part"].select(
        product_id.alias("work_item_id"),
        concat_non_null(F.lit(_REVIEW_DESCRIPTION), F.col("p_name")).alias(
            "description"
        ),
        sla_days.alias("sla"),
        F.lit(_REVIEW_SUBJECT).alias("subject"),
        (priority_offset + 1).alias("priority_id"),
        instant(run_time).alias("start_date"),
        (instant(run_time) + F.make_dt_interval(sla_days)).alias("target_date"),
        F.lit(True).alias("is_new"),
        product_id.alias("assigned_to"),
    )
    return _write_raw(
        reviews, resolve_output_dir(spark, output_dir), "raw_work_item", run_time
    )


def derive_initial_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write the raw state history for the initial load, with one open-ended row per work item."""
    items = (
        Extracts.in_folder(spark, data_dir)["raw_work_item"]
        .select("work_item_id")
        .distinct()
    )
    code = first_digit(F.col("work_item_id"))
    history = with_row_numbers(items, "history_id", ["work_item_id"]).withColumns(
        {
            "status_id": code,
            "location_id": code,
            "start_date": instant(run_time),
            "elapsed_days": F.lit(0),
        }
    )
    return _write_raw(
        history, resolve_output_dir(spark, output_dir), "raw_state_history", run_time
    )


def bootstrap_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Derive all eight raw tables as one batch, load it, and return each work item's outcome.

    Each item has either its stay with dimension labels, or the reason its history was quarantined.
    If any derived table is empty, the batch is incomplete and nothing is loaded.
    """
    store = TableStore(spark, resolve_output_dir(spark, output_dir))
    if run_time not in store.consumed:
        with TemporaryFolder(
            spark, get_checkpoint_dir(spark), "derived"
        ) as landing_dir:
            _derive_batch(spark, data_dir, landing_dir.path, run_time)
            store = run_load(Extracts.in_folder(spark, landing_dir.path), store.folder)

    history_columns = (*ITEM_KEY, "status_id", "location_id")
    stays = store.read(FACT).select(
        *history_columns, "start_ts", *(link.key for link in _SEED_LABELS)
    )
    stays = with_labels(stays, store, _SEED_LABELS)
    outcomes = union_all(
        [stays, store.read(HISTORY.quarantine).select(*history_columns, "reason")]
    )
    items = store.read(WORK_ITEM.table).where(F.col("valid_from") == instant(run_time))
    return outcomes.join(items, [*ITEM_KEY]).select(
        *history_columns,
        "priority",
        "target_date",
        *outcomes.drop(*history_columns).columns,
    )


def _derive_batch(
    spark: SparkSession, data_dir: str, landing_dir: str, run_time: datetime
) -> None:
    def derive_items_and_history() -> None:
        derive_work_items(spark, data_dir, landing_dir, run_time)
        derive_initial_state(spark, landing_dir, landing_dir, run_time)

    def write_code_table(table: str) -> None:
        column, labels = _SEED_CODES[table]
        schema = f"{RAW_KEYS[table]} bigint, {column} string"
        _write_raw(
            create_literal_df(spark, enumerate(labels, 1), schema),
            landing_dir,
            table,
            run_time,
        )

    run_concurrently(
        spark,
        derive_items_and_history,
        partial(derive_lookup, spark, data_dir, landing_dir, run_time),
        partial(derive_staff, spark, data_dir, landing_dir, run_time),
        *(partial(write_code_table, table) for table in _SEED_CODES),
    )


def _write_raw(
    df: DataFrame, output_dir: str, table: str, run_time: datetime
) -> DataFrame:
    """Write the DataFrame as one batch of a raw table, ready to be loaded."""
    batch = conform_to_schema(df, SCHEMAS[table], {BATCH_COLUMN: instant(run_time)})
    return write_table(batch, f"{output_dir}/{table}.parquet").drop(BATCH_COLUMN)
