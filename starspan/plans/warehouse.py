"""The work-item warehouse: five dimensions, two calendar dimensions and the stays fact table."""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.functions.calendar import CALENDAR_START_DATE, UNKNOWN_DATE
from starspan.functions.clock import instant, round_to_second
from starspan.operators.skew import lookup
from starspan.plans.dimensions import DIMENSIONS, WORK_ITEM
from starspan.plans.extracts import Extracts, LandedFiles
from starspan.plans.fact_staging import (
    HISTORY,
    SURROGATE_KEYS,
    ITEM_LOOKUP,
    LOCATION_LOOKUP,
    STAFF_LOOKUP,
    STATUS_LOOKUP,
)
from starspan.plans.landing import get_file_statuses
from starspan.plans.ledger import Received, get_ledger
from starspan.plans.star_load import LOAD_LOG, Star, adopted_at, load_star, with_labels
from starspan.plans.tracker import STAYS
from starspan.sources.schemas import BATCH_COLUMN, RAW_TABLES
from starspan.sources.scratch import resolve_output_dir
from starspan.sources.store import TableStore
from starspan.sources.tables import create_literal_df

WORK_ITEM_STAR = Star(RAW_TABLES, DIMENSIONS, HISTORY)
FACT = HISTORY.table

STAY_LABELS = {
    ITEM_LOOKUP: ("priority", "valid_from AS item_valid_from"),
    STAFF_LOOKUP: ("staff_id", "staff_name", "valid_from AS staff_valid_from"),
    LOCATION_LOOKUP: ("location_id", "office_name"),
    STATUS_LOOKUP: ("status_name",),
}


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches_per_load: int | None = None,
) -> DataFrame:
    """Load all complete batches not yet in the warehouse, and return its stays with their labels.

    Reruns on the same folders are incremental: they read only newly landed files, including late
    arrivals. The landing area may be emptied between runs.
    """
    raw = Extracts.in_folder(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    return labelled_stays(run_load(raw, folder, batches_per_load=batches_per_load))


def recover_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse, retrying quarantined history with each later batch, and report outcomes.

    A rejected stay is loaded once its missing item, assignee, office or status arrives. Each
    rejected row is returned with the batch that accepted it, if any, and its final published stay.
    The fact differs from that of `load_warehouse`, so the two jobs need separate folders.
    """
    raw = Extracts.in_folder(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    store = run_load(
        raw, folder, replace(WORK_ITEM_STAR, fact=replace(HISTORY, retry=True))
    )
    rejected_df = store.read(HISTORY.quarantine)
    stays_df = store.read(FACT).select(
        *STAYS.grain, "end_ts", "is_current", STAFF_LOOKUP.key
    )
    stays_df = with_labels(stays_df, store, {STAFF_LOOKUP: ["staff_id"]})
    return (
        rejected_df.withColumn("rejected", F.struct("*"))
        .transform(lookup, store.read(HISTORY.recoveries), ["rejected"])
        .withColumn("start_ts", round_to_second(F.col("start_date")))
        .transform(lookup, stays_df, STAYS.grain, where=F.isnotnull("recovered_at"))
        .select(
            *rejected_df.columns, "recovered_at", "end_ts", "is_current", "staff_id"
        )
    )


def removable_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse, and report whether each landed file can be archived or deleted.

    ``is_spent`` is true unless the file has rows from a pending batch. No landed file is modified.
    """
    raw = Extracts.in_folder(spark, data_dir)
    folder = resolve_output_dir(spark, output_dir)
    files = get_file_statuses(raw, run_load(raw, folder))
    return files.select(F.col("table").alias("table_name"), "path", "size", "is_spent")


def run_load(
    raw: Extracts, folder: str, star: Star = WORK_ITEM_STAR, **options
) -> TableStore:
    """Run `load_star` on the warehouse in ``folder``, using the work-item star by default."""
    return load_star(TableStore(raw.spark, folder), raw, star, **options)


def ready_batches(raw: Extracts, star: Star = WORK_ITEM_STAR) -> list[datetime]:
    """Return the batches that have rows in all of the star's raw tables, oldest first."""
    inventory = raw.inventory(star.tables)
    return [
        batch
        for batch, row_counts in inventory.items()
        if len(row_counts) == len(star.tables)
    ]


def last_closed_day(store: TableStore) -> date:
    """Return the last complete day in the calendar as of the latest batch's extraction time."""
    latest_date = store.batches[-1].date() if store.batches else CALENDAR_START_DATE
    return min(latest_date, UNKNOWN_DATE) - timedelta(days=1)


def labelled_stays(
    store: TableStore, fact_df: DataFrame | None = None, labels: dict = STAY_LABELS
) -> DataFrame:
    """Join all stays, or the given subset, to the dimension versions they reference."""
    fact_df = store.read(FACT) if fact_df is None else fact_df
    stays_df = fact_df.select(*STAYS.grain, "end_ts", "is_current", *SURROGATE_KEYS)
    return with_labels(stays_df, store, labels)


def stays_with_origin(store: TableStore) -> DataFrame:
    """Return stays with each referenced version's ``valid_from``, flagging those built externally."""
    was_adopted = (F.col("first_loaded_at") <= instant(adopted_at(store))).alias(
        "was_adopted"
    )
    labels = {
        link: (*id_columns, f"valid_from AS {link.valid_from}")
        for link, *id_columns in (
            [ITEM_LOOKUP],
            [STAFF_LOOKUP, "staff_id"],
            [LOCATION_LOOKUP, "location_id"],
        )
    }
    columns = (
        *STAYS.grain,
        "end_ts",
        "is_current",
        was_adopted,
        *(link.key for link in labels),
    )
    return with_labels(store.read(FACT).select(*columns), store, labels)


def batch_status(raw: Extracts, store: TableStore) -> DataFrame:
    """Return each landed batch with its status (``loaded`` or ``pending``) and load log details."""
    latest_batch = max(store.batches, default=None)
    batch_counts = [
        (batch, sum(row_counts.values()), batch == latest_batch)
        for batch, row_counts in raw.inventory().items()
    ]
    schema = f"{BATCH_COLUMN} timestamp_ntz, raw_rows bigint, is_last boolean"
    outcome = F.when(F.isnull("run_no"), "pending").otherwise("loaded")
    return (
        create_literal_df(raw.spark, batch_counts, schema)
        .join(store.read(LOAD_LOG).drop("raw_rows"), BATCH_COLUMN, "left")
        .select(
            BATCH_COLUMN,
            outcome.alias("outcome"),
            "run_no",
            "raw_rows",
            "fact_rows",
            "is_last",
        )
    )


def batch_load_summary(store: TableStore) -> DataFrame:
    """Count the raw rows, rejected rows, item versions and stays of each loaded batch."""
    stay_exprs = ("count(*) AS stay_count", "count_if(end_ts IS NULL) AS open_stays")
    aggregations = (
        (HISTORY.quarantine, BATCH_COLUMN, "count(*) AS rejected_rows"),
        (WORK_ITEM.table, "valid_from", "count(*) AS item_versions"),
        (FACT, "first_loaded_at", *stay_exprs),
    )
    summary_df = store.read(LOAD_LOG).select(BATCH_COLUMN, "raw_rows")
    for table, batch_column, *agg_exprs in aggregations:
        batch_counts = (
            store.read(table)
            .groupBy(F.col(batch_column).alias(BATCH_COLUMN))
            .agg(*map(F.expr, agg_exprs))
        )
        summary_df = summary_df.join(batch_counts, BATCH_COLUMN, "left")
    return summary_df.fillna(0)


def landing_summary(landing: LandedFiles, store: TableStore) -> DataFrame:
    """Return each received batch, ``loaded`` or ``pending``, with its `batch_load_summary` counts.

    Those are 0 while pending. ``waiting_rows`` counts the batch's rows now in the landing area.
    """
    inventory = landing.within(
        landing.files(RAW_TABLES, RAW_TABLES).collect()
    ).inventory()
    batches = [
        (
            batch,
            "loaded" if batch in store.consumed else "pending",
            sum(inventory.get(batch, {}).values()),
        )
        for batch in Received(get_ledger(store)).batches
    ]
    schema = f"{BATCH_COLUMN} timestamp_ntz, outcome string, waiting_rows bigint"
    received_df = create_literal_df(store.spark, batches, schema)
    return received_df.join(batch_load_summary(store), BATCH_COLUMN, "left").fillna(0)


def item_versions_in_use(store: TableStore) -> DataFrame:
    """Return every item version in the dimension's current schema, with its ``stay_count``."""
    versions = store.read(WORK_ITEM.table)
    validity_columns = ("valid_from", "valid_to", "current_flag")
    stay_counts = store.read(FACT).groupBy(ITEM_LOOKUP.key).count()
    return versions.join(stay_counts, ITEM_LOOKUP.key, "left").select(
        *versions.drop(*validity_columns, "opened_current").columns,
        *validity_columns,
        F.coalesce("count", F.lit(0)).alias("stay_count"),
    )
