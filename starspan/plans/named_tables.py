"""Load a star schema from catalog tables and publish it as views that any SQL user can query."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starspan.plans.extracts import Extracts
from starspan.plans.star_load import Star, load_star, get_star_tables
from starspan.plans.warehouse import WORK_ITEM_STAR
from starspan.sources.catalog import create_namespace, publish_views
from starspan.sources.schemas import SCHEMAS
from starspan.sources.store import TableStore

# Broadcast the date and time dimensions, which have a fixed size. Join employees to managers before
# joining them to the fact, and after the work items, to avoid shuffling fact rows with staff names.
_STAYS_QUERY = """
    SELECT /*+ BROADCAST(first_day, last_day, start_time, end_time) */
        stay.work_item_id, start_ts, stay.status_id, end_ts, is_current,
        item.priority, item.valid_from AS item_valid_from,
        staff.staff_id, staff.staff_name, staff.valid_from AS staff_valid_from,
        manager.staff_name AS manager_name,
        office.location_id, office.office_name, status.status_name,
        start_date_key, start_time_key, end_date_key, end_time_key,
        first_day.date AS start_day, last_day.date AS end_day
    FROM {0}.fact AS stay
    JOIN {0}.dim_work_item AS item ON item.work_item_sk = stay.work_item_sk
    JOIN (
        {0}.dim_employee AS staff
        LEFT JOIN {0}.dim_manager AS manager ON manager.staff_sk = staff.manager_sk
    ) ON staff.staff_sk = stay.staff_sk
    JOIN {0}.dim_location AS office ON office.location_sk = stay.location_sk
    JOIN {0}.dim_status AS status ON status.status_sk = stay.status_sk
    JOIN {0}.dim_date AS first_day ON first_day.date_key = start_date_key
    JOIN {0}.dim_date AS last_day ON last_day.date_key = end_date_key
    JOIN {0}.dim_time AS start_time ON start_time.time_key = start_time_key
    JOIN {0}.dim_time AS end_time ON end_time.time_key = end_time_key
"""


def load_star_from_catalog(
    spark: SparkSession,
    raw_namespace: str,
    warehouse_namespace: str,
    star: Star = WORK_ITEM_STAR,
    schemas: Mapping[str, str] = SCHEMAS,
    **options,
) -> TableStore:
    """Run `load_star` on the raw tables of one namespace, then `publish_star_views` in another.

    The star is stored in the warehouse namespace's directory, and the namespace is created if
    missing. The raw tables may be retained or truncated between runs. If the load fails, the views
    continue to serve the result of the last successful run.
    """
    store = TableStore(spark, f"{create_namespace(spark, warehouse_namespace)}/star")
    load_star(
        store, Extracts.in_catalog(spark, raw_namespace, schemas), star, **options
    )
    publish_star_views(store, star, warehouse_namespace)
    return store


def publish_star_views(store: TableStore, star: Star, namespace: str) -> None:
    """Publish a star's fact, dimension, quarantine and load log tables as views in a namespace.

    The views are plain SQL over Parquet tables in the same namespace, so querying them does not
    require this library. They are updated together and stay unchanged until the next call.
    """
    create_namespace(store.spark, namespace)
    queries = {
        table.name: store[table].query(namespace)
        for table in get_star_tables(star)
        if table in store
    }
    publish_views(store.spark, namespace, queries)


def query_published_stays(spark: SparkSession, namespace: str) -> DataFrame:
    """Return the stays of a published work-item star, joined to all its dimensions in plain SQL."""
    return spark.sql(_STAYS_QUERY.format(namespace))
