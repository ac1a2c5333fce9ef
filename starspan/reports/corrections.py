"""Changes to the published star schema caused by late-arriving staff and office records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspan.concurrency import run_concurrently
from starspan.operators.sieve import Sieve
from starspan.operators.updates import differences
from starspan.plans.dimensions import EMPLOYEE, LOCATION, MANAGER
from starspan.plans.fact_staging import LOCATION_LOOKUP, STAFF_LOOKUP
from starspan.plans.star_load import with_labels
from starspan.plans.warehouse import FACT
from starspan.sources.layout import Table
from starspan.sources.store import TableStore
from starspan.sources.tables import union_all

_IDENTITY_COLUMNS = ("table_name", "member_id", "from_ts", "status_id")
_ACTION_LABELS = {"INSERT": "added", "UPDATE": "changed", "DELETE": "removed"}
_PERIOD_COLUMNS = (
    "valid_from AS from_ts",
    "valid_to AS to_ts",
    "current_flag AS is_current",
)
_STAY_COLUMNS = (
    "work_item_id AS member_id",
    "start_ts AS from_ts",
    "status_id",
    "end_ts AS to_ts",
)

# Per table: the columns to compare, and the foreign keys to resolve to a dimension version.
_COMPARED_TABLES = {
    LOCATION.table: (("location_id AS member_id", *_PERIOD_COLUMNS), {}),
    MANAGER.table: (("staff_id AS member_id", *_PERIOD_COLUMNS), {}),
    EMPLOYEE.table: (
        ("staff_id AS member_id", *_PERIOD_COLUMNS),
        {EMPLOYEE.links[0]: "manager"},
    ),
    FACT: (
        (*_STAY_COLUMNS, "is_current"),
        {STAFF_LOOKUP: "staff", LOCATION_LOOKUP: "location"},
    ),
}


def diff_warehouse_states(before: TableStore, after: TableStore) -> DataFrame:
    """Return office versions, staff versions and stays that differ between two warehouse states.

    Each row is labelled ``added``, ``changed`` or ``removed``, and includes its validity period and
    the ``valid_from`` of the dimension versions it references. Removed rows show their last values;
    the rest show their new values. Only rows written between the two states are compared.
    """

    def read_changed_rows(store: TableStore, table: Table) -> DataFrame:
        (columns, foreign_keys), key = _COMPARED_TABLES[table], table.key
        key_filter = partial(
            Sieve.of(after.written_since(before, table), key).keep, key=key
        )
        df = store.read(table, narrow=key_filter).selectExpr(
            *columns, *(fk.key for fk in foreign_keys)
        )
        labels = {
            fk: [f"valid_from AS {role}_valid_from"]
            for fk, role in foreign_keys.items()
        }
        return with_labels(df, store, labels).withColumn(
            "table_name", F.lit(table.name)
        )

    def read_state(store: TableStore) -> DataFrame:
        read_tasks = (
            partial(read_changed_rows, store, table) for table in _COMPARED_TABLES
        )
        return union_all(run_concurrently(store.spark, *read_tasks))

    changes = differences(
        read_state(before), read_state(after), _IDENTITY_COLUMNS
    ).drop("before")
    changes = changes.withColumnRenamed("merge_action", "effect").replace(
        _ACTION_LABELS, subset="effect"
    )
    return changes.select(
        *_IDENTITY_COLUMNS,
        "effect",
        *changes.drop(*_IDENTITY_COLUMNS, "effect").columns,
    )
