"""Two declarative star schemas for an online shop, loaded by `star_load.load_star`.

Their raw tables are those defined in `sources.schemas`, each with the batch column added.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspan.operators.scd import DimensionSpec
from starspan.operators.screening import deduplicate_snapshots
from starspan.operators.skew import lookup
from starspan.operators.star import DimensionLookup
from starspan.operators.timespan import TimespanSpec
from starspan.operators.transactions import TransactionSpec
from starspan.plans.dimension_merge import DimensionLoad
from starspan.plans.extracts import Extracts
from starspan.plans.fact_load import FactLoad, KeyLookupFn
from starspan.plans.star_load import Star, with_labels
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.store import TableStore


def shape_visitors(customers: DataFrame, raw: Extracts) -> DataFrame:
    """Add each customer's nation and most frequent event type per batch (the minimum on ties)."""
    nations = (
        raw["nation"]
        .groupBy(F.col("n_nationkey").alias("c_nationkey"), BATCH_COLUMN)
        .agg(F.min("n_name").alias("nation_name"))
    )
    top_event_types = (
        raw["events"]
        .dropna(subset=["user_id", "event_type"])
        .groupBy(F.col("user_id").alias("c_custkey"), BATCH_COLUMN, "event_type")
        .count()
        .groupBy("c_custkey", BATCH_COLUMN)
        .agg(
            F.min_by("event_type", F.struct(-F.col("count"), "event_type")).alias(
                "usual_type"
            )
        )
    )
    customers_with_nation = lookup(customers, nations, ["c_nationkey", BATCH_COLUMN])
    return customers_with_nation.join(
        top_event_types, ["c_custkey", BATCH_COLUMN], "left"
    )


def shape_sales(lines: DataFrame, raw: Extracts, point: KeyLookupFn) -> DataFrame:
    """Add the order date and buyer to each line item."""
    orders = deduplicate_snapshots(raw["orders"], ["o_orderkey"]).selectExpr(
        "o_orderkey AS l_orderkey",
        BATCH_COLUMN,
        "o_custkey",
        "o_orderdate",
        "true AS has_order",
    )
    orders = point(orders, BUYER_LOOKUP, raw.hot_keys("orders", "o_custkey"))
    return lookup(
        lines,
        orders,
        ["l_orderkey", BATCH_COLUMN],
        hot=raw.hot_keys("lineitem", "l_orderkey"),
    )


def _type1_dimension(table: str, key: str, *columns: str) -> DimensionLoad:
    spec = DimensionSpec(
        table, f"{table}_sk", (key,), overwritten=columns, ignore_case=False
    )
    return DimensionLoad(spec, table)


# Customer activity star: a timespan fact where each span runs from one event to the customer's next.
VISITOR = DimensionLoad(
    DimensionSpec(
        name="customer",
        surrogate_key="customer_sk",
        business_key=("c_custkey",),
        versioned=("usual_type",),
        overwritten=("c_name", "nation_name"),
        ignore_case=False,
    ),
    source="customer",
    shape=shape_visitors,
    also_reads={
        "nation": {"c_nationkey": "n_nationkey"},
        "events": {"c_custkey": "user_id"},
    },
)
EVENT_TYPE = DimensionLoad(
    DimensionSpec("event_type", "event_type_sk", ("event_type",)),
    source="events",
    columns=(BATCH_COLUMN, "event_type"),
)
VISITOR_LOOKUP = DimensionLookup(VISITOR.spec, ("user_id",), "customer_sk")
EVENT_TYPE_LOOKUP = DimensionLookup(EVENT_TYPE.spec, ("event_type",), "event_type_sk")
ACTIVITY_STAR = Star(
    tables=("events", "customer", "nation"),
    dimensions=(VISITOR, EVENT_TYPE),
    fact=FactLoad(
        name="events",
        spec=TimespanSpec(
            entity=("user_id",),
            state="event_type",
            start="ts",
            tiebreak="event_id",
            batch=BATCH_COLUMN,
            attributes=(VISITOR_LOOKUP.key, EVENT_TYPE_LOOKUP.key),
        ),
        source="events",
        links=(VISITOR_LOOKUP, EVENT_TYPE_LOOKUP),
    ),
)

# Sales star: a transaction fact with one row per line item.
BUYER = _type1_dimension("customer", "c_custkey", "c_mktsegment")
PART = _type1_dimension("part", "p_partkey", "p_brand")
SUPPLIER = _type1_dimension("supplier", "s_suppkey", "s_name")
BUYER_LOOKUP = DimensionLookup(BUYER.spec, ("o_custkey",), "customer_sk")
PART_LOOKUP = DimensionLookup(PART.spec, ("l_partkey",), "part_sk")
SUPPLIER_LOOKUP = DimensionLookup(SUPPLIER.spec, ("l_suppkey",), "supplier_sk")
MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
_LINE_ITEM_COLUMNS = (
    "l_linenumber",
    "l_partkey",
    "l_suppkey",
    "l_returnflag",
    "l_linestatus",
    "l_shipdate",
)
SALES_STAR = Star(
    tables=("lineitem", "orders", "customer", "part", "supplier"),
    dimensions=(BUYER, PART, SUPPLIER),
    fact=FactLoad(
        name="lines",
        spec=TransactionSpec(
            key=("l_orderkey",),
            details=(*_LINE_ITEM_COLUMNS, *MEASURES),
            dates=(("ship_date_key", "l_shipdate"), ("order_date_key", "o_orderdate")),
            attributes=(BUYER_LOOKUP.key, PART_LOOKUP.key, SUPPLIER_LOOKUP.key),
        ),
        source="lineitem",
        links=(BUYER_LOOKUP, PART_LOOKUP, SUPPLIER_LOOKUP),
        shape=shape_sales,
        also_reads={"orders": {"l_orderkey": "o_orderkey"}},
        faults=lambda: {"order_unknown": F.isnull("has_order")},
    ),
)


def labelled_activity(store: TableStore) -> DataFrame:
    """Return the spans of `ACTIVITY_STAR`, each joined to its customer dimension version."""
    span_columns = ("user_id", "start_ts", "event_type", "end_ts", "is_current")
    validity_exprs = (
        f"{bound} AS customer_{bound}" for bound in ("valid_from", "valid_to")
    )
    labels = {
        EVENT_TYPE_LOOKUP: ("event_type",),
        VISITOR_LOOKUP: ("c_name", "nation_name", "usual_type", *validity_exprs),
    }
    fact = store.read(ACTIVITY_STAR.fact.table).select(
        *span_columns, VISITOR_LOOKUP.key, EVENT_TYPE_LOOKUP.key
    )
    labelled = with_labels(fact.drop("event_type"), store, labels)
    return labelled.select(*span_columns, *labelled.drop(*span_columns).columns)


def labelled_sales(store: TableStore) -> DataFrame:
    """Return the line items of `SALES_STAR` with their buyer, part, supplier, date keys and measures."""
    labels = {
        BUYER_LOOKUP: ("c_custkey", "c_mktsegment"),
        PART_LOOKUP: ("p_partkey", "p_brand"),
        SUPPLIER_LOOKUP: ("s_suppkey", "s_name"),
    }
    return with_labels(store.read(SALES_STAR.fact.table), store, labels).select(
        "l_orderkey",
        "l_linenumber",
        *(column for columns in labels.values() for column in columns),
        "order_date_key",
        "ship_date_key",
        *MEASURES,
    )
