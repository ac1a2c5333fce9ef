"""Tests that detecting new transactions and range-partitioning them for output share a shuffle."""

from starspan.operators.transactions import (
    TransactionSpec,
    as_transactions,
    new_transactions,
    new_transactions_range_partitioned,
)
from starspan.plans.fact_load import fact_table, merge_accepted
from starspan.sources.store import TableStore
from tests.support import assert_rows, get_final_plan

SPEC = TransactionSpec(("sale",), ("day", "amount"), (("day_key", "day"),), ("till",))
FACT = fact_table(SPEC)


def create_sales_df(spark, sale_expr: str):
    return spark.range(600).selectExpr(
        f"{sale_expr} AS sale",
        "date_add(DATE '2024-01-01', int(nullif(id % 4, 0) * 20)) AS day",
        "nullif(id % 9, 0) AS amount",
        "-(id div 100) AS till",
        "TIMESTAMP_NTZ '2024-06-01' + id div 100 * INTERVAL 1 DAY AS loaded_at",
    )


def test_new_transactions_are_detected_in_one_shuffle(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    source_df = create_sales_df(spark, "id % 40")
    merge_accepted(store, source_df.where("till = 0"), SPEC)
    target_df = store.read(FACT)
    incoming_df = as_transactions(source_df, SPEC)
    new_df = new_transactions_range_partitioned(
        target_df, incoming_df, SPEC, store.places(FACT)
    )
    assert get_final_plan(new_df).count("Exchange") == 1
    assert_rows(new_df, new_transactions(target_df, incoming_df, SPEC))


def test_hot_key_deduplication_keeps_earliest_loaded_row(
    spark, tmp_path, eager_splitting
):
    store = TableStore(spark, tmp_path)
    source_df = create_sales_df(spark, "if(id % 5 > 0, -1, id % 200)")
    for batch_filter in ("till > -2", "till <= -2"):
        merge_accepted(store, source_df.where(batch_filter), SPEC)
    assert_rows(
        store.read(FACT), new_transactions(None, as_transactions(source_df, SPEC), SPEC)
    )
