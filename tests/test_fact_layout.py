"""Tests that read and merge costs for facts and dimensions scale with the affected rows."""

from datetime import date

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F
from starspan.operators.sieve import Sieve
from starspan.operators.timespan import affected_spans_filter, deliveries
from starspan.plans.dimension_load import load_dimensions
from starspan.plans.dimension_merge import read_member_versions
from starspan.plans.dimensions import WORK_ITEM, read_dimension
from starspan.plans.extracts import Extracts
from starspan.plans.fact_load import fact_table, merge_fact
from starspan.plans.tracker import STAYS
from starspan.sources.layout import Table
from starspan.sources.store import TableStore
from starspan.sql_text import load_sql
from tests.awkward_extracts import BATCHES, get_edge_case_batches
from tests.support import assert_rows, get_final_plan, run_sql, write_extracts

NAME = "raw_state_history"
FACT = fact_table(STAYS)


@pytest.fixture(scope="module")
def corrected(spark, sample_root, tmp_path_factory):
    """Return a store with the largest sample fact after two merges, and the unmerged last batch.

    Automatic broadcast joins are disabled.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    raw = Extracts.in_folder(session, sample_root / "sf0.1")
    store = TableStore(session, tmp_path_factory.mktemp("fact"))
    *initial_batches, incremental_batch, last_batch = raw.inventory([NAME])
    for batches in (initial_batches, [incremental_batch]):
        merge_fact(store, raw.only(batches)[NAME], STAYS)
    return store, raw.only([last_batch])[NAME]


def test_sieve_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS key")
    is_member = F.expr("key IS NULL OR key % 10 = 0")
    key_filter = Sieve.of(
        df.where(is_member).selectExpr("int(key) AS narrower"), ["narrower"]
    )
    true_positives, total_positives = (
        key_filter.keep(df, ["key"]).agg(F.count_if(is_member), F.count("*")).first()
    )
    assert true_positives == 20_000 <= total_positives < 20_010
    assert key_filter.drop(df, ["key"]).count() == 200_000 - total_positives


def test_updated_fact_is_read_without_exchange(corrected):
    store, _ = corrected
    plan = get_final_plan(store.read(FACT).where("status_id = 5"))
    assert "LeftAnti" in plan and "Exchange" not in plan


def test_bucketed_fact_is_readable_after_catalog_entries_are_dropped(corrected):
    store, _ = corrected
    row_count = store.read(FACT).count()
    for table in store.spark.catalog.listTables(pattern="files_of_fact_*"):
        store.spark.sql(f"DROP TABLE {table.name}")
    assert store.read(FACT).count() == row_count


def test_merge_shuffles_only_affected_spans(corrected):
    store, batch_df = corrected
    min_start_df = (
        deliveries(batch_df, STAYS)
        .groupBy("work_item_id")
        .agg(F.min("start_ts").alias("since"))
    )
    matched_df = store.read(FACT).join(min_start_df, "work_item_id")
    affected_count = matched_df.where("(next_start_ts >= since) IS NOT FALSE").count()
    filtered_df = store.read(FACT, narrow=affected_spans_filter(batch_df, STAYS))
    assert (
        affected_count
        <= filtered_df.count()
        < 1.05 * affected_count
        < store.read(FACT).count() / 10
    )
    assert "work_item_id" not in "".join(
        line
        for line in get_final_plan(filtered_df).splitlines()
        if "Exchange hashpartitioning" in line
    )


@pytest.mark.usefixtures("eager_splitting")
def test_large_dimension_is_merged_and_read_without_shuffling_unaffected_members(
    corrected, tmp_path
):
    session = corrected[0].spark
    for batches in (BATCHES[:3], BATCHES[3:]):
        raw = Extracts.in_folder(
            session, write_extracts(tmp_path, get_edge_case_batches(batches))
        )
        store = load_dimensions(raw, [WORK_ITEM], tmp_path / "store")
    assert_rows(
        read_dimension(store, WORK_ITEM),
        run_sql(load_sql("load_dim_work_item"), tmp_path),
    )
    plan = get_final_plan(store.read(WORK_ITEM.table))
    assert "LeftAnti" in plan and "Exchange" not in plan
    versions_df = read_member_versions(
        store, WORK_ITEM.spec, ["id"], session.range(5, 6)
    )
    assert_rows(versions_df, store.read(WORK_ITEM.table).where("work_item_id = 5"))


@pytest.mark.usefixtures("eager_splitting")
@pytest.mark.parametrize(
    ("members", "read", "is_broadcast"), [(10, 10, True), (500, 1_000, False)]
)
def test_key_filter_is_broadcast_only_for_small_member_sets(
    spark, tmp_path, members, read, is_broadcast
):
    store = TableStore(spark, tmp_path)
    dimension_df = spark.range(1_000).selectExpr(
        "id + 1 AS work_item_sk", "id AS work_item_id"
    )
    store.append(WORK_ITEM.table, dimension_df)
    versions_df = read_member_versions(
        store, WORK_ITEM.spec, ["id"], spark.range(members)
    )
    assert ("BroadcastExchange" in get_final_plan(versions_df)) == is_broadcast
    assert_rows(versions_df, [(n + 1, n) for n in range(read)])


@pytest.mark.parametrize("bucketed", [True, False])
def test_stored_files_are_compressed_with_zstandard(spark, tmp_path, bucketed):
    table = Table("numbers", ("id",), bucketed=bucketed)
    TableStore(spark, tmp_path).append(table, spark.range(99))
    footers = map(pyarrow.parquet.read_metadata, tmp_path.rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


@pytest.mark.parametrize("bucketed", [True, False])
def test_derived_columns_are_added_after_repartitioning(spark, tmp_path, bucketed):
    store = TableStore(spark, tmp_path)
    table = Table("numbers", ("id",), "1", bucketed=bucketed)
    source_df = spark.range(0, 40, numPartitions=20)
    store.upsert(
        table,
        source_df,
        derive=lambda df: df.withColumn("task", F.spark_partition_id()),
    )
    assert_rows(store.read(table).select("id"), source_df)
    assert store.read(table).select("task").distinct().count() <= 2
