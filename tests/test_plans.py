"""Test that physical plans avoid scanning and shuffling unnecessary data."""

import re
from datetime import date
from starspan.plans.extracts import Extracts
from starspan.reports.backlog import daily_backlog, state_as_of
from starspan.reports.service_levels import backlog_ageing
from starspan.sources.schemas import BATCH_COLUMN
from starspan.sources.tables import write_table
from tests.awkward_extracts import BATCHES
from tests.support import assert_rows, get_final_plan


def test_daily_backlog_prunes_columns_and_pushes_down_filter(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    plan = get_final_plan(daily_backlog(session, sample_dir))
    (scan,) = (line for line in plan.splitlines() if "raw_state_history" in line)
    scanned_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert scanned_columns == [
        "history_id",
        "work_item_id",
        "status_id",
        "start_date",
        "end_date",
    ]
    assert "IsNotNull(start_date)" in scan


def test_state_as_of_pushes_down_cutoff_and_rescans_only_hot_keys(spark, sample_root):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1_000)
    plan = get_final_plan(state_as_of(session, sample_root / "sf0.1"))
    scans = [line for line in plan.splitlines() if "raw_state_history" in line]
    assert all("LessThan(start_date" in scan for scan in scans)
    assert sorted("EqualTo(work_item_id" in scan for scan in scans) == [False, True]


def test_item_description_is_evaluated_at_scan_and_not_shuffled(spark, sample_dir):
    downstream_plan, _, scan = get_final_plan(
        backlog_ageing(spark, sample_dir)
    ).rpartition("Project")
    assert "description" in scan
    assert "description" not in downstream_plan


def test_batch_partitioned_landing_area_uses_partition_pruning(
    spark, awkward_dir, tmp_path
):
    table_name = "raw_state_history"
    unpartitioned_extracts = Extracts.in_folder(spark, awkward_dir)
    write_table(
        unpartitioned_extracts[table_name],
        f"{tmp_path}/{table_name}.parquet",
        partition_by=BATCH_COLUMN,
    )
    latest_batch_df = Extracts.in_folder(spark, tmp_path).only(BATCHES[-1:])[table_name]
    assert re.search(
        r"PartitionFilters: \[[^]]*loaded_at", get_final_plan(latest_batch_df)
    )
    assert_rows(latest_batch_df, unpartitioned_extracts.latest(table_name))
