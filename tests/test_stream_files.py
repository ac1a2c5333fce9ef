"""Tests that a warehouse stream micro-batch has one row per input file, not per input row."""

from starspan.plans.extracts import Extracts
from starspan.plans.warehouse import WORK_ITEM_STAR
from starspan.streaming.upkeep import run_available_now
from starspan.streaming.warehouse import build_warehouse_writer
from tests.support import assert_rows, june, write_extracts

STATUSES = {
    "raw_status": [
        {"loaded_at": june(1), "status_id": status_id} for status_id in range(9)
    ]
}


def test_micro_batch_lists_each_file_once(spark, tmp_path):
    for _ in range(2):
        landing_dir = write_extracts(tmp_path / "landing", STATUSES)
    star = WORK_ITEM_STAR.within(STATUSES)
    listed_files = []
    writer = build_warehouse_writer(spark, landing_dir, f"{tmp_path}/star", star)
    run_available_now(
        writer.foreachBatch(lambda files_df, _: listed_files.extend(files_df.collect()))
    )
    assert len(listed_files) == 2
    assert_rows(Extracts.in_folder(spark, landing_dir).files(star.tables), listed_files)
