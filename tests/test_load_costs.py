"""Test that loads avoid unnecessary per-row work while still producing exact results."""

import re

import pytest
from pyspark.sql import functions as F

from starspan.functions.rows import checksum
from starspan.operators import numbering
from starspan.operators.scd import DimensionSpec, dimension_changes
from starspan.operators.sieve import Sieve
from starspan.operators.star import with_date_time_keys
from starspan.plans import fact_load
from starspan.plans.consumption import process_pending_batches
from starspan.plans.extracts import Extracts
from starspan.plans.landing import get_file_statuses
from starspan.plans.ledger import register_deliveries
from starspan.plans.star_load import IntegrityError
from starspan.plans.warehouse import run_load
from starspan.sources.scratch import cut_lineage
from starspan.sources.store import TableStore
from starspan.sources.tables import create_literal_df
from tests.support import assert_rows, get_final_plan, june, write_extracts


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def make_status_rows(day: int, count: int = 1) -> list[dict]:
    return [{"loaded_at": june(day), "status_id": key} for key in range(count)]


def test_pending_file_paths_are_decoded_once_per_file(spark, tmp_path):
    landing_dir = tmp_path / "drop zone+1"
    table_names = ["raw_status", "raw_priority"]
    write_extracts(landing_dir, dict.fromkeys(table_names, make_status_rows(1)))
    extracts = Extracts.in_folder(
        spark, write_extracts(landing_dir, {"raw_status": make_status_rows(2, 50)})
    )
    store = process_pending_batches(
        TableStore(spark, tmp_path),
        extracts,
        table_names,
        lambda *_: None,
        wait_for_all=True,
    )

    file_statuses_df = get_file_statuses(extracts, store, table_names)
    assert_rows(
        file_statuses_df.select(
            "table", F.substring_index("path", "/", -1), "is_spent"
        ),
        [
            ("raw_priority", "0.parquet", True),
            ("raw_status", "0.parquet", True),
            ("raw_status", "1.parquet", False),
        ],
    )
    decode_nodes = [
        node
        for node in get_optimized_plan(file_statuses_df).splitlines()
        if "UrlCodec" in node
    ]
    assert decode_nodes and all("Aggregate [file_path" in node for node in decode_nodes)


def test_delivery_checksum_is_exact_sum_of_row_hashes(spark, tmp_path):
    rows_by_table = {
        "raw_status": make_status_rows(1, 3_000) + make_status_rows(2, 2) * 700
    }
    extracts = Extracts.in_folder(
        spark, write_extracts(tmp_path / "landing", rows_by_table)
    )
    deliveries = register_deliveries(
        TableStore(spark, tmp_path), extracts, ["raw_status"]
    ).deliveries.values()
    source_df = extracts["raw_status"]
    totals_df = source_df.groupBy("loaded_at").agg(
        F.count("*"), F.sum(checksum(source_df))
    )
    assert_rows(
        totals_df,
        [(delivery.batch, delivery.rows, delivery.checksum) for delivery in deliveries],
    )


def test_bloom_filter_hashes_row_once_for_block_and_once_per_bit(spark):
    bloom_filter = Sieve.of(spark.range(0, 1_000, 100), ["id"]).saved(cut_lineage)
    filtered_df = bloom_filter.keep(spark.range(1_000), ["id"])
    assert_rows(filtered_df, spark.range(0, 1_000, 100))
    assert get_optimized_plan(filtered_df).count("xxhash64") == 5


def test_versions_inherit_surrogate_keys_without_extra_sort(spark, monkeypatch):
    def create_offices_df(*rows):
        return create_literal_df(
            spark, rows, "id int, city string, loaded_at timestamp_ntz"
        )

    def capture_plan_and_cut_lineage(df):
        plans.append(get_final_plan(df))
        return cut_lineage(df)

    spec = DimensionSpec("office", "sk", ("id",), versioned=("city",))
    plans = []
    target_df = dimension_changes(
        None, create_offices_df((1, "Leeds", june(5)), (1, "York", june(9))), spec
    )
    monkeypatch.setattr(numbering, "cut_lineage", capture_plan_and_cut_lineage)
    city_by_day = {1: "Hull", 2: "Leeds", 3: "Leeds", 5: "Leeds", 9: "York", 11: "Bath"}
    source_df = create_offices_df(
        *((1, city, june(day)) for day, city in city_by_day.items())
    )
    assert_rows(
        dimension_changes(target_df, source_df, spec).select(
            "sk", "city", "valid_from", "valid_to"
        ),
        [
            (3, "Hull", june(1), june(2)),
            (1, "Leeds", june(2), june(9)),
            (2, "York", june(9), june(11)),
            (4, "Bath", june(11), None),
        ],
    )
    assert len(re.findall(r"Sort \[id#\d+ ASC NULLS FIRST, ", plans[0])) == 1


def test_integrity_check_validates_foreign_keys_as_written(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def with_invalid_date_key(spans_df):
        # Inject a key that does not exist in the date dimension.
        return with_date_time_keys(spans_df).withColumn("end_date_key", F.lit(7))

    monkeypatch.setattr(fact_load, "with_date_time_keys", with_invalid_date_key)
    with pytest.raises(IntegrityError, match='"dim_date","key":7,"row_count":0'):
        run_load(Extracts.in_folder(spark, awkward_dir), tmp_path, batches_per_load=1)
