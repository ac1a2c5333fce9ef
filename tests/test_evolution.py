"""Tests for schema evolution when source column types are widened."""

from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from starspan.operators.scd import DimensionSpec
from starspan.plans.dimension_load import load_dimensions
from starspan.plans.dimension_merge import DimensionLoad
from starspan.plans.extracts import Extracts
from starspan.sources.evolution import evolve_schema
from starspan.sources.tables import create_literal_df
from tests.support import assert_rows, june

ACCOUNT = DimensionLoad(
    DimensionSpec(
        "account", "account_sk", ("id",), versioned=("quota",), overwritten=("credit",)
    ),
    source="accounts",
)
NARROW_SCHEMA = "id int, quota smallint, credit decimal(5,2), loaded_at timestamp_ntz"
WIDE_SCHEMA = "id bigint, quota bigint, credit decimal(24,2), loaded_at timestamp_ntz"


@pytest.mark.usefixtures("spark")
def test_evolve_schema_selects_wider_type_from_either_schema():
    narrow, wide = map(StructType.fromDDL, (NARROW_SCHEMA, WIDE_SCHEMA))
    assert (
        evolve_schema(narrow, wide, (), "accounts")
        == evolve_schema(wide, narrow, (), "accounts")
        == wide
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "change",
    [
        ("id int", "id bigint"),
        ("size int", "size string"),
        ("size float", "size double"),
        ("size decimal(5,2)", "size decimal(9,3)"),
        ("size int", "size decimal(20,0)"),
    ],
)
def test_rejects_key_type_changes_and_incompatible_value_types(change):
    with pytest.raises(ValueError, match="cannot become"):
        evolve_schema(*map(StructType.fromDDL, change), ["id"], "accounts")


def test_widened_dimension_preserves_keys_and_detects_redeliveries(spark, tmp_path):
    def land_and_load(landing_name: str, schema: str, *rows: tuple):
        landing_dir = tmp_path / landing_name
        create_literal_df(spark, rows, schema).write.parquet(
            f"{landing_dir}/accounts.parquet"
        )
        raw = Extracts.in_folder(spark, landing_dir, {"accounts": schema})
        return load_dimensions(raw, [ACCOUNT], tmp_path / "store")

    small_credit = Decimal("1.25")
    large_credit = Decimal(10**20)
    large_int = 1 << 40
    first_batch = [(key, 1, small_credit, june(1)) for key in (1, 2)]
    store_before = land_and_load("first", NARROW_SCHEMA, *first_batch)
    late_row = (3, 1, small_credit, june(1))
    second_batch = [
        (1, 1, small_credit, june(2)),
        (2, large_int, large_credit, june(2)),
        (large_int, 1, None, june(2)),
    ]
    store_after = land_and_load("second", WIDE_SCHEMA, *first_batch, *second_batch)
    assert store_after.consumed == {june(1): {"accounts": 2}, june(2): {"accounts": 3}}
    assert (
        store_after.written_since(store_before, ACCOUNT.table).where("id = 1").isEmpty()
    )

    versions_df = land_and_load("late", WIDE_SCHEMA, late_row).read(ACCOUNT.table)
    assert_rows(
        versions_df.select("account_sk", "id", "quota", "credit", "valid_to"),
        [
            (1, 1, 1, small_credit, None),
            (2, 2, 1, large_credit, june(2)),
            (3, 2, large_int, large_credit, None),
            (4, large_int, 1, None, None),
            (5, 3, 1, small_credit, None),
        ],
    )
