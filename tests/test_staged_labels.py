"""Tests that fact rows staged for export carry only keys, without label columns."""

from starspan.operators.skew import NO_HOT_KEYS
from starspan.plans.fact_staging import VERSION_COLUMNS, stage_fact_rows
from tests.support import assert_rows, get_final_plan


def test_omitting_labels_does_not_change_current_flags(spark):
    id_exprs = {
        "work_item": "id % 5",
        "staff": "id % 2",
        "location": "id % 3",
        "status": "id % 4",
    }
    timestamp_cols = (
        "loaded_at",
        "item_valid_from",
        "staff_valid_from",
        "location_valid_from",
    )
    linked_df = spark.range(200).selectExpr(
        *(f"{expr} AS {name}_id" for name, expr in id_exprs.items()),
        *(f"10 - {expr} AS {name}_sk" for name, expr in id_exprs.items()),
        *(f"TIMESTAMP_NTZ '2024-02-01' AS {name}" for name in timestamp_cols),
        "TIMESTAMP_NTZ '2024-01-01' + id % 2 * INTERVAL 1 HOUR AS start_date",
        "CAST(NULL AS timestamp_ntz) AS end_date",
        "string(NULL) AS reason",
    )
    keys_only_df = stage_fact_rows(linked_df, NO_HOT_KEYS, labels=())
    assert "valid_from" not in get_final_plan(keys_only_df)
    assert_rows(
        keys_only_df, stage_fact_rows(linked_df, NO_HOT_KEYS).drop(*VERSION_COLUMNS)
    )
