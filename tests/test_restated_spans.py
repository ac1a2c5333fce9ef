"""Test that restated spans are rebuilt, diffed and assigned row IDs in a single shuffle."""

import pytest

from starspan.operators import numbering
from starspan.operators.numbering import KeysInUse
from starspan.operators.timespan import (
    TimespanSpec,
    build_spans,
    restate_spans,
    timespan_changes,
)
from starspan.operators.updates import differences
from tests.support import assert_rows

SPEC = TimespanSpec(
    ("key",), "state", "began", batch="batch", attributes=("place",), row_id="rn"
)


@pytest.mark.parametrize("remains", ["true", "id % 7 > 0"])
def test_restate_spans_avoids_extra_sort(spark, monkeypatch, eager_splitting, remains):
    source_df = spark.range(300).selectExpr(
        "id",
        "if(id % 2 = 0, 7, id % 41) AS key",
        "id % 3 AS state",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 5 HOURS AS began",
    )
    initial_df = source_df.where("id % 5 > 0").selectExpr(
        "*", "1 AS batch", "1 AS place"
    )
    restated_df = source_df.where(f"state = 0 AND {remains}").selectExpr(
        "*", "2 AS batch", "2 AS place"
    )
    target_df = timespan_changes(None, initial_df, SPEC).select(*SPEC.columns)
    monkeypatch.setattr(
        numbering, "with_row_numbers", lambda *_: pytest.fail("sorted again")
    )

    target_splits = target_df.where("state > 0"), target_df.where("state = 0")
    rejected_df = initial_df.where(f"state = 0 AND NOT {remains}")
    changes_df = restate_spans(
        *target_splits, restated_df, rejected_df, SPEC, KeysInUse(240)
    )

    rebuilt_df = build_spans(initial_df.where("state > 0").union(restated_df), SPEC)
    expected_df = differences(target_df, rebuilt_df, SPEC.grain)
    compared_columns = [*rebuilt_df.columns, "merge_action"]
    actual_df = changes_df.selectExpr(
        *compared_columns, "if(rn <= 240, rn, NULL) AS rn", "old_end_ts"
    )
    assert_rows(
        actual_df,
        expected_df.selectExpr(
            *compared_columns, "before.rn", "before.end_ts AS old_end_ts"
        ),
    )
    inserted_rows = (
        changes_df.where("merge_action = 'INSERT'").orderBy(*SPEC.grain).collect()
    )
    assert inserted_rows and [row.rn for row in inserted_rows] == [
        *range(241, 241 + len(inserted_rows))
    ]
