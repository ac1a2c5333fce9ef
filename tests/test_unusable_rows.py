"""Conflict detection runs once, however many times the quarantine uses its result."""

from starspan.operators.screening import get_rejected_rows
from starspan.sources.tables import create_literal_df
from tests.support import assert_rows, get_final_plan


def test_get_rejected_rows_does_not_recompute_conflicts(spark):
    rows = [
        (1, 1, "a"),
        (1, 1, "b"),
        (2, 1, "a"),
        (2, 1, "a"),
        (1, 2, "a"),
        (None, 1, "a"),
    ]
    source_df = create_literal_df(spark, rows, "key int, loaded_at int, text string")
    rejected_df = get_rejected_rows(source_df, ["key"])
    assert "_content" not in get_final_plan(rejected_df)
    conflicts = [(*row, "conflicting_rows") for row in rows[:2]]
    assert_rows(rejected_df, [*conflicts, (None, 1, "a", "null_key")])
