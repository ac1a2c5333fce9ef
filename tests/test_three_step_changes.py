"""Tests that the legacy merge rewrites only the identity keys a batch can affect."""

from random import Random

from starspan.operators.star import END_KEYS, START_KEYS
from starspan.operators.three_step import (
    ThreeStepSpec,
    merge_three_step,
    three_step_changes,
)
from starspan.sources.tables import create_literal_df
from tests.support import assert_rows

RULES = ThreeStepSpec(
    identity=("item", *START_KEYS), entity=("item", "office"), guard=("item",)
)
SCHEMA = " int, ".join((*RULES.identity, "office", *END_KEYS, "is_current boolean"))


def generate_staged_rows(seed: int) -> list[tuple]:
    """Generate distinct rows with one current row per item and office."""
    rng = Random(seed)
    rows = sorted({tuple(map(rng.randrange, (6, 9, 3, 2, 9, 3))) for _ in range(90)})
    current_rows = {(row[0], row[3]): row for row in rows}.values()
    return [(*row, row in current_rows) for row in rows]


def test_changes_reproduce_full_merge_and_exclude_unaffected_rows(spark):
    target_rows = generate_staged_rows(1)
    target_df, source_df = (
        create_literal_df(spark, rows, SCHEMA)
        for rows in (target_rows, generate_staged_rows(2))
    )
    changes = three_step_changes(target_df, source_df, RULES).collect()
    updated_keys = {row[:3] for row in changes if row.merge_action == "UPDATE"}
    unaffected_rows = [row for row in target_rows if row[:3] not in updated_keys]
    assert unaffected_rows and any(row.merge_action == "INSERT" for row in changes)
    assert_rows(
        merge_three_step(target_df, source_df, RULES),
        unaffected_rows + [row[:-1] for row in changes],
    )
