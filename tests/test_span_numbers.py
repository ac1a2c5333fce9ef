"""Tests that a merge numbers new spans in order without an extra global sort."""

import pytest

from starspan.operators import numbering
from starspan.operators.skew import HotKeys
from starspan.operators.timespan import TimespanSpec, timespan_changes

SPEC = TimespanSpec(("key",), "state", "began", batch="batch", row_id="rn")
HOT_KEYS = HotKeys("bigint(key)", ((7, 4),))


@pytest.mark.parametrize(
    ("kind", "most_offsets", "is_sorted"),
    [("bigint", 100, False), ("bigint", 1, True), ("double", 100, True)],
)
def test_new_spans_are_numbered_in_order(
    spark, monkeypatch, kind, most_offsets, is_sorted
):
    session = spark.newSession()
    sort_calls = []
    original_fn = numbering.with_row_numbers
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(
        numbering,
        "with_row_numbers",
        lambda *args: sort_calls.append(args) or original_fn(*args),
    )
    monkeypatch.setattr(numbering, "_MOST_OFFSETS", most_offsets)
    source_df = session.range(400).selectExpr(
        f"{kind}(if(id % 2 = 0, 7, id % 23)) AS key",
        "1 AS state",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 HOUR AS began",
        "nullif(id % 5, 0) AS batch",
    )
    initial_df = timespan_changes(
        None, source_df.where("(batch < 3) IS NOT FALSE"), SPEC, HOT_KEYS
    )
    changes = timespan_changes(initial_df, source_df, SPEC, HOT_KEYS).collect()

    existing = initial_df.collect()
    inserted = [row for row in changes if row.merge_action == "INSERT"]
    spans = sorted(
        existing + inserted,
        key=lambda row: (row.first_loaded_at or 0, row.key, row.start_ts),
    )
    assert [row.rn for row in spans] == list(range(1, 401))
    assert {(row.start_ts, row.rn) for row in changes} <= {
        (row.start_ts, row.rn) for row in spans
    }
    assert bool(sort_calls) == is_sorted
