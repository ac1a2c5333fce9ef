"""Test counting open spans after each batch without merging the batches sequentially."""

import random
from itertools import accumulate

from starspan.operators.timespan import (
    TimespanSpec,
    affected_spans_filter,
    build_spans,
    open_span_growth,
)
from starspan.sources.tables import create_literal_df
from tests.support import june

SPEC = TimespanSpec(("key",), "state", "began", "ended", "tie", "batch")
SCHEMA = (
    "key int, state int, began timestamp_ntz, ended timestamp_ntz, tie int, batch int"
)


def count_open_spans_after(rows: list[tuple], last_batch: int) -> int:
    records_by_span, latest_by_key = {}, {}
    for key, state, start_ts, end_ts, tiebreaker, batch in rows:
        if batch <= last_batch:
            records_by_span.setdefault((key, start_ts, state), []).append(
                (end_ts, tiebreaker)
            )
    for (key, start_ts, state), records in records_by_span.items():
        tiebreaker = min(
            (tiebreaker for _, tiebreaker in records if tiebreaker is not None),
            default=float("inf"),
        )
        span = (
            start_ts,
            tiebreaker,
            state,
            all(end_ts is None for end_ts, _ in records),
        )
        latest_by_key[key] = max(latest_by_key.get(key, span), span)
    return sum(is_open for *_, is_open in latest_by_key.values())


def test_open_span_growth_handles_ties_closed_spans_and_late_rows(spark):
    random_choice = random.Random(1).choice
    starts = [june(1), june(2), june(3)]
    ends = [None, None, june(4)]
    column_values = (range(60), range(3), starts, ends, [None, 1, 2, 3], range(5))
    rows = [tuple(map(random_choice, column_values)) for _ in range(600)]
    source_df = create_literal_df(spark, rows + rows[:50], SCHEMA)
    expected = [count_open_spans_after(rows, batch) for batch in range(5)]

    deltas = sorted(open_span_growth(None, source_df, SPEC).collect())
    assert [*accumulate(delta for _, delta in deltas)] == expected

    incremental_df = source_df.where("batch > 1")
    target_df = affected_spans_filter(incremental_df, SPEC)(
        build_spans(source_df.where("batch <= 1"), SPEC)
    )
    deltas = sorted(open_span_growth(target_df, incremental_df, SPEC).collect())
    assert [
        *accumulate((delta for _, delta in deltas), initial=expected[1])
    ] == expected[1:]
