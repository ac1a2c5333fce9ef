"""Tests for the timespan merge and the legacy three-step merge, using shared scenarios."""

from dataclasses import replace
from random import Random

import pytest

from starspan.operators.star import (
    flag_current,
    flag_current_as_text,
    with_date_time_keys,
)
from starspan.operators.three_step import ThreeStepSpec, merge_three_step
from starspan.operators.timespan import TimespanSpec, merge_timespan, timespan_changes
from starspan.plans.legacy import fact_merge_three_step, legacy_merge_drift
from starspan.sources.scratch import cut_lineage
from starspan.sources.tables import create_literal_df
from tests.support import assert_rows, june

PERIOD_SCHEMA = """
    item int, staff int, office int, state string, start_ts timestamp_ntz, end_ts timestamp_ntz
"""
SPANS = TimespanSpec(
    ("item",), "state", "start_ts", end="end_ts", attributes=("staff", "office")
)
RULES = ThreeStepSpec(
    identity=("staff", "item", "start_date_key", "start_time_key", "state"),
    entity=("staff", "office", "item"),
    guard=("staff", "item"),
)


def period(state, start, end=None, *, item=1, staff=1, office=1):
    return (item, staff, office, state, start, end)


A, B, C = june(1, 9), june(2, 10), june(3, 11)
OPEN_A = period("A", A)

# Each case is (target row, source rows, expected spans, legacy result if it differs).
CASES = {
    "replay": (OPEN_A, [OPEN_A], [("A", A, None, True)], None),
    "new item": (
        OPEN_A,
        [period("B", B, item=2)],
        [("A", A, None, True), ("B", B, None, True)],
        None,
    ),
    "transition": (
        OPEN_A,
        [period("B", B)],
        [("A", A, B, False), ("B", B, None, True)],
        None,
    ),
    "closing": (OPEN_A, [period("A", A, C)], [("A", A, C, True)], None),
    "late open copy": (period("A", A, C), [OPEN_A], [("A", A, C, True)], None),
    "full history": (
        OPEN_A,
        [period("A", A, B), period("B", B, C), period("C", C)],
        [("A", A, B, False), ("B", B, C, False), ("C", C, None, True)],
        [("A", A, C, False), ("B", B, C, False), ("C", C, None, True)],
    ),
    "same day": (
        OPEN_A,
        [period("B", june(1, 15))],
        [("A", A, june(1, 15), False), ("B", june(1, 15), None, True)],
        [("A", A, None, True)],
    ),
    "same clock time": (
        OPEN_A,
        [period("B", june(2, 9))],
        [("A", A, june(2, 9), False), ("B", june(2, 9), None, True)],
        [("A", A, None, True)],
    ),
    "new office": (
        OPEN_A,
        [period("B", B, office=2)],
        [("A", A, B, False), ("B", B, None, True)],
        [("A", A, None, True)],
    ),
    "new assignee": (
        OPEN_A,
        [period("B", B, staff=2)],
        [("A", A, B, False), ("B", B, None, True)],
        [("A", A, None, True), ("B", B, None, True)],
    ),
    "late row": (
        period("C", C),
        [period("B", B)],
        [("B", B, C, False), ("C", C, None, True)],
        [("B", B, None, True), ("C", C, B, False)],
    ),
    "earlier end": (
        period("A", A, june(5, 8)),
        [period("A", A, june(3, 17))],
        [("A", A, june(5, 8), True)],
        [("A", A, june(3, 17), True)],
    ),
    "end before start": (
        OPEN_A,
        [period("A", A, june(1))],
        [("A", A, A, True)],
        [("A", A, june(1), True)],
    ),
}


def create_keyed_df(spark, rows, schema=PERIOD_SCHEMA):
    return with_date_time_keys(create_literal_df(spark, rows, schema)).drop(
        "start_ts", "end_ts"
    )


def test_timespan_merge(spark, for_each):
    @for_each(CASES)
    def check_case(case):
        target_row, source_rows, expected, _ = CASES[case]
        fact_df = merge_timespan(
            None, create_literal_df(spark, [target_row], PERIOD_SCHEMA), SPANS
        )
        merged_df = merge_timespan(
            cut_lineage(fact_df),
            create_literal_df(spark, source_rows, PERIOD_SCHEMA),
            SPANS,
        )
        assert_rows(
            merged_df.select("state", "start_ts", "end_ts", "is_current"), expected
        )


def test_three_step_merge(spark, for_each):
    @for_each(CASES)
    def check_case(case):
        target_row, source_rows, expected, legacy_expected = CASES[case]
        fact_df = flag_current(
            create_keyed_df(spark, [target_row]), RULES.entity, "state"
        )
        staged_df = flag_current(
            create_keyed_df(spark, source_rows), RULES.entity, "state"
        )
        schema = "state string, start_ts timestamp_ntz, end_ts timestamp_ntz, is_current boolean"
        expected_df = create_keyed_df(spark, legacy_expected or expected, schema)
        assert_rows(
            merge_three_step(fact_df, staged_df, RULES).select(*expected_df.columns),
            expected_df,
        )


def test_comparing_keys_as_text_can_leave_no_current_row(spark):
    df = create_keyed_df(
        spark, [period("A", june(1, 9), june(1, 10)), period("B", june(1, 10))]
    )
    flagged_df = flag_current(df, RULES.entity, "state")
    assert_rows(flagged_df.select("state", "is_current"), [("A", False), ("B", True)])
    assert_rows(flag_current_as_text(df, RULES.entity).where("is_current"), [])


def reference_spans(rows: list[tuple]) -> list[tuple]:
    """Compute each span's expected grain, office, end and current flag in plain Python."""
    records_by_span = {}
    for item, state, start, *record in rows:
        records_by_span.setdefault((item, start, state), []).append(record)

    def get_sort_key(span):
        seq_nums = [
            seq_num for _, seq_num, _, _ in records_by_span[span] if seq_num is not None
        ]
        return (span[0], span[1], not seq_nums, min(seq_nums, default=0), span[2])

    sorted_keys = sorted(records_by_span, key=get_sort_key)
    spans = []
    for span, next_span in zip(sorted_keys, [*sorted_keys[1:], None], strict=True):
        is_last = next_span is None or next_span[0] != span[0]
        source_ends = [end for end, *_ in records_by_span[span] if end]
        end_candidates = sorted(source_ends)[-1:] + ([] if is_last else [next_span[1]])
        _, office = min(
            (batch, office) for _, _, batch, office in records_by_span[span]
        )
        spans.append(
            (
                *span,
                office,
                max(min(end_candidates), span[1]) if end_candidates else None,
                is_last,
            )
        )
    return spans


@pytest.mark.usefixtures("eager_splitting")
def test_timespan_merge_is_idempotent_and_independent_of_batching(spark):
    rng = Random(0)
    timestamps = [june(day, hour) for day in range(1, 15) for hour in (0, 23)]
    rows = [
        (
            rng.choice((1, 1, 1, *range(2, 9))),
            rng.choice("AB"),
            rng.choice(timestamps),
            rng.choice((*timestamps, *[None] * 20)),
            rng.choice((1, 2, None)),
            june(rng.randint(20, 23)),
            rng.randint(1, 3),
        )
        for _ in range(300)
    ]
    schema = """
        item int, state string, began timestamp_ntz, ended timestamp_ntz, number int,
        batch timestamp_ntz, office int
    """
    spec = TimespanSpec(
        ("item",), "state", "began", "ended", "number", "batch", ("office",)
    )
    rows.sort(key=lambda row: row[2].day + rng.randint(0, 6))

    fact_df = None
    for batch in (rows[:100], rows[200:], rows[80:200]):
        fact_df = cut_lineage(
            merge_timespan(fact_df, create_literal_df(spark, batch, schema), spec)
        )
    assert_rows(
        fact_df.select(*spec.grain, "office", "end_ts", "is_current"),
        reference_spans(rows),
    )
    assert_rows(
        timespan_changes(fact_df, create_literal_df(spark, rows[::3], schema), spec), []
    )


def test_row_ids_are_sequential_and_stable_across_merges(spark):
    spec = replace(SPANS, row_id="rn")
    initial_df = create_literal_df(
        spark, [period("C", C), period("A", A, item=2)], PERIOD_SCHEMA
    )
    late_df = create_literal_df(
        spark, [period("B", B, item=2), period("A", A)], PERIOD_SCHEMA
    )
    fact_df = merge_timespan(merge_timespan(None, initial_df, spec), late_df, spec)
    assert_rows(
        fact_df.select("rn", "item", "state", "end_ts"),
        [(1, 1, "C", None), (2, 2, "A", B), (3, 1, "A", C), (4, 2, "B", None)],
    )


def reference_three_step_merge(staged_rows: list[dict]) -> set[tuple]:
    """Compute the expected legacy fact by comparing every source row with every fact row."""
    guard_cols = ("staff_id", "staff_valid_from", "work_item_id", "item_valid_from")
    start_cols = ("start_date_key", "start_time_key")
    end_cols = ("end_date_key", "end_time_key")
    entity_cols = (*guard_cols, "location_id", "location_valid_from")
    identity_cols = (*guard_cols, *start_cols, "status_id")

    def find_matches(rows, other, columns):
        return [
            row for row in rows if all(row[name] == other[name] for name in columns)
        ]

    fact_rows = []
    for batch in sorted({row["loaded_at"] for row in staged_rows}):
        source_rows = [row for row in staged_rows if row["loaded_at"] == batch]
        fact_rows += [
            dict(row)
            for row in source_rows
            if not find_matches(fact_rows, row, identity_cols)
            and not (
                row["is_current"]
                and find_matches(fact_rows, row, (*guard_cols, "is_current"))
            )
        ]
        for row in (row for row in source_rows if row["is_current"]):
            current_rows = find_matches(fact_rows, row, (*entity_cols, "is_current"))
            rows_to_close = [
                fact_row
                for fact_row in current_rows
                if all(fact_row[key] != row[key] for key in start_cols)
            ]
            for fact_row in rows_to_close:
                fact_row.update(
                    zip(end_cols, (row[key] for key in start_cols), strict=True),
                    is_current=False,
                )
            fact_rows += [dict(row)] * bool(rows_to_close)
        for fact_row in fact_rows:
            matches = find_matches(
                source_rows, fact_row, (*entity_cols, *identity_cols)
            )
            if candidates := [
                row
                for row in matches
                if any(row[key] > fact_row[key] for key in end_cols)
            ]:
                latest_row = max(
                    candidates, key=lambda row: [row[key] for key in end_cols]
                )
                fact_row.update(
                    {name: latest_row[name] for name in (*end_cols, "is_current")}
                )
    return {tuple(row.values())[1:] for row in fact_rows}


def reference_drift(spans: list[dict], legacy_rows: set[tuple]) -> list[tuple]:
    """Return spans the legacy fact omits, duplicates, or gives a different end or current flag."""
    legacy_by_key = {}
    for (
        item,
        *_,
        status,
        start_date,
        start_time,
        end_date,
        end_time,
        is_current,
    ) in legacy_rows:
        end_state = (end_date, end_time, is_current)
        legacy_by_key.setdefault((item, status, start_date, start_time), []).append(
            end_state
        )

    drift = []
    for span in spans:
        item, start, status, end, is_current, start_date, start_time, *end_keys = (
            span.values()
        )
        matches = legacy_by_key.get((item, status, start_date, start_time), [])
        if start_date == -1:
            drift_type = "undated"
        elif len(matches) != 1:
            drift_type = "doubled" if matches else "lost"
        elif [*matches[0][:2]] != end_keys:
            drift_type = "end_differs"
        else:
            drift_type = "flag_differs" if matches[0][2] != is_current else None
        drift += [
            (item, start, status, end, is_current, len(matches), drift_type)
        ] * bool(drift_type)
    return drift
