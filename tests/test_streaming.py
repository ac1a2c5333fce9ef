"""Tests for streaming jobs, restarting each query between input batches."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from starspan.plans.alerts import SLA_ALERTS
from starspan.plans.change_tracking import STAFF_POSTING
from starspan.plans.dimensions import read_dimension
from starspan.plans.fact_load import fact_table
from starspan.plans.tracker import STAYS
from starspan.sources.store import TableStore
from starspan.sql_text import load_sql
from starspan.streaming import extracts, history
from starspan.streaming.upkeep import run_available_now
from starspan.streaming.warehouse import read_landing_stream
from tests.awkward_extracts import (
    BATCHES,
    get_edge_case_batches,
    generate_edge_case_tables,
)
from tests.support import assert_rows, june, count_rows_on_disk, run_sql, write_extracts

HISTORY_TABLE = "raw_state_history"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes landing files and runs a streaming job until it catches up."""

    def run_job(job, **tables) -> TableStore:
        landing_dir = write_extracts(tmp_path / "landing", tables)
        output_dir = str(tmp_path / "tables")
        run_available_now(
            job(
                *(read_landing_stream(spark, landing_dir, name) for name in tables),
                output_dir
            )
        )
        return TableStore(spark, output_dir)

    return run_job


def change(start, status=1, item=1, **more) -> dict:
    row = {
        "work_item_id": item,
        "status_id": status,
        "location_id": 1,
        "start_date": start,
    }
    return row | {"loaded_at": june(20)} | more


def make_work_item_row(batch, item=1, **more) -> dict:
    return {
        "work_item_id": item,
        "assigned_to": 7,
        "priority_id": 2,
        "loaded_at": batch,
    } | more


@pytest.mark.usefixtures("eager_splitting")
def test_fact_is_independent_of_arrival_order(deliver, awkward_dir):
    rows = generate_edge_case_tables()[HISTORY_TABLE]
    deliver(history.keep_fact, raw_state_history=rows[300:])
    fact_df = deliver(history.keep_fact, raw_state_history=rows[:400]).read(
        fact_table(STAYS)
    )
    expected = run_sql(load_sql("fact_merge_timespan"), awkward_dir)
    assert_rows(fact_df.select(*expected[0]), expected)


def test_late_row_is_counted_but_does_not_overwrite_latest_status(deliver, tmp_path):
    initial_rows = [change(june(5), status=2), change(june(1), item=2)]
    deliver(history.keep_status_board, raw_state_history=initial_rows)
    late_rows = [
        change(june(2), loaded_at=june(21)),
        change(june(5), status=2),
        change(None, status=9),
    ]
    board_df = deliver(history.keep_status_board, raw_state_history=late_rows).read(
        history.STATUS_BOARD
    )
    assert_rows(
        board_df,
        [
            (1, 2, 1, june(5), june(2), june(21), 3),
            (2, 1, 1, june(1), june(1), june(20), 1),
        ],
    )
    assert (
        count_rows_on_disk(tmp_path / "tables/status_board") == 3
    ), "only item 1 is written twice"


@pytest.mark.parametrize("crash_after_publishing", [False, True])
def test_rows_are_processed_exactly_once_after_crash(
    deliver, monkeypatch, crash_after_publishing
):
    original_publish = TableStore.publish

    def simulate_crash(store):
        if crash_after_publishing:
            original_publish(store)
        raise ConnectionError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "publish", simulate_crash)
        deliver(history.keep_status_board, raw_state_history=[change(june(1))])
    store = deliver(history.keep_status_board, raw_state_history=[change(june(2))])
    assert_rows(
        store.read(history.STATUS_BOARD).select("first_ts", "rows_seen"), [(june(1), 2)]
    )
    assert store.version == 2


def test_hourly_counts_include_late_rows_and_ignore_duplicates(deliver):
    mistyped_ts = june(1, 9).replace(year=2050)
    initial_rows = [
        change(june(1, 9, 30)),
        change(june(2, 9)),
        change(mistyped_ts),
        change(None),
    ]
    deliver(history.keep_hourly_activity, raw_state_history=initial_rows)
    late_rows = [
        change(june(1, 9, 30), location_id=2),
        change(june(1, 9)),
        *[change(june(1, 10))] * 2,
    ]
    store = deliver(history.keep_hourly_activity, raw_state_history=late_rows)
    assert_rows(
        store.read(history.HOURLY_ACTIVITY),
        [
            (june(1, 9), 1, 2, june(1, 9), june(1, 9, 30)),
            (june(1, 10), 1, 1, june(1, 10), june(1, 10)),
            (june(2, 9), 1, 1, june(2, 9), june(2, 9)),
            (mistyped_ts, 1, 1, mistyped_ts, mistyped_ts),
        ],
    )


def test_late_change_can_merge_two_bursts(deliver, tmp_path):
    def to_timestamps(*minutes):
        return [june(1) + timedelta(minutes=minute) for minute in minutes]

    initial_rows = [
        *map(change, to_timestamps(-50, -40, -30, 30, 31, 32, 62.001)),
        *[change(june(9), item=2)] * 3,
    ]
    bursts_df = deliver(history.keep_bursts, raw_state_history=initial_rows).read(
        history.BURSTS
    )
    assert_rows(
        bursts_df, [(1, *to_timestamps(-50, -30), 3), (1, *to_timestamps(30, 32), 3)]
    )

    initial_count = count_rows_on_disk(tmp_path / "tables/item_activity")
    late_rows = [*map(change, to_timestamps(0, 31))]
    bursts_df = deliver(history.keep_bursts, raw_state_history=late_rows).read(
        history.BURSTS
    )
    assert_rows(bursts_df, [(1, *to_timestamps(-50, 32), 7)])
    assert count_rows_on_disk(tmp_path / "tables/item_activity") == initial_count + 1


def test_streaming_dimension_matches_batch_load(deliver, awkward_dir):
    job = partial(extracts.keep_dimension, load=STAFF_POSTING)
    for batches in (BATCHES[:2], (BATCHES[0], *BATCHES[2:]), BATCHES[1:2]):
        store = deliver(job, **get_edge_case_batches(batches, ["raw_employee"]))
    assert_rows(
        read_dimension(store, STAFF_POSTING),
        run_sql(load_sql("scd_type2"), awkward_dir),
    )


def test_late_rows_split_and_retract_versions_but_preserve_surrogate_keys(deliver):
    def make_posting(day: int, staff: int, role: int) -> dict:
        return {"staff_id": staff, "role_id": role, "loaded_at": june(day)}

    job = partial(extracts.keep_dimension, load=STAFF_POSTING)
    initial_rows = [
        make_posting(day, staff, role=day) for day in (1, 3) for staff in (1, 2, 3)
    ]
    store_before = deliver(job, raw_employee=initial_rows)
    store_after = deliver(
        job,
        raw_employee=[
            make_posting(2, 1, role=2),
            make_posting(3, 2, role=9),
            initial_rows[2],
        ],
    )
    assert_rows(
        read_dimension(store_after, STAFF_POSTING).select(
            "staff_sk", "staff_id", "role_id", "valid_to"
        ),
        [(1, 1, 1, june(2)), (7, 1, 2, june(3)), (4, 1, 3, None), (2, 2, 1, None)]
        + [(3, 3, 1, june(3)), (6, 3, 3, None)],
    )
    assert (
        store_after.written_since(store_before, STAFF_POSTING.table)
        .where("staff_id = 3")
        .isEmpty()
    )
    assert_rows(
        store_after.read(STAFF_POSTING.quarantine).select("role_id"), [(3,), (9,)]
    )


def test_alert_is_raised_once_and_cleared_once(deliver):
    due = {"target_date": june(2, 23)}
    first_rows = [
        make_work_item_row(june(2), **due),
        make_work_item_row(june(4), **due),
        make_work_item_row(june(4), item=2, **due),
        make_work_item_row(june(4), item=2, assigned_to=8, **due),
        make_work_item_row(june(4), item=3),
    ]
    deliver(extracts.keep_sla_alerts, raw_work_item=first_rows)
    second_rows = [
        make_work_item_row(june(5), assigned_to=8, **due),
        make_work_item_row(june(6), completed_date=june(5), **due),
        make_work_item_row(june(6), item=2, **due),
    ]
    deliver(extracts.keep_sla_alerts, raw_work_item=[*first_rows, *second_rows])
    third_rows = [
        make_work_item_row(june(7), **due),
        make_work_item_row(june(8)),
        make_work_item_row(june(4), item=4, **due),
    ]
    store = deliver(extracts.keep_sla_alerts, raw_work_item=third_rows)
    assert_rows(
        store.read(SLA_ALERTS),
        [
            (1, june(4), 7, 2, june(6)),
            (2, june(6), 7, 4, None),
            (4, june(4), 7, 2, None),
        ],
    )


def test_late_rows_redate_reopen_and_retract_only_affected_alerts(deliver):
    due = {"target_date": june(2)}
    july = june(1).replace(month=7)
    initial_rows = [
        make_work_item_row(july, **due),
        *(make_work_item_row(june(5), item, **due) for item in (2, 3, 4)),
        make_work_item_row(july, item=3),
    ]
    store_before = deliver(extracts.keep_sla_alerts, raw_work_item=initial_rows)
    # A late batch for item 1, and rows that conflict with the existing ones for items 2 and 3.
    late_rows = [
        make_work_item_row(june(3), **due),
        make_work_item_row(june(5), item=2),
        make_work_item_row(july, item=3, **due),
    ]
    store_after = deliver(extracts.keep_sla_alerts, raw_work_item=late_rows)
    expected = [
        (1, june(3), 7, 1, None),
        (3, june(5), 7, 3, None),
        (4, june(5), 7, 3, None),
    ]
    assert_rows(store_after.read(SLA_ALERTS), expected)
    assert (
        store_after.written_since(store_before, SLA_ALERTS)
        .where("work_item_id = 4")
        .isEmpty()
    )


def test_changes_join_to_assignee_regardless_of_arrival_order(deliver):
    batch = june(20)
    job = extracts.keep_assigned_changes
    deliver(
        job,
        raw_state_history=[change(june(1))],
        raw_work_item=[make_work_item_row(batch, item=2)],
    )
    store = deliver(
        job,
        raw_state_history=[
            change(june(1)),
            change(june(2), item=2),
            change(None, item=2),
        ],
        raw_work_item=[
            make_work_item_row(batch),
            make_work_item_row(batch, assigned_to=8),
            make_work_item_row(june(21), item=2),
        ],
    )
    expected = [
        (batch, 1, june(1), 1, 7, 2),
        (batch, 1, june(1), 1, 8, 2),
        (batch, 2, june(2), 1, 7, 2),
    ]
    assert_rows(store.read(extracts.ASSIGNED_CHANGES), expected)
    store = deliver(
        job,
        raw_state_history=[change(june(1))],
        raw_work_item=[make_work_item_row(batch)],
    )
    assert_rows(store.read(extracts.ASSIGNED_CHANGES), expected)
