"""Test jobs on small synthetic datasets against hand-calculated results.

Each example covers the ties, nulls and boundary cases that its job must handle. June 2024 begins on
a Saturday, and reports run to the end of that month.
"""

from datetime import date, datetime

from starspan.jobs import get_all_jobs
from tests.support import assert_rows, write_extracts

SECONDS_PER_DAY = 86_400


def at(day: int, *time: int, month: int = 6) -> datetime:
    return datetime(2024, month, day, *time)


def on(day: int, month: int = 6) -> date:
    return date(2024, month, day)


FIRST = at(10)
SECOND = at(20)
THIRD = at(30)
JULY = at(1, month=7)


def stay(item, status, start, end=None, *, batch=FIRST, office=1, number=None) -> dict:
    row = {
        "history_id": number,
        "work_item_id": item,
        "status_id": status,
        "location_id": office,
    }
    return {"loaded_at": batch, **row, "start_date": start, "end_date": end}


def item(
    key, start=None, completed=None, *, target=None, holder=7, sla=1, batch=FIRST
) -> dict:
    dates = {"start_date": start, "target_date": target, "completed_date": completed}
    attributes = {"assigned_to": holder, "sla": sla, "priority_id": 1}
    return {"loaded_at": batch, "work_item_id": key, **dates, **attributes}


def make_staff_row(key, forename="Ann", batch=FIRST, **extra_fields) -> dict:
    return {"loaded_at": batch, "staff_id": key, "forename": forename, **extra_fields}


def history(*rows: dict) -> dict:
    return {"raw_state_history": list(rows)}


def items(*rows: dict) -> dict:
    return {"raw_work_item": list(rows)}


def make_dimension_extracts(batch=FIRST) -> dict:
    """Build six dimension extracts for a batch, with employee 7, location 1 and statuses 1 and 2."""
    statuses = enumerate(["Queued", "Working"], start=1)
    return {
        "raw_employee": [
            make_staff_row(7, batch=batch),
            make_staff_row(8, batch=batch, end_date=batch),
        ],
        "raw_manager": [make_staff_row(50, batch=batch)],
        "raw_staff_role": [{"loaded_at": batch, "role_id": 1}],
        "raw_location": [{"loaded_at": batch, "location_id": 1}],
        "raw_priority": [{"loaded_at": batch, "priority_id": 1}],
        "raw_status": [
            {"loaded_at": batch, "status_id": key, "description": name}
            for key, name in statuses
        ],
    }


def make_three_closed_days() -> dict:
    """Build extracts covering three complete days, 31 May to 2 June.

    Item 1 is due on 31 May, item 2 is due on 30 May and completed on 1 June, and item 3 has no
    due date.
    """
    batch = at(3, 2)
    may_30 = at(30, month=5)
    may_31 = at(31, 12, month=5)
    return (
        make_dimension_extracts(batch)
        | items(
            item(1, target=may_31, batch=batch),
            item(2, completed=at(1, 9), target=may_30, batch=batch),
            item(3, batch=batch),
        )
        | history(
            stay(1, 1, may_31, batch=batch),
            stay(2, 1, may_31, at(2), batch=batch),
            stay(3, 1, at(1, 10), at(1, 11), batch=batch),
            stay(3, 2, at(2), batch=batch),
        )
    )


def fact_change_feed():
    tables = history(
        stay(1, 1, at(1)),
        stay(2, 1, at(1), at(2)),
        stay(1, 1, at(1), batch=SECOND),
        stay(1, 2, at(5), batch=SECOND),
        stay(2, 2, at(3), batch=SECOND),
        stay(1, 4, at(3), batch=THIRD),
        stay(2, 1, at(1), batch=THIRD),
        stay(2, 3, None, batch=THIRD),
    )
    return tables, [
        (FIRST, 1, at(1), 1, "INSERT", None, None, None, True),
        (FIRST, 2, at(1), 1, "INSERT", None, at(2), None, True),
        (SECOND, 1, at(1), 1, "UPDATE", None, at(5), True, False),
        (SECOND, 1, at(5), 2, "INSERT", None, None, None, True),
        (SECOND, 2, at(1), 1, "UPDATE", at(2), at(2), True, False),
        (SECOND, 2, at(3), 2, "INSERT", None, None, None, True),
        (THIRD, 1, at(1), 1, "UPDATE", at(5), at(3), False, False),
        (THIRD, 1, at(3), 4, "INSERT", None, at(5), None, False),
    ]


def fact_rejects():
    rejects = [
        (stay(404, 9, None), "no_start"),
        *[(stay(404, 1, at(1)), "item_missing")] * 2,
        (stay(2, 1, at(1)), "item_conflict"),
        (stay(3, 1, at(1), office=9), "staff_not_current"),
        (stay(4, 1, at(1)), "staff_not_current"),
        (stay(1, 9, at(1), office=9), "location_unknown"),
        (stay(1, 9, at(1)), "status_unknown"),
    ]
    tables = make_dimension_extracts() | history(
        *[stay(1, 1, at(1))] * 2, *(row for row, _ in rejects)
    )
    duplicates = [item(1), item(1)]
    conflicts = [item(2), item(2, sla=2)]
    tables |= items(*duplicates, *conflicts, item(3, holder=8), item(4, holder=99))
    tables["raw_status"].append(
        {"loaded_at": SECOND, "status_id": 9, "description": "Too late"}
    )
    return tables, [(*row.values(), reason) for row, reason in rejects]


def recover_rejects():
    rejects = [
        stay(1, 2, at(2)),
        stay(1, 2, at(2)),
        stay(1, 2, None),
        stay(2, 1, at(1)),
    ]
    tables = {
        name: rows + make_dimension_extracts(SECOND)[name]
        for name, rows in make_dimension_extracts().items()
    }
    tables |= items(item(9), item(1, batch=SECOND))
    tables |= history(*rejects, stay(1, 1, at(15), batch=SECOND))
    outcomes = [("item_missing", SECOND, at(15), False, 7)] * 2
    outcomes += [
        (reason, None, None, None, None) for reason in ("no_start", "item_missing")
    ]
    return tables, [
        (*row.values(), *outcome) for row, outcome in zip(rejects, outcomes)
    ]


def fact_flag_current():
    """Check that 10:00:00 is flagged current, although 09:59:59 sorts later as unpadded text.

    Rows with a null start or an unknown status are filtered out before the flag is computed.
    """
    tables = history(
        stay(1, 1, at(1, 9, 59, 59)),
        stay(1, 2, at(1, 10)),
        stay(2, 1, at(1), at(2)),
        *(
            stay(key, status, start)
            for key in (1, 2)
            for status, start in ((1, None), (9, at(3)))
        ),
    )
    return tables | make_dimension_extracts() | items(item(1), item(2)), [
        (FIRST, 1, 1, 1, 20240601, 95959, -1, -1, False),
        (FIRST, 1, 1, 2, 20240601, 100000, -1, -1, True),
    ]


def warehouse_daily_report():
    return make_three_closed_days(), [
        (on(31, 5), 1, 1, "Queued", 2024, False, 2, 1, 1),
        (on(1), 1, 1, "Queued", 2025, True, 2, 1, 1),
        (on(2), 1, 1, "Queued", 2025, True, 1, 1, 2),
        (on(2), 1, 2, "Working", 2025, True, 1, 0, 0),
    ]


def warehouse_item_daily():
    common_fields = (None, 7, "Ann ", 1, None)
    queued_fields = (at(31, 12, month=5), 1, "Queued", *common_fields)
    return make_three_closed_days(), [
        (1, on(31, 5), *queued_fields, on(31, 5), None, False, 0),
        (1, on(1), *queued_fields, on(31, 5), None, True, 1),
        (1, on(2), *queued_fields, on(31, 5), None, True, 2),
        (2, on(31, 5), *queued_fields, on(30, 5), on(1), True, 1),
        (2, on(1), *queued_fields, on(30, 5), on(1), False, 2),
        (3, on(2), at(2), 2, "Working", *common_fields, None, None, False, 0),
    ]


def backlog_restatement():
    tables = history(
        stay(1, 1, at(1)),
        stay(2, 1, at(9, 23, 59, 59, 500_000)),
        stay(1, 2, at(9), batch=SECOND),
    )
    return tables, [
        (FIRST, 1, on(9), 1, 0, -1),
        (FIRST, 2, on(9), 0, 1, 1),
        (SECOND, 1, on(19), 1, 1, 0),
        (SECOND, 2, on(19), 1, 1, 0),
    ]


def peak_load():
    tables = history(
        stay(1, 1, at(1), at(3)),
        stay(2, 1, at(3), at(5)),
        stay(3, 1, at(4)),
        stay(4, 1, at(2), at(2)),
        stay(5, 1, at(6), at(7)),
        stay(6, 2, JULY),
        stay(7, 3, at(2), at(1)),
        *(stay(8, 4, at(1), office=location_id) for location_id in (3, 2)),
        stay(8, 4, at(1), office=1, batch=SECOND),
    )
    return tables, [(1, 1, 2, at(4)), (2, 4, 1, at(1))]


def month_end_snapshot():
    tables = history(
        stay(1, 1, at(30, 23, month=4)),
        stay(1, 2, at(31, 12, month=5)),
        stay(2, 2, at(30, 23, 59, 59, 500_000)),
    )
    return tables, [
        (on(30, 4), 1, 1, 1, 0, 1),
        (on(31, 5), 1, 1, 0, 1, -1),
        (on(31, 5), 1, 2, 1, 0, 1),
        (on(30), 1, 2, 1, 1, 0),
    ]


def time_in_status():
    tables = history(
        stay(1, 1, at(2), at(1)),
        stay(2, 1, at(1), at(1, 0, 0, 9, 500_000)),
        stay(3, 1, at(1), at(1, 0, 0, 20)),
        stay(4, 1, at(30), JULY),
        stay(5, 1, at(30), JULY.replace(second=1)),
        stay(6, 2, at(1)),
    )
    return tables, [
        (1, 1, 4, 1, SECONDS_PER_DAY + 30, 21_607.5, 10, SECONDS_PER_DAY),
        (1, 2, 0, 1, 0, None, None, None),
    ]


def time_by_assignee():
    assignments = [(at(28), 7), (at(29), 8), (at(29), 9), (at(30), 8)]
    tables = items(
        *(item(1, holder=assignee, batch=batch) for batch, assignee in assignments)
    )
    tables |= history(
        stay(1, 1, at(27)), stay(2, 1, at(1), at(2)), stay(3, 2, at(1), at(1))
    )
    return tables, [
        (7, 1, 3 * SECONDS_PER_DAY, 1),
        (8, 1, SECONDS_PER_DAY, 1),
        (-1, 1, SECONDS_PER_DAY, 1),
    ]


def status_runs():
    tables = history(
        stay(1, 1, at(1)),
        stay(1, 1, at(2), at(3), office=2),
        stay(1, 1, at(4)),
        stay(1, 2, at(5), number=1),
        stay(1, 1, at(5)),
    )
    return tables, [
        (1, 1, 1, at(1), at(3), 2),
        (1, 2, 1, at(4), at(5), 1),
        (1, 3, 2, at(5), at(5), 1),
        (1, 4, 1, at(5), None, 1),
    ]


def weekly_flow():
    tables = items(
        item(1, at(1, 23), at(2)),
        item(2, at(3), at(1, month=5)),
        item(3, at(29), at(30)),
        item(4, at(30)),
        item(5),
    )
    return tables, [
        (1, on(26, 5), 1, 0, 1, 0.0),
        (1, on(2), 1, 2, 0, 1.0),
        (1, on(9), 0, 0, 0, 2 / 3),
        (1, on(16), 0, 0, 0, 0.5),
        (1, on(23), 1, 0, 1, 0.5),
    ]


def completion_survival():
    tables = items(
        item(1, at(1, 12), at(1, 9)),
        item(2, at(1), at(3)),
        item(3, at(28), JULY),
        item(4, at(25), at(30, 23)),
        item(5, at(2), at(1)),
        item(6, JULY),
    )
    return tables, [(1, 0, 4, 1, 0, 0.75), (1, 2, 3, 1, 1, 0.5), (1, 5, 1, 1, 0, 0.0)]


def manager_scorecard():
    tables = items(
        item(1, target=at(29)),
        item(2, target=at(30)),
        item(3, completed=at(2), target=at(1, 1), holder=8),
        item(4, completed=at(1, 23), target=at(1, 1), holder=9),
        item(5, holder=404),
    )
    tables["raw_manager"] = [
        make_staff_row(50),
        make_staff_row(51, "Bo", surname="Li"),
        make_staff_row(52),
    ]
    managers = {7: 50, 8: 51, 9: 99}
    tables["raw_employee"] = [
        make_staff_row(key, manager_id=managers[key]) for key in managers
    ]
    return tables, [
        (50, "Ann ", 2, 1, 2, 1, 0.5, 1),
        (51, "Bo Li", 1, 1, 0, 1, 1.0, 1),
        (-1, None, 2, 2, 1, 0, 0.0, 3),
    ]


def sla_working_clock():
    tables = items(item(1), item(2, sla=0), item(3, sla=2), item(4)) | history(
        stay(1, 2, at(7, 12)),
        stay(1, 4, at(10, 12)),
        stay(1, 3, at(11)),
        stay(2, 1, at(28, 23, 59, 59)),
        stay(3, 1, datetime(2023, 12, 25), datetime(2023, 12, 27)),
        stay(404, 1, at(3)),
    )
    return tables, [
        (1, SECONDS_PER_DAY, SECONDS_PER_DAY // 2, SECONDS_PER_DAY, False),
        (2, 1, 0, 0, True),
        (3, SECONDS_PER_DAY, 0, 2 * SECONDS_PER_DAY, False),
        (4, 0, 0, SECONDS_PER_DAY, False),
    ]


def batch_control_totals():
    tables = history(
        *[stay(1, 1, at(5))] * 2,
        stay(2, 1, None, at(6)),
        stay(1, 1, at(5), at(7), batch=SECOND),
        stay(1, 2, at(4), batch=SECOND),
        stay(3, 1, FIRST, batch=SECOND),
        stay(1, 3, at(11), batch=SECOND),
        stay(1, 1, None, batch=THIRD),
    )
    return tables, [
        (FIRST, 3, 1, 2, 2, at(5), at(5), 1, 0, 0),
        (SECOND, 4, 1, 2, 4, at(4), at(11), 3, 2, 1),
        (THIRD, 1, 0, 1, 1, None, None, 0, 0, 0),
    ]


EXAMPLES = {
    name: example
    for name, example in globals().copy().items()
    if name in get_all_jobs()
}


def test_each_job_returns_expected_rows(spark, tmp_path, for_each):
    @for_each(EXAMPLES)
    def check_job(name):
        tables, expected = EXAMPLES[name]()
        assert_rows(
            get_all_jobs()[name](spark, write_extracts(tmp_path / name, tables)),
            expected,
        )


def test_days_and_seconds_without_activity_have_zero_counts(spark, tmp_path):
    landing_dir = write_extracts(
        tmp_path, history(stay(1, 1, at(1)), stay(1, 2, at(4)))
    )
    by_date_df, by_time_df = (
        get_all_jobs()[f"activity_by_{grain}"](spark, landing_dir)
        for grain in ("date", "time")
    )
    assert_rows(
        by_date_df.select("date_key", "stays_begun", "stays_ended"),
        [
            (20240601, 1, 0),
            (20240602, 0, 0),
            (20240603, 0, 0),
            (20240604, 1, 1),
            (-1, 0, 1),
        ],
    )
    assert_rows(
        by_time_df.groupBy("stays_begun").count(), [(2, 1), (0, SECONDS_PER_DAY)]
    )
