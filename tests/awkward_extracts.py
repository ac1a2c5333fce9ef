"""Edge-case source tables with many nulls, ties, duplicates, conflicts and extreme values.

All data, including names, is synthetic. Each column is sampled from a small set of values so that
collisions are frequent.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from random import Random

from starspan.sources.schemas import RAW_TABLES

# The second batch falls in the test time zone's DST gap; the fourth has only lookup tables.
BATCHES = (
    datetime(2024, 2, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 1, 2, 0, 0, 500_000),
    datetime(2024, 4, 15, 2),
    datetime(2024, 5, 1, 2),
    datetime(2024, 7, 1, 2),
)
READY_BATCHES = BATCHES[:3] + BATCHES[4:]

_BASE_TIMESTAMPS = (
    datetime(2023, 12, 22, 23),
    datetime(2023, 12, 25, 12),
    datetime(2024, 2, 29),
    datetime(2024, 4, 16, 9),
    datetime(2024, 6, 1),
    datetime(2024, 6, 23),
    datetime(2024, 6, 30),
    datetime(2024, 7, 1),
    *BATCHES,
)
_OFFSET_SECONDS = (-86_400, -0.6, -0.5, 0, 0, 0.4, 0.5, 1, 900, 1_800, 1_800.001, 3_600)
_TIMESTAMPS = tuple(
    base + timedelta(seconds=offset)
    for base in _BASE_TIMESTAMPS
    for offset in _OFFSET_SECONDS
)
_FAR_FUTURE_TIMESTAMPS = (
    datetime(2050, 12, 30, 23, 59, 59, 700_000),
    datetime(2099, 12, 31),
)
_NULLABLE_TIMESTAMPS = (*_TIMESTAMPS, *[None] * 120)

_ITEM_IDS = (-7, 0, *range(1, 70), 2**40)
_STAFF_IDS = (-1, 0, 1, 2, 3, 4, 5, 6)
_NAMES = (
    "Zoë",
    "ZOË ",
    " Zoë",
    "Zoe",
    "ÉÀ",
    "Иван",
    "Ⅳ",
    "-",
    "",
    None,
    "x" * 21,
    "y" + " " * 30,
)
_WORDS = ("Queued", "QUEUED  ", "Queuéd", "", "z" * 101)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every source table."""
    rng = Random(seed)

    def generate_table(
        key: str, ids: Sequence, batches: Sequence[datetime], **choices
    ) -> list[dict]:
        return _generate_extracts(rng, key, ids, batches, choices)

    staff_choices = {
        "forename": _NAMES,
        "surname": _NAMES,
        "initials": ("ZZ", "ZZZZ", None),
        "role_id": (1, 2, 9, None),
        "image_url": ("a.png", "A.PNG ", "b.png", None),
        "location_id": (1, 2, 77, None),
        "start_date": (datetime(2020, 1, 1), datetime(2020, 1, 1, 9), None),
        "end_date": (
            *[None] * 6,
            BATCHES[2],
            BATCHES[4] + timedelta(hours=1),
            _FAR_FUTURE_TIMESTAMPS[1],
        ),
        "manager_id": (*_STAFF_IDS, 99, None),
    }
    return {
        "raw_state_history": _generate_state_history(rng),
        "raw_work_item": generate_table(
            "work_item_id",
            _ITEM_IDS,
            READY_BATCHES,
            description=(
                "Refund",
                "refund ",
                "a\nREFUND",
                "90%",
                "Test entry 90%",
                "😀" * 257,
                "",
            ),
            sla=(0, 3, 255, 256, -1),
            subject=(
                "CAFÉ,b",
                "café, B ,b,,",
                " café",
                "cafe",
                ",",
                "a\t, a",
                "b" + " " * 300,
            ),
            priority_id=(1, 2, 3, 300),
            start_date=(*_TIMESTAMPS, None, None),
            target_date=(*_TIMESTAMPS, *[None] * 20),
            completed_date=_NULLABLE_TIMESTAMPS,
            days_paused_for=(None, 0, 256),
            paused_until_date=(None, _TIMESTAMPS[0]),
            is_new=(True, False, None),
            assigned_to=(*_STAFF_IDS, 1, 1, 1, 99),
        ),
        "raw_employee": generate_table(
            "staff_id", (*_STAFF_IDS, None), READY_BATCHES, **staff_choices
        ),
        "raw_manager": generate_table(
            "staff_id", (*_STAFF_IDS, None), READY_BATCHES, **staff_choices
        ),
        "raw_staff_role": generate_table(
            "role_id", (1, 2, 3), BATCHES, role_name=(*_WORDS, None)
        ),
        "raw_location": generate_table(
            "location_id",
            (-1, 0, 1, 2, None),
            BATCHES,
            office_name=(*_WORDS, None),
            country=("A", "B"),
            city=("Åre", "åre ", None),
        ),
        "raw_status": generate_table(
            "status_id", range(1, 7), BATCHES, description=_WORDS
        ),
        "raw_priority": generate_table(
            "priority_id", (1, 2, 3), BATCHES, description=_WORDS
        ),
        "system_table_map": _generate_random_rows(
            rng,
            14,
            system_name=("desk", "Desk ", "hub", "idle", "", None),
            raw_table=(
                "raw_status",
                "RAW_EMPLOYEE ",
                " raw_status",
                "raw_lease",
                None,
                None,
            ),
        ),
        "src_person": _add_sequential_ids(
            "person_id",
            _generate_random_rows(rng, 60, first_name=_NAMES, last_name=_NAMES),
        ),
        "src_employment": _add_sequential_ids(
            "person_id",
            _generate_random_rows(
                rng, 70, job_title=(*_WORDS, None), hire_date=(date(2024, 3, 10), None)
            ),
        )[5:],
        "part": _add_sequential_ids(
            "p_partkey", _generate_random_rows(rng, 70, p_name=_NAMES)
        ),
        "events": _generate_random_rows(
            rng,
            200,
            event_id=range(50),
            ts=(*_TIMESTAMPS[:40], None),
            user_id=(1, 1, 2, None),
            event_type=("view", "View", "", None),
        ),
        "schema_events": [],
        **_generate_sales_tables(rng),
    }


def get_edge_case_batches(
    batches: Sequence[datetime], table_names: Sequence[str] = RAW_TABLES
) -> dict:
    """Return the selected batches of the given raw tables, so they can be landed separately."""
    tables = generate_edge_case_tables()
    return {
        name: [row for row in tables[name] if row["loaded_at"] in batches]
        for name in table_names
    }


def _generate_random_rows(rng: Random, count: int, **choices) -> list[dict]:
    return [
        {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(count)
    ]


def _add_sequential_ids(key: str, rows: list[dict]) -> list[dict]:
    return [{key: row_id, **row} for row_id, row in enumerate(rows, start=-13)]


def _generate_extracts(
    rng: Random, key: str, ids: Sequence, batches: Sequence[datetime], choices: dict
) -> list[dict]:
    """Generate rows that change between batches and may be missing, duplicated or conflicting.

    The first ID is always present, so no batch is empty.
    """

    def mutate_row(row: dict) -> dict:
        changed_columns = (column for column in choices if rng.random() < 0.2)
        return row | {column: rng.choice(choices[column]) for column in changed_columns}

    rows = []
    for row_id, row in zip(
        ids, _generate_random_rows(rng, len(ids), **choices), strict=True
    ):
        for batch in batches:
            row = mutate_row(row) | {key: row_id, "loaded_at": batch}
            batch_rows = rng.choice(
                [[], [row], [row], [row], [row, row], [row, mutate_row(row)]]
            )
            rows += batch_rows if batch_rows or row_id != ids[0] else [row]
    rng.shuffle(rows)
    return rows


def _generate_sales_tables(rng: Random) -> dict[str, list[dict]]:
    """Generate sales tables with duplicates, nulls and orphaned customer and part keys."""
    foreign_keys = (1, 1, 1, 0, 0, 0, 404, None)
    dates = (_TIMESTAMPS[0], *_FAR_FUTURE_TIMESTAMPS, None)
    line_items = _generate_random_rows(
        rng,
        300,
        l_orderkey=range(-13, 10),
        l_partkey=foreign_keys,
        l_suppkey=foreign_keys,
        l_linenumber=(1, 7, None),
        l_quantity=(1.0, None),
        l_returnflag=("N", "n"),
        l_shipdate=dates,
    )
    customers = _generate_random_rows(
        rng, 15, c_name=_NAMES, c_nationkey=foreign_keys, c_mktsegment=_WORDS
    )
    return {
        "nation": _add_sequential_ids(
            "n_nationkey", _generate_random_rows(rng, 15, n_name=_NAMES)
        ),
        "customer": _add_sequential_ids("c_custkey", customers),
        "supplier": _add_sequential_ids(
            "s_suppkey", _generate_random_rows(rng, 15, s_name=_NAMES)
        ),
        "orders": _add_sequential_ids(
            "o_orderkey",
            _generate_random_rows(rng, 20, o_custkey=foreign_keys, o_orderdate=dates),
        ),
        "lineitem": line_items + line_items[:30],
    }


def _generate_state_history(rng: Random) -> list[dict]:
    """Generate status intervals with up to three deliveries each; one hot item has a third of them."""
    intervals = _generate_random_rows(
        rng,
        450,
        work_item_id=(*_ITEM_IDS[:-4], 2**40, 404, *[1] * 35),
        status_id=(1, 2, 2, 3, 4, 5, 6, 256),
        start_date=(*_TIMESTAMPS, *_FAR_FUTURE_TIMESTAMPS, None, None),
    )
    out_of_range_dates = {
        "start_date": datetime(1969, 12, 30),
        "end_date": datetime(1970, 1, 3),
    }
    rows = []
    for interval in intervals:
        deliveries = _generate_random_rows(
            rng,
            rng.randint(1, 3),
            history_id=(1, 2, 3, -(2**63), 2**63 - 1, None),
            location_id=(-1, 0, 1, 1, 1, 2, 77),
            end_date=(*_NULLABLE_TIMESTAMPS, *_FAR_FUTURE_TIMESTAMPS * 10),
            elapsed_days=(None, 0, 1),
            loaded_at=READY_BATCHES,
        )
        rows += [interval | delivery for delivery in deliveries] * rng.choice(
            (1, 1, 1, 2)
        )
    rows += [row | out_of_range_dates for row in rows[:20]]
    rng.shuffle(rows)
    return rows
