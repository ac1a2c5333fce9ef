"""Tests for loading additional star schemas from their declarations. All data is synthetic."""

from dataclasses import replace

import pytest

from starspan.plans.dimensions import EMPLOYEE
from starspan.plans.extracts import Extracts
from starspan.plans.shop import (
    ACTIVITY_STAR,
    SALES_STAR,
    labelled_activity,
    labelled_sales,
)
from starspan.plans.star_load import DIM_DATE, LOAD_LOG
from starspan.plans.systems import load_mapped_systems
from starspan.plans.warehouse import WORK_ITEM_STAR, run_load
from starspan.sources.schemas import RAW_TABLES, SCHEMAS
from starspan.sources.store import TableStore
from starspan.sources.tables import create_literal_df
from starspan.sql_text import load_sql
from tests.awkward_extracts import BATCHES, get_edge_case_batches
from tests.support import assert_rows, june, count_rows_on_disk, run_sql, write_extracts

FIRST, SECOND = june(10), june(20)


def build_extracts(spark, **tables: tuple[list, list]) -> Extracts:
    """Build extracts from each table's (first batch rows, second batch rows) pair."""

    def build_table(name: str):
        rows = [
            (*row, batch)
            for batch, batch_rows in zip((FIRST, SECOND), tables[name])
            for row in batch_rows
        ]
        return create_literal_df(
            spark, rows, f"{SCHEMAS[name]}, loaded_at timestamp_ntz"
        )

    return Extracts(spark, build_table)


def check_activity_load_with_failure(spark, store_dir):
    raw = build_extracts(
        spark,
        events=(
            [(1, june(1), 1, "view"), (2, june(3), 1, "buy"), (3, june(1), 9, "view")],
            [(1, june(1), 1, "view"), (4, june(2), 1, "view"), (5, None, 2, "buy")],
        ),
        customer=(
            [(1, "Ann", 1, None), (2, "Bo", 9, None)],
            [(1, "ANN", 1, None), (2, "Bo", 9, None)],
        ),
        nation=([(1, "Ruritania")],) * 2,
    )

    def fail_on_fact_step(step, _):
        if step == "fact":
            raise ConnectionError("made up for the test")

    run_load(raw.only([FIRST]), store_dir, ACTIVITY_STAR)
    with pytest.raises(ConnectionError):
        run_load(raw, store_dir, ACTIVITY_STAR, on_step=fail_on_fact_step)
    common_values = ("Ann", "Ruritania", "buy", FIRST, None)
    assert_rows(
        labelled_activity(TableStore(spark, store_dir)),
        [
            (1, june(1), "view", june(3), False, *common_values),
            (1, june(3), "buy", None, True, *common_values),
        ],
    )

    store = run_load(raw, store_dir, ACTIVITY_STAR)
    assert_rows(
        labelled_activity(store),
        [
            (
                1,
                june(1),
                "view",
                june(2),
                False,
                "ANN",
                "Ruritania",
                "buy",
                FIRST,
                SECOND,
            ),
            (
                1,
                june(2),
                "view",
                june(3),
                False,
                "ANN",
                "Ruritania",
                "view",
                SECOND,
                None,
            ),
            (1, june(3), "buy", None, True, "ANN", "Ruritania", "buy", FIRST, SECOND),
        ],
    )
    quarantined_df = store.read(ACTIVITY_STAR.fact.quarantine).select(
        "event_id", "reason"
    )
    assert_rows(quarantined_df, [(3, "customer_unknown"), (5, "no_ts")])
    assert_rows(store.read(LOAD_LOG), [(FIRST, 1, 6, 2), (SECOND, 2, 6, 3)])


def check_sales_deduplicates_lines(spark, store_dir):
    def make_line(order=1, part=1, supplier=1, quantity=2.0, ship_date=june(5)):
        return (
            order,
            part,
            supplier,
            1,
            quantity,
            9.5,
            None,
            0.0,
            "N",
            None,
            ship_date,
        )

    raw = build_extracts(
        spark,
        lineitem=(
            [
                make_line(),
                make_line(),
                make_line(order=9),
                make_line(order=2),
                make_line(part=None),
                make_line(supplier=9),
            ],
            [make_line(), make_line(quantity=3.0), make_line(ship_date=None)],
        ),
        orders=([(1, 7, june(1)), (2, None, june(1))],) * 2,
        customer=([(7, "Ann", 1, "Retail")], [(7, "Ann", 1, "RETAIL")]),
        part=([(1, "bolt", None)],) * 2,
        supplier=([(1, "Acme")],) * 2,
    )
    for extracts in (raw.only([FIRST]), raw, raw):
        store = run_load(extracts, store_dir, SALES_STAR)

    common_values = (1, 1, 7, "RETAIL", 1, None, 1, "Acme", 20200601)
    shipments = [(20200605, 2.0), (20200605, 3.0), (-1, 2.0)]
    assert {*labelled_sales(store).collect()} == {
        (*common_values, *shipment, 9.5, None, 0.0) for shipment in shipments
    }
    reasons = [
        (f"{name}_unknown",) for name in ("order", "customer", "part", "supplier")
    ]
    assert_rows(store.read(SALES_STAR.fact.quarantine).select("reason"), reasons)
    assert_rows(store.read(LOAD_LOG), [(FIRST, 1, 11, 1), (SECOND, 2, 8, 3)])
    assert store.read(DIM_DATE).where("date_key = -1").count() == 1

    # Late-arriving data: the missing supplier and a row that conflicts with an existing order.
    late_tables = {"supplier": ([(9, "Late")], []), "orders": ([], [(1, 7, june(2))])}
    extracts = build_extracts(
        spark, **dict.fromkeys(SALES_STAR.tables, ()) | late_tables
    )
    store = run_load(extracts, store_dir, SALES_STAR)
    assert_rows(labelled_sales(store).select("s_name"), [("Acme",), ("Late",)])
    assert_rows(store.read(LOAD_LOG), [(FIRST, 1, 12, 2), (SECOND, 2, 9, 2)])


def check_mapped_system_loads(spark, root_dir):
    required_tables = {
        "desk": RAW_TABLES,
        "../Codes ": ["RAW_STATUS ", "raw_status", None],
        "hub": ["raw_employee", "raw_manager", "raw_staff_role"],
        "estates": ["raw_location", "raw_lease"],
        "idle": [None],
        None: ["raw_status"],
    }
    mapping = [
        {"system_name": system_name, "raw_table": name}
        for system_name in required_tables
        for name in required_tables[system_name]
    ]
    tables = get_edge_case_batches(BATCHES[2:5]) | {"system_table_map": mapping}
    landing_dir = write_extracts(root_dir / "landing", tables)
    complete_batches = BATCHES[2:5:2]

    expected = []
    expected_loads = {
        "desk": (complete_batches, None),
        "hub": (complete_batches, "dim_manager"),
    }
    for system, (batches, table_filter) in (
        expected_loads | {"../codes": (BATCHES[2:5], "dim_status")}
    ).items():
        for count, batch in enumerate(batches, start=1):
            loaded_sql = (
                f"SELECT unnest({[*map(str, batches[:count])]})::TIMESTAMP AS loaded_at"
            )
            sizes = run_sql(
                f"WITH loaded AS ({loaded_sql}) FROM ({load_sql('table_sizes')})",
                landing_dir,
            )
            for name, row_count, open_row_count, _ in (size.values() for size in sizes):
                if table_filter in (None, name):
                    expected.append(
                        (
                            system,
                            name,
                            batch,
                            row_count,
                            open_row_count,
                            batch == batches[-1],
                        )
                    )

    history_rows = tables.pop("raw_state_history")
    late_rows = [
        row
        for row in history_rows
        if row["loaded_at"] == complete_batches[0] and row["status_id"] == 2
    ]
    on_time_tables = tables | {
        "raw_state_history": [row for row in history_rows if row not in late_rows]
    }
    for delivery in (on_time_tables, {"raw_state_history": late_rows}):
        landing_dir = write_extracts(root_dir / "in_turn", delivery)
        load_mapped_systems(spark, landing_dir, root_dir / "systems")
    rows_written = count_rows_on_disk(root_dir / "systems")
    assert_rows(load_mapped_systems(spark, landing_dir, root_dir / "systems"), expected)
    assert count_rows_on_disk(root_dir / "systems") == rows_written
    assert len(list((root_dir / "systems").glob("system-*"))) == 3


def test_incomplete_star_declaration_is_rejected():
    with pytest.raises(ValueError, match="raw_employee"):
        replace(WORK_ITEM_STAR, dimensions=(EMPLOYEE,), fact=None)
    with pytest.raises(ValueError, match="lineitem"):
        replace(SALES_STAR, tables=("lineitem", "customer", "part", "supplier"))
    with pytest.raises(ValueError, match="customer_sk"):
        replace(SALES_STAR.fact, spec=replace(SALES_STAR.fact.spec, attributes=()))
