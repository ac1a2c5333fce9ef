"""End-to-end warehouse load tests: incremental runs, failure recovery and streaming."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starspan.plans.dimensions import DIMENSIONS, EMPLOYEE, MANAGER
from starspan.plans.extracts import Extracts
from starspan.plans.fact_staging import HISTORY
from starspan.plans.star_load import (
    DIM_DATE,
    DIM_TIME,
    LOAD_LOG,
    IntegrityError,
    check_keys,
    table_sizes,
)
from starspan.plans.warehouse import (
    FACT,
    WORK_ITEM_STAR,
    batch_status,
    labelled_stays,
    removable_files,
    run_load,
)
from starspan.sources.schemas import RAW_TABLES
from starspan.sources.scratch import get_checkpoint_dir
from starspan.sources.store import TableStore
from starspan.streaming.upkeep import run_available_now
from starspan.streaming.warehouse import build_warehouse_writer
from tests.awkward_extracts import BATCHES, READY_BATCHES, get_edge_case_batches
from tests.support import assert_rows, write_extracts

DATA_TABLES = (
    FACT,
    HISTORY.quarantine,
    *(load.table for load in DIMENSIONS),
    *(load.quarantine for load in DIMENSIONS),
)


def fail_and_restart(spark, folder: Path) -> tuple[TableStore, TableStore]:
    """Return warehouse snapshots after run 2 fails in its last batch and after the restart."""

    def fail_in_last_batch(step, batches):
        if step == "checks" and BATCHES[-1] in batches:
            raise ConnectionError("made up for the test")

    run_load(land(spark, folder, get_edge_case_batches(BATCHES[:2]), files=32), folder)
    extracts = land(spark, folder, get_edge_case_batches(BATCHES[2:]))
    with pytest.raises(ConnectionError):
        run_load(extracts, folder, on_step=fail_in_last_batch)
    return TableStore(spark, folder), run_load(extracts, folder)


def complete_a_batch_late(spark, folder: Path) -> tuple[TableStore, TableStore]:
    """Return warehouse snapshots before and after the second batch's late statuses arrive."""
    on_time = get_edge_case_batches(BATCHES) | get_edge_case_batches(
        BATCHES[:1] + BATCHES[2:], ["raw_status"]
    )
    late = get_edge_case_batches(BATCHES[1:2], ["raw_status"])
    return tuple(
        run_load(land(spark, folder, tables), folder) for tables in (on_time, late)
    )


def land_files_late(spark, folder: Path) -> list[TableStore]:
    """Return a warehouse snapshot after each run of a load with late-arriving files.

    The runs load on-time rows, late non-history rows, late history, then all late rows again.
    Each run sees only its own files in the landing area.
    """
    on_time, late = split_late_arriving_rows(RAW_TABLES, BATCHES[1:3])
    late_history = {"raw_state_history": late.pop("raw_state_history")}
    deliveries = enumerate((on_time, late, late_history, late | late_history))
    return [
        run_load(land(spark, folder / str(run), tables), folder)
        for run, tables in deliveries
    ]


def stream_in_pieces(spark, folder: Path) -> TableStore:
    """Return the warehouse after streaming partial batches and redelivering rows in new files."""
    history_tables = RAW_TABLES[:1]
    other_tables = RAW_TABLES[1:]
    initial = get_edge_case_batches(
        BATCHES[:3], history_tables
    ) | get_edge_case_batches(BATCHES[:2], other_tables)
    run_warehouse_stream(spark, folder, [initial])
    halves = [
        {name: rows[offset::2] for name, rows in initial.items()} for offset in (0, 1)
    ]
    write_extracts(folder / "landing", halves[0])
    remaining = get_edge_case_batches(
        BATCHES[2:], history_tables
    ) | get_edge_case_batches(BATCHES[2:], other_tables)
    return run_warehouse_stream(spark, folder, [halves[1], remaining])


def stream_files_late(spark, folder: Path) -> TableStore:
    """Return the warehouse after streaming late history for an already loaded batch."""
    return run_warehouse_stream(
        spark, folder, split_late_arriving_rows(["raw_state_history"], BATCHES[:1])
    )


def split_late_arriving_rows(
    table_names: Sequence[str], batches: tuple
) -> tuple[dict, dict]:
    """Return (on_time, late) raw tables; every third row in the given tables and batches is late."""
    on_time, late = get_edge_case_batches(BATCHES), {}
    for name, rows in get_edge_case_batches(batches, table_names).items():
        late[name] = rows[::3]
        for row in late[name]:
            on_time[name].remove(row)
    return on_time, late


def run_warehouse_stream(spark, folder: Path, deliveries) -> TableStore:
    for delivery in deliveries:
        run_available_now(
            build_warehouse_writer(
                spark, write_extracts(folder / "landing", delivery), folder
            )
        )
    return TableStore(spark, folder)


def land(spark, folder: Path, tables: dict, files: int = 1) -> Extracts:
    for offset in range(files):
        write_extracts(
            folder / "landing", {name: tables[name][offset::files] for name in tables}
        )
    return Extracts.in_folder(spark, folder / "landing")


@pytest.fixture(scope="module")
def eventful(spark, tmp_path_factory):
    """Run the load scenarios concurrently and yield their futures, keyed by scenario function."""
    scenarios = [fail_and_restart, complete_a_batch_late, land_files_late]
    scenarios += [stream_in_pieces, stream_files_late]
    with ThreadPoolExecutor() as pool:
        yield {
            scenario: pool.submit(scenario, spark, tmp_path_factory.mktemp("way"))
            for scenario in scenarios
        }


@pytest.fixture(scope="module")
def at_once(spark, awkward_dir, tmp_path_factory) -> TableStore:
    """Return the baseline warehouse, built by loading all batches in a single run."""
    return run_load(
        Extracts.in_folder(spark, awkward_dir), tmp_path_factory.mktemp("warehouse")
    )


def assert_same_warehouse(actual: TableStore, expected: TableStore) -> None:
    assert actual.batches == expected.batches
    for table in DATA_TABLES:
        assert_rows(actual.read(table), expected.read(table))
    assert_rows(
        actual.read(LOAD_LOG).drop("run_no"), expected.read(LOAD_LOG).drop("run_no")
    )


def assert_same_ignoring_surrogate_keys(
    actual: TableStore, expected: TableStore
) -> None:
    assert actual.consumed == expected.consumed
    assert_rows(labelled_stays(actual), labelled_stays(expected))
    for table in (*DATA_TABLES, LOAD_LOG):
        columns = actual.read(table).columns
        ignored_cols = [
            name for name in columns if name.endswith("_sk") or name in ("rn", "run_no")
        ]
        assert_rows(
            *(store.read(table).drop(*ignored_cols) for store in (actual, expected))
        )


def test_incomplete_batches_stay_pending_and_rerun_is_idempotent(
    spark, awkward_dir, at_once
):
    extracts = Extracts.in_folder(spark, awkward_dir)
    rerun_store = run_load(extracts, at_once.folder)
    assert (rerun_store.version, rerun_store.live_paths()) == (1, at_once.live_paths())
    assert_rows(
        batch_status(extracts, rerun_store).select("loaded_at", "outcome", "is_last"),
        [
            (
                batch,
                "loaded" if batch in READY_BATCHES else "pending",
                batch == BATCHES[-1],
            )
            for batch in BATCHES
        ],
    )


def test_only_files_without_pending_batch_rows_are_removable(
    spark, awkward_dir, at_once
):
    files_df = removable_files(spark, awkward_dir, at_once.folder).select(
        "table_name", "is_spent"
    )
    assert_rows(files_df, [(name, name in RAW_TABLES[:4]) for name in RAW_TABLES])


def test_load_writes_date_and_time_dims_numbers_fact_rows_and_clears_staging(
    spark, at_once
):
    dates_df = at_once.read(DIM_DATE).where("day_offset = 0 OR date_key = -1")
    assert_rows(dates_df.select("date_key"), [(20240701,), (-1,)])
    assert at_once.read(DIM_TIME).count() == 86_401
    fact_df = at_once.read(FACT)
    assert_rows(fact_df.select("rn"), [(i + 1,) for i in range(fact_df.count())])
    assert not list(Path(get_checkpoint_dir(spark)).glob("staging-*"))


def test_failed_batch_is_not_visible_to_readers(eventful, at_once):
    snapshot, _ = eventful[fail_and_restart].result()
    log_row = at_once.read(LOAD_LOG).orderBy("loaded_at").collect()[-2]
    fact_size_df = table_sizes(snapshot, WORK_ITEM_STAR).where("table_name = 'fact'")
    assert_rows(
        fact_size_df.select("row_count", "last_loaded_at"),
        [(log_row.fact_rows, BATCHES[-2])],
    )
    assert (
        snapshot.read(MANAGER.table).agg(F.max("valid_from")).first()[0] == BATCHES[-2]
    )


def test_incremental_runs_with_restart_match_single_load(eventful, at_once):
    _, resumed_store = eventful[fail_and_restart].result()
    assert_same_warehouse(resumed_store, at_once)
    assert_rows(
        resumed_store.read(LOAD_LOG).select("run_no"), [(1,), (1,), (2,), (2,), (3,)]
    )


def test_late_completed_batch_matches_single_load(eventful, at_once):
    before, after = eventful[complete_a_batch_late].result()
    assert BATCHES[1] not in before.batches
    assert_same_ignoring_surrogate_keys(after, at_once)
    assert_rows(
        after.read(LOAD_LOG).where("run_no = 2").select("loaded_at"), [BATCHES[1:2]]
    )


def test_surrogate_keys_are_stable_and_not_reused_after_late_batch(eventful):
    natural_keys = {
        load.table: (*load.spec.business_key, "valid_from") for load in DIMENSIONS
    }
    for table, key_cols in (natural_keys | {FACT: FACT.key}).items():
        before, after = (
            store.read(table).select(table.numbered_by, F.struct(*key_cols)).collect()
            for store in eventful[complete_a_batch_late].result()
        )
        surrogate_keys, row_keys = zip(*{*before, *after})
        assert (
            len(set(surrogate_keys))
            == len(set(row_keys))
            == len(row_keys)
            < len(before) + len(after)
        )


def test_late_history_is_merged_without_reloading_other_data(eventful):
    _, before, after, _ = eventful[land_files_late].result()
    rewritten_tables = {
        Path(path).parts[-3] for path in {*before.live_paths()} - {*after.live_paths()}
    }
    assert rewritten_tables == {HISTORY.quarantine.name, LOAD_LOG.name}


def test_streaming_load_matches_batch_load(eventful, at_once):
    assert_same_warehouse(eventful[stream_in_pieces].result(), at_once)
    assert_same_ignoring_surrogate_keys(eventful[stream_files_late].result(), at_once)


@pytest.mark.parametrize(
    ("table", "changes", "finding"),
    [
        (FACT, {}, '"table":"fact"'),
        (
            FACT,
            {"status_id": 999, "staff_sk": 999},
            '"dim_employee","key":999,"row_count":0',
        ),
        (
            FACT,
            {"status_id": 999, "end_time_key": 999},
            '"dim_time","key":999,"row_count":0',
        ),
        (EMPLOYEE.table, {"staff_id": 999}, '"dim_employee","key":.*"row_count":2'),
        (EMPLOYEE.table, {"staff_sk": 999, "valid_to": None}, '"open dim_employee"'),
        (
            EMPLOYEE.table,
            {"staff_sk": 999, "staff_id": 999, "manager_sk": 999},
            '"dim_manager"',
        ),
    ],
)
def test_key_violations_raise_integrity_error(spark, at_once, table, changes, finding):
    store = TableStore(spark, at_once.folder)
    sample_df = store.read(table).limit(1)
    dtypes = dict(sample_df.dtypes)
    overrides = {
        name: F.lit(value).cast(dtypes[name]) for name, value in changes.items()
    }
    appended_df = store.append(table, sample_df.withColumns(overrides))
    with pytest.raises(IntegrityError, match=finding):
        check_keys(
            store,
            WORK_ITEM_STAR,
            {table: appended_df if changes else store.read(table)},
        )
