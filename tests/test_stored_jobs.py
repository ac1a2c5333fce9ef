"""Tests for jobs that persist tables: what they write and how later runs resume from it."""

from dataclasses import replace
from datetime import date
from starspan.plans import seeding
from starspan.plans.change_tracking import REPORTING_LINE, backfill_effects
from starspan.plans.dimension_load import load_dimensions
from starspan.plans.dimensions import MANAGER
from starspan.plans.extracts import Extracts
from starspan.plans.fact_load import fact_table, merge_fact
from starspan.plans.facts import USER_STATES
from starspan.plans.ingest import ingest, invalid_rows_table, raw_table
from starspan.plans.tracker import STAYS
from starspan.reports.backlog import close_of_play
from starspan.sources.schemas import SCHEMAS
from starspan.sources.store import TableStore
from starspan.sources.tables import create_literal_df
from tests.awkward_extracts import BATCHES
from tests.support import assert_rows, june, count_rows_on_disk, write_extracts

INCREMENTAL_JOBS = (
    "fact_change_feed",
    "fact_merge_three_step",
    "fact_merge_timespan",
    "fact_ordered_ids",
    "load_dim_employee",
    "merge_change_feed",
    "scd_insert_new",
    "scd_merge",
    "scd_type1",
    "sla_alerts",
    "surrogate_keys",
    "truncate_reload",
)


def test_merge_writes_only_changed_rows(spark, sample_root, tmp_path):
    extracts = Extracts.in_folder(spark, sample_root / "sf0.1")
    store = TableStore(spark, tmp_path)
    source_name = "raw_state_history"
    table = fact_table(STAYS)
    *earlier_batches, last_batch = extracts.inventory([source_name])
    before_df = merge_fact(store, extracts.only(earlier_batches)[source_name], STAYS)
    initial_count = count_rows_on_disk(tmp_path)
    merge_fact(store, extracts.only([last_batch])[source_name], STAYS)
    changed_count = store.read(table).subtract(before_df).count()
    assert (
        count_rows_on_disk(tmp_path) - initial_count
        == changed_count
        < initial_count / 4
    )


def test_backfilled_extract_splits_and_redates_versions(spark, tmp_path):
    def load_postings(*postings):
        rows = [
            {"loaded_at": june(day), "staff_id": staff_id, "role_id": role_id}
            for day, staff_id, role_id in postings
        ]
        extracts = Extracts.in_folder(
            spark, write_extracts(tmp_path, {"raw_employee": rows})
        )
        return load_dimensions(extracts, [REPORTING_LINE], tmp_path).read(
            REPORTING_LINE.table
        )

    before_df = load_postings(
        (1, 1, 10), (3, 1, 10), (1, 2, 10), (3, 2, 20), (1, 3, 10)
    )
    after_df = load_postings((2, 1, 20), (2, 2, 20), (2, 3, 10))
    assert_rows(
        backfill_effects(before_df, after_df, REPORTING_LINE.spec).drop("manager_id"),
        [
            (1, june(1), june(2), 10, "redated"),
            (1, june(2), june(3), 20, "added"),
            (1, june(3), None, 10, "added"),
            (2, june(1), june(2), 10, "redated"),
            (2, june(2), None, 20, "added"),
            (3, june(1), None, 10, "kept"),
        ],
    )


def test_added_column_stays_null_in_old_versions_after_rebuild(spark, tmp_path):
    def load_postings(dimension, *postings):
        rows = [
            {
                "loaded_at": june(day),
                "staff_id": 1,
                "role_id": role_id,
                "location_id": 5,
            }
            for day, role_id in postings
        ]
        extracts = Extracts.in_folder(
            spark, write_extracts(tmp_path, {"raw_employee": rows})
        )
        return load_dimensions(extracts, [dimension], tmp_path).read(dimension.table)

    spec = REPORTING_LINE.spec
    columns = ("staff_sk", "valid_from", "location_id")
    evolved_dim = replace(
        REPORTING_LINE, spec=replace(spec, versioned=(*spec.versioned, "location_id"))
    )
    load_postings(REPORTING_LINE, (1, 10), (3, 10))
    assert_rows(load_postings(evolved_dim).select(*columns), [(1, june(1), None)])
    assert_rows(
        load_postings(evolved_dim, (2, 20), (4, 10)).select(*columns),
        [(1, june(1), None), (2, june(2), None), (3, june(3), None), (4, june(4), 5)],
    )


def test_builds_fact_from_event_log_using_spec(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    first_batch = [
        (9, june(3), 1, "view"),
        (8, june(1), 1, "view"),
        (7, june(4), None, "view"),
    ]
    for events in (first_batch, [(5, june(3), 1, "wait"), (6, june(2), 1, None)]):
        merge_fact(
            store, create_literal_df(spark, events, SCHEMAS["events"]), USER_STATES
        )
    assert_rows(
        store.read(fact_table(USER_STATES)).select("event_type", "start_ts", "end_ts"),
        [
            ("view", june(1), june(3)),
            ("wait", june(3), june(3)),
            ("view", june(3), None),
        ],
    )


def test_rejected_staff_rows_are_quarantined_with_reason(spark, tmp_path):
    staff = [(1, "Ann"), (1, "Ann"), (2, "Bo"), (2, "BO"), (3, "???"), (None, "Cy")]
    rows = [
        {"staff_id": staff_id, "forename": name, "loaded_at": june(1)}
        for staff_id, name in staff
    ]
    landing_dir = write_extracts(tmp_path, {"raw_manager": rows, "raw_staff_role": []})
    store = load_dimensions(Extracts.in_folder(spark, landing_dir), [MANAGER])
    assert_rows(
        store.read(MANAGER.table).select("staff_id", "staff_name"), [(1, "Ann ")]
    )
    assert_rows(
        store.read(MANAGER.quarantine).select("forename", "reason"),
        [
            ("Bo", "conflicting_rows"),
            ("BO", "conflicting_rows"),
            ("???", "no_latin_letter"),
            ("Cy", "null_key"),
        ],
    )


def test_ingestion_stores_every_row_exactly_once(spark, awkward_dir, tmp_path):
    table_name = "raw_work_item"
    extracts = Extracts.in_folder(spark, awkward_dir)
    for run_extracts in (extracts.only(BATCHES[:2]), extracts, extracts):
        store = ingest(run_extracts, table_name, tmp_path)
    valid_df = store.read(raw_table(table_name))
    invalid_df = store.read(invalid_rows_table(table_name))

    assert_rows(
        valid_df.unionByName(invalid_df.drop("broken_rules")), extracts[table_name]
    )
    assert_rows(
        valid_df.where("sla NOT BETWEEN 0 AND 255 OR length(description) > 256"), []
    )
    assert (
        valid_df.where("length(subject) > 256").count() > 0
    ), "trailing spaces should not count"
    for row in invalid_df.collect():
        assert ("sla:range" in row.broken_rules) == (not 0 <= row.sla <= 255)
        assert ("description:max_length" in row.broken_rules) == (
            len(row.description) > 256
        )


def test_daily_snapshot_partition_can_be_read_directly(spark, tmp_path):
    history_row = {
        "work_item_id": 1,
        "status_id": 2,
        "location_id": 3,
        "loaded_at": june(9),
    }
    landing_dir = write_extracts(
        tmp_path, {"raw_state_history": [history_row | {"start_date": june(1, 9)}]}
    )
    close_of_play(spark, landing_dir, tmp_path, through=date(2020, 6, 5))
    partition_df = spark.read.parquet(
        f"{tmp_path}/close_of_play/report_date=2020-06-03"
    )
    assert_rows(partition_df, [(1, 2, 3, june(1, 9), 2)])


def test_derived_tables_can_be_loaded_as_initial_batch(spark, sample_dir, tmp_path):
    seeding.derive_lookup(spark, sample_dir, tmp_path)
    staff_df = seeding.derive_staff(spark, sample_dir, tmp_path)
    items_df = seeding.derive_work_items(spark, sample_dir, tmp_path)
    assert (
        seeding.derive_initial_state(spark, tmp_path, tmp_path).count()
        == items_df.count()
    )

    store = load_dimensions(Extracts.in_folder(spark, tmp_path), [MANAGER])
    loaded_count = store.read(MANAGER.table).dropna(subset="role_name").count()
    quarantined_count = store.read(MANAGER.quarantine).count()
    assert (
        loaded_count + quarantined_count
        == staff_df.where("staff_kind = 'manager'").count()
    )
