"""Test exactly-once ingestion when landed data is split, redelivered, renamed or deleted."""

import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from starspan.plans.change_tracking import scd_merge
from starspan.plans.consumption import process_pending_batches
from starspan.plans.extracts import Extracts
from starspan.plans.landing import LandingArea, get_file_statuses
from starspan.plans.ledger import register_deliveries
from starspan.quality.readiness import landed_batches
from starspan.sources.schemas import SCHEMAS
from starspan.sources.store import TableStore
from starspan.sources.tables import MissingColumnsError, create_literal_df
from tests.support import assert_rows, june, write_extracts

NAME, OTHER = "raw_status", "raw_priority"


def land(folder: Path, *files: list[tuple[int, int]], name: str = NAME) -> str:
    """Write one landing file per list of (day, id) pairs and return the folder path."""
    for rows in files:
        rows = [{"loaded_at": june(day), "status_id": key} for day, key in rows]
        write_extracts(folder, {name: rows})
    return str(folder)


def create_lookup_df(spark, *rows: tuple[int, int], name: str = NAME):
    return create_literal_df(
        spark, [(key, None, june(day)) for day, key in rows], SCHEMAS[name]
    )


def run_and_collect_counted_rows(
    extracts: Extracts, folder: Path
) -> list[tuple[int, int]]:
    """Register new deliveries and return all rows accepted so far as sorted (day, id) pairs."""
    rows = register_deliveries(
        TableStore(extracts.spark, folder / "store"), extracts, [NAME]
    )[NAME].collect()
    return sorted((row.loaded_at.day, row.status_id) for row in rows)


def corrupt_file(path: Path) -> None:
    """Zero out a file so reads fail, preserving its size and mtime so it looks unchanged."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def equal_files_of_a_first_delivery_all_count(spark, folder):
    rows = [(1, 1)] * 40 + [(2, 1), (2, 2)] * 12
    for num_files in (1, 32):
        landing_dir = land(
            folder / str(num_files),
            *(rows[offset::num_files] for offset in range(num_files)),
        )
        assert run_and_collect_counted_rows(
            Extracts.in_folder(spark, landing_dir), folder / str(num_files)
        ) == sorted(rows)


def a_redelivery_adds_nothing_in_any_split(spark, folder):
    extracts = Extracts.in_folder(spark, folder)
    initial_rows = [(1, 1), (1, 1), (1, 2)]
    late_rows = [(1, 1), (1, 2)]
    land(folder, initial_rows)
    assert run_and_collect_counted_rows(extracts, folder) == initial_rows
    land(folder, initial_rows[2:] + [(2, 1)], initial_rows[:1], initial_rows[:1])
    assert run_and_collect_counted_rows(extracts, folder) == [*initial_rows, (2, 1)]
    for files in ([late_rows], [late_rows[1:], late_rows[:1]], [initial_rows]):
        land(folder, *files)
        assert run_and_collect_counted_rows(extracts, folder) == sorted(
            [*initial_rows, *late_rows, (2, 1)]
        )


def old_files_are_not_read_but_a_new_one_under_an_old_name_is(spark, folder):
    landing_dir = folder / "drop zone+1%"
    extracts = Extracts.in_folder(spark, land(landing_dir, [(1, 1)]))
    relative_path = f"{NAME}.parquet/0.parquet"
    (landing_dir / relative_path).rename(
        special_char_path := landing_dir / f"{NAME}.parquet/[a]{{b}}*.parquet"
    )
    assert run_and_collect_counted_rows(extracts, folder) == [(1, 1)]
    corrupt_file(special_char_path)
    land(landing_dir, [(2, 1)])
    assert run_and_collect_counted_rows(extracts, folder) == [(1, 1), (2, 1)]
    Path(land(folder / "next", [(1, 2)]), relative_path).replace(special_char_path)
    assert run_and_collect_counted_rows(extracts, folder) == [(1, 1), (1, 2), (2, 1)]


def late_files_of_any_size_join_a_batch_whose_files_are_gone(spark, folder):
    for run_index, item_ids in enumerate(
        (range(10), range(10, 20), range(20, 31), range(31, 34))
    ):
        rows = [{"work_item_id": item_id, "loaded_at": june(1)} for item_id in item_ids]
        landing_dir = write_extracts(folder / str(run_index), {"raw_work_item": rows})
        keys_df = scd_merge(spark, landing_dir, folder / "store").select(
            "work_item_sk", "work_item_id"
        )
        assert_rows(
            keys_df, [(item_id + 1, item_id) for item_id in range(item_ids.stop)]
        )


def a_table_without_files_may_be_added_to_or_refilled(spark, folder):
    initial_rows = [(1, 1), (1, 2)]
    appended_rows = [(1, 1), (2, 1)]
    all_rows = sorted(initial_rows + appended_rows)
    for source_rows, expected in (
        (initial_rows, initial_rows),
        (initial_rows + appended_rows, all_rows),
        (initial_rows, all_rows),
    ):
        assert (
            run_and_collect_counted_rows(
                Extracts.of(raw_status=create_lookup_df(spark, *source_rows)), folder
            )
            == expected
        )
    reloaded_extracts = Extracts.of(
        raw_status=create_lookup_df(spark, (1, 3), (1, 4), (1, 5))
    )
    assert run_and_collect_counted_rows(reloaded_extracts, folder) == sorted(
        [*all_rows, (1, 3), (1, 4), (1, 5)]
    )


def a_redelivery_left_in_a_table_does_not_count_with_later_rows(spark, folder):
    initial_rows = [(1, 1), (1, 2)]
    late_rows = [(1, 3)]
    final_rows = [(1, 1), (1, 4)]
    for source_rows, expected in (
        (initial_rows, initial_rows),
        (initial_rows * 2, initial_rows),
        (initial_rows * 3, initial_rows),
        (initial_rows * 3 + late_rows, initial_rows + late_rows),
        ([], initial_rows + late_rows),
        (initial_rows + late_rows + final_rows, initial_rows + late_rows + final_rows),
    ):
        assert run_and_collect_counted_rows(
            Extracts.of(raw_status=create_lookup_df(spark, *source_rows)), folder
        ) == sorted(expected)


def a_table_may_gain_a_column_but_not_lack_one(spark, folder):
    run_and_collect_counted_rows(
        Extracts.of(raw_status=create_lookup_df(spark, (1, 1))), folder
    )
    evolved_df = create_lookup_df(spark, (1, 1), (2, 2)).selectExpr(
        "nullif(status_id, 1) AS colour", "*"
    )
    registered = register_deliveries(
        TableStore(spark, folder / "store"), Extracts.of(raw_status=evolved_df), [NAME]
    )
    assert_rows(registered[NAME].select("status_id", "colour"), [(1, None), (2, 2)])
    schemas = {NAME: f"{SCHEMAS[NAME]}, colour bigint"}
    with pytest.raises(MissingColumnsError, match="colour"):
        run_and_collect_counted_rows(
            Extracts.in_folder(spark, land(folder, [(3, 1)]), schemas), folder
        )
    with pytest.raises(ValueError, match="no loaded_at"):
        run_and_collect_counted_rows(
            Extracts.in_folder(spark, write_extracts(folder / "undated", {NAME: [{}]})),
            folder,
        )


def only_files_of_published_batches_are_cleared_and_only_by_their_maker(spark, folder):
    def process_batches(batch_handler) -> TableStore:
        return process_pending_batches(
            TableStore(spark, folder),
            landing_area,
            [NAME, OTHER],
            batch_handler,
            wait_for_all=True,
        )

    def get_remaining_batch_days() -> list[int]:
        return [
            batch.day
            for batch in landing_area.within(
                landing_area.files([NAME]).collect()
            ).inventory([NAME])
        ]

    landing_area = LandingArea(spark, folder / "drop zone+1")
    landing_area.land(
        {
            NAME: create_lookup_df(spark, (1, 1), (2, 1)),
            OTHER: create_lookup_df(spark, (1, 1), name=OTHER),
        }
    )
    with pytest.raises(ZeroDivisionError):
        process_batches(lambda store, extracts: 1 / 0)
    landing_area.clear(TableStore(spark, folder))
    assert get_remaining_batch_days() == [1, 2]

    external_dir = f"{landing_area.path}/{OTHER}.parquet/loaded_at=2020-06-01 00%3A00%3A00/landing=by_hand"
    create_lookup_df(spark, (1, 9), name=OTHER).drop("loaded_at").write.parquet(
        external_dir
    )
    store = process_batches(lambda store, extracts: None)
    landing_area.clear(store)
    assert get_remaining_batch_days() == [2]
    (processed_file,) = (
        get_file_statuses(landing_area, store, [NAME, OTHER])
        .where("is_spent")
        .collect()
    )
    assert Path(urlparse(processed_file.path).path).parent == Path(external_dir)

    landing_area.land({NAME: create_lookup_df(spark, (1, 2))})
    landing_area.clear(store)
    assert get_remaining_batch_days() == [1, 2]


def readiness_opens_one_file_of_a_batch_folder_and_no_file_twice(spark, folder):
    def collect_landed_batches() -> list[tuple[str, int]]:
        batches_df = landed_batches(
            Extracts.in_folder(spark, folder), TableStore(spark, folder), table_names
        )
        return sorted((table, batch.day) for table, batch in batches_df.collect())

    table_names = [NAME, OTHER]
    partitioned_dir = folder / f"{NAME}.parquet"
    create_lookup_df(spark, (1, 1), (1, 2)).write.parquet(
        str(partitioned_dir), partitionBy="loaded_at"
    )
    for path in partitioned_dir.rglob("*.parquet"):
        corrupt_file(path)
    large_df = create_lookup_df(
        spark, *((day, key) for day in (1, 2) for key in range(500))
    ).coalesce(1)
    large_df.write.parquet(str(partitioned_dir), "append", "loaded_at")
    large_df.limit(0).drop("loaded_at").write.parquet(
        f"{partitioned_dir}/loaded_at=2020-06-03 00%3A00%3A00"
    )
    land(folder, [(1, 1), (4, 1)], name=OTHER)
    assert collect_landed_batches() == [(OTHER, 1), (OTHER, 4), (NAME, 1), (NAME, 2)]

    for path in folder.glob("raw_*/**/*.parquet"):
        corrupt_file(path)
    land(folder, [(2, 1)], name=OTHER)
    assert collect_landed_batches() == [
        (OTHER, 1),
        (OTHER, 2),
        (OTHER, 4),
        (NAME, 1),
        (NAME, 2),
    ]


def test_landed_rows_are_ingested_exactly_once(run_cases):
    run_cases(
        late_files_of_any_size_join_a_batch_whose_files_are_gone,
        only_files_of_published_batches_are_cleared_and_only_by_their_maker,
        equal_files_of_a_first_delivery_all_count,
        a_redelivery_adds_nothing_in_any_split,
        old_files_are_not_read_but_a_new_one_under_an_old_name_is,
        a_table_without_files_may_be_added_to_or_refilled,
        a_redelivery_left_in_a_table_does_not_count_with_later_rows,
        a_table_may_gain_a_column_but_not_lack_one,
        readiness_opens_one_file_of_a_batch_folder_and_no_file_twice,
    )
