"""Tests for how incremental loads apply, publish and reject newly landed batches."""

from pathlib import Path

import pytest

from starspan.plans.consumption import MissingRowsError, consume_table_batches
from starspan.plans.extracts import Extracts
from starspan.sources.store import TableStore
from tests.support import june, write_extracts

TABLE_NAME = "raw_status"


class LoadHarness:
    """Runs loads from a landing area into a store. Each input file is a list of (day, ID) pairs."""

    def __init__(self, spark, root_dir: Path, repairs: bool = False, **options):
        self.repairs = repairs
        self.spark = spark
        self.folder = root_dir
        self.options = options
        self.bad_day = None

    def after(self, *files: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
        """Land the files, process pending batches and return the rows of each successful load."""
        for rows in files:
            rows = [{"loaded_at": june(day), "status_id": key} for day, key in rows]
            write_extracts(self.folder, {TABLE_NAME: rows})
        loads = []

        def record_load(_, raw: Extracts) -> None:
            if self.bad_day in (batch.day for batch in raw.batches):
                raise ConnectionError("made up for the test")
            loads.append(
                sorted(
                    (row.loaded_at.day, row.status_id)
                    for row in raw[TABLE_NAME].collect()
                )
            )

        def record_repair(store, raw: Extracts, late_extracts: Extracts) -> None:
            record_load(store, raw)
            record_load(store, late_extracts)

        raw = Extracts.in_folder(self.spark, self.folder)
        options = self.options | {"repair": record_repair if self.repairs else None}
        consume_table_batches(raw, TABLE_NAME, self.folder, record_load, **options)
        return loads

    def published(self) -> dict[int, int]:
        """Return the consumed row count for each day in the store's published state."""
        consumed = TableStore(self.spark, self.folder).consumed
        return {
            batch.day: row_counts[TABLE_NAME] for batch, row_counts in consumed.items()
        }


def test_late_file_or_batch_replays_from_preceding_published_state(spark, tmp_path):
    harness = LoadHarness(spark, tmp_path, batches_per_load=1)
    assert harness.after([(5, 1), (1, 1), (3, 1)]) == [[(1, 1)], [(3, 1)], [(5, 1)]]
    assert harness.after([(4, 1), (6, 1)]) == [[(4, 1)], [(5, 1)], [(6, 1)]]
    assert harness.after([(3, 2)]) == [[(3, 1), (3, 2)], [(4, 1)], [(5, 1)], [(6, 1)]]
    # Days 3-6 were published together, so the last published state before day 6 has only day 1.
    assert len(harness.after([(6, 2)])) == 4
    assert harness.after() == []


def test_repair_receives_full_history_and_late_rows(spark, tmp_path):
    harness = LoadHarness(spark, tmp_path, repairs=True)
    harness.after([(1, 1), (3, 1)])
    history_rows, late_rows, new_rows = harness.after([(1, 2), (2, 1), (4, 1)])
    assert history_rows == [(1, 1), (1, 2), (2, 1), (3, 1)]
    assert (late_rows, new_rows) == ([(1, 2), (2, 1)], [(4, 1)])


def test_deduplicates_redeliveries_but_preserves_duplicate_rows(spark, tmp_path):
    harness = LoadHarness(spark, tmp_path)
    rows = [(1, 1), (1, 1), (1, 2)]
    other_rows = [(1, 1), (1, 2), (1, 2)]
    assert harness.after(rows) == [rows]
    assert harness.after(rows[::-1] + [(2, 1)]) == [[(2, 1)]]
    assert harness.after(other_rows) == [sorted([*rows, *other_rows, (2, 1)])]
    assert harness.after(other_rows) == []
    assert harness.published() == {1: 6, 2: 1}


def test_batches_before_failed_batch_are_published(spark, tmp_path):
    harness = LoadHarness(spark, tmp_path)
    harness.bad_day = 4
    with pytest.raises(ConnectionError):
        harness.after([(day, 1) for day in range(1, 6)])
    assert harness.published() == {1: 1, 2: 1, 3: 1}
    harness.bad_day = None
    assert harness.after() == [[(4, 1), (5, 1)]]


def test_failed_replay_preserves_published_batches(spark, tmp_path):
    harness = LoadHarness(spark, tmp_path, batches_per_load=1)
    harness.after([(1, 1), (2, 1)])
    harness.bad_day = 2
    with pytest.raises(ConnectionError):
        harness.after([(1, 2)])
    assert harness.published() == {1: 1, 2: 1}


def test_failed_repair_is_retried_on_next_run(spark, tmp_path):
    harness = LoadHarness(spark, tmp_path, repairs=True)
    harness.after([(1, 1), (3, 1)])
    harness.bad_day = 3
    with pytest.raises(ConnectionError):
        harness.after([(2, 1)])
    assert harness.published() == {1: 1, 3: 1}
    harness.bad_day = None
    assert harness.after() == [[(1, 1), (2, 1), (3, 1)], [(2, 1)]]


def test_archived_batches_replay_from_ledger_and_missing_ledger_raises(spark, tmp_path):
    def land_and_load(landing_name: str, *days: int) -> list:
        rows = [{"loaded_at": june(day)} for day in days]
        row_counts = []
        raw = Extracts.in_folder(
            spark, write_extracts(tmp_path / landing_name, {TABLE_NAME: rows})
        )
        consume_table_batches(
            raw,
            TABLE_NAME,
            tmp_path,
            lambda _, extracts: row_counts.append(extracts[TABLE_NAME].count()),
        )
        return row_counts

    assert [
        land_and_load("old", 1, 1),
        land_and_load("new", 2),
        land_and_load("late", 1),
    ] == [[2], [1], [4]]
    (tmp_path / "ledger").rename(tmp_path / "mislaid")
    with pytest.raises(MissingRowsError, match=TABLE_NAME):
        land_and_load("later", 3)
