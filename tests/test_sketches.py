"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from starspan.reports import sketches
from starspan.sql_text import load_sql
from tests.support import run_sql


@pytest.fixture(params=["large sample", "awkward"])
def data_dir(request, sample_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(sample_root / "sf0.1")


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        """
        SELECT
            ['office_batch', 'office', 'batch', 'total'][grouping(location_id, loaded_at) + 1],
            location_id, loaded_at, count(DISTINCT work_item_id) AS items
        FROM raw_state_history GROUP BY CUBE (location_id, loaded_at)
        """,
        data_dir,
    )
    estimates = sketches.approx_active_items(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    assert {row[:3]: row.item_estimate for row in estimates} == {
        (*row.values(),)[:3]: pytest.approx(row["items"], rel=0.05, abs=2)
        for row in exact_counts
    }


def test_quantile_rank_error_is_within_half_percent(spark, data_dir):
    durations_sql = f"""
        SELECT status_id, list(seconds ORDER BY seconds) AS lengths
        FROM ({load_sql("stay_lengths")}) WHERE seconds IS NOT NULL GROUP BY ALL
    """
    durations_by_status = {
        row["status_id"]: row["lengths"] for row in run_sql(durations_sql, data_dir)
    }
    estimates = sorted(sketches.approx_stay_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in estimates] == [
        (s, p) for s in sorted(durations_by_status) for p in (50, 90, 99)
    ]
    for status, percentile, count, estimate in estimates:
        durations = durations_by_status[status]
        min_rank = bisect_left(durations, estimate) + 1
        max_rank = bisect_right(durations, estimate)
        tolerance = 0.005 * count + 1
        assert count == len(durations)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    estimates = sketches.approx_heavy_hitters(spark, data_dir).collect()
    for table, columns in sketches.WATCHED_COLUMNS.items():
        for column in columns:
            count_rows = run_sql(
                f"SELECT {column}, count(*) FROM {table} GROUP BY ALL", data_dir
            )
            exact_counts = dict(row.values() for row in count_rows)
            total_rows = sum(exact_counts.values())
            heavy_hitters = {
                row.key_value: row for row in estimates if row.column_name == column
            }
            assert heavy_hitters.keys() >= {
                key for key, count in exact_counts.items() if count >= 0.02 * total_rows
            }
            for key, row in heavy_hitters.items():
                assert exact_counts[key] >= 0.01 * total_rows
                assert abs(row.row_estimate - exact_counts[key]) <= 0.01 * total_rows
                assert row.table_rows == total_rows
