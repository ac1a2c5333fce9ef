"""Helpers for building test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame

from starspan.operators import skew
from starspan.plans import dimension_merge
from starspan.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "int": pyarrow.int32(),
    "double": pyarrow.float64(),
    "string": pyarrow.string(),
    "boolean": pyarrow.bool_(),
    "date": pyarrow.date32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
}


def june(day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """Return a datetime in June 2020."""
    return datetime(2020, 6, day, hour, minute, second)


def lower_skew_thresholds(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the thresholds to 12 rows for a hot key and 100 rows for a large dimension."""
    monkeypatch.setattr(dimension_merge, "_VERSIONS_WORTH_SIEVING", 100)
    monkeypatch.setattr(skew, "_PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "_LEAST_SIGHTINGS", 12)
    monkeypatch.setattr(skew, "_SHARE_OF_A_TASK", 0.05)


def write_extracts(landing_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Append one Parquet file to each given source table. Omitted values are null."""
    for name, rows in tables.items():
        fields = (field.split() for field in SCHEMAS[name].split(","))
        schema = pyarrow.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in fields]
        )
        table_dir = landing_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        pyarrow.parquet.write_table(pyarrow.Table.from_pylist(rows, schema), file)
    return str(landing_dir)


def run_sql(statement: str, data_dir: str | None = None) -> list[dict]:
    """Run a DuckDB statement against the source tables in `data_dir` and return rows as dicts."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = conn.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def assert_rows(
    actual: DataFrame, expected: Iterable[tuple | dict] | DataFrame
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    if isinstance(expected, DataFrame):
        expected = [row.asDict() for row in expected.collect()]
    expected_rows = [_row_to_tuple(row, actual.columns) for row in expected]
    actual_rows = [tuple(row) for row in actual.collect()]
    if "double" not in dict(actual.dtypes).values():
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        assert (
            not extra and not missing
        ), f"surplus {[*extra][:3]}, missing {[*missing][:3]}"
        return
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_float_tolerant_sort_key),
        sorted(expected_rows, key=_float_tolerant_sort_key),
    ):
        approx_row = tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"


def count_rows_on_disk(root_dir: Path, exclude_table: str | None = None) -> int:
    """Count rows in all Parquet files under `root_dir`, in use or not, skipping `exclude_table`."""
    files = (
        file
        for file in root_dir.rglob("*.parquet")
        if file.is_file() and exclude_table not in file.parts
    )
    return sum(pyarrow.parquet.read_metadata(file).num_rows for file in files)


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    """Execute a DataFrame and sum a shuffle metric across its plan. AQE must be disabled."""

    def sum_subtree(node) -> int:
        node_metric = node.metrics().get(metric)
        children = node.children()
        child_total = sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )
        return child_total + (
            node_metric.get().value() if node_metric.isDefined() else 0
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def _row_to_tuple(row: tuple | dict, columns: list[str]) -> tuple:
    if not isinstance(row, dict):
        return tuple(row)
    assert list(row) == columns, f"columns {columns} instead of {list(row)}"
    return tuple(row.values())


def _float_tolerant_sort_key(row: tuple) -> tuple:
    """Return a sort key that uses floats only as tiebreakers, as they may have rounding errors."""
    exact_values = [float if isinstance(value, float) else value for value in row]
    return repr(exact_values), [value for value in row if isinstance(value, float)]
