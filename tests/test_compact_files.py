"""Tests that landed and stored Parquet files use delta encoding for IDs."""

import pyarrow.parquet

from starspan.plans.landing import LandingArea
from starspan.sources.layout import Table
from starspan.sources.store import TableStore
from starspan.sources.tables import COMPACT_PARQUET_OPTIONS, write_table
from tests.support import assert_rows


def test_all_table_types_use_zstd_and_delta_encoding(spark, tmp_path):
    df = spark.range(0, 5_000, 1, 1).selectExpr(
        "id", "TIMESTAMP_NTZ '2024-01-01' AS loaded_at"
    )
    store = TableStore(spark, tmp_path)
    LandingArea(spark, f"{tmp_path}/landed").land({"rows": df})
    assert_rows(write_table(df, f"{tmp_path}/exported", **COMPACT_PARQUET_OPTIONS), df)
    assert_rows(store.append(Table("plain"), df), df)
    assert_rows(store.append(Table("bucketed", ("id",), bucketed=True), df), df)

    for name in ("landed", "exported", "plain", "bucketed"):
        files = [
            path for path in (tmp_path / name).rglob("*.parquet") if path.is_file()
        ]
        id_chunks = [
            pyarrow.parquet.read_metadata(path).row_group(0).column(0) for path in files
        ]
        assert {chunk.compression for chunk in id_chunks} == {"ZSTD"}
        assert all("DELTA_BINARY_PACKED" in chunk.encodings for chunk in id_chunks)
