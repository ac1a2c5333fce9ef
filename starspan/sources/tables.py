"""Plain Parquet tables with declared schemas."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starspan.sources.files import Folder

# Writer options that reduce file size. Parquet v2 delta-encodes IDs and timestamps.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by its declared schema."""


def read_table(
    spark: SparkSession,
    path: str | list[str],
    schema: str,
    base_path: str | None = None,
) -> DataFrame:
    """Read Parquet with a declared schema.

    Raises `MissingColumnsError` if a column is missing. Spark would otherwise read it as null,
    which a merge would treat as a change to every row.

    Args:
        base_path: The root folder for partition discovery when reading a list of files.
    """
    options = {"basePath": base_path} if base_path else {}
    df = spark.read.load(path, "parquet", schema, **options)
    expected_cols = StructType.fromDDL(schema).names
    _require_columns(
        _read_stored_columns(df) or expected_cols, expected_cols, base_path or path
    )
    return df if df.columns == expected_cols else df.select(*expected_cols)


def enforce_schema(rows: DataFrame, schema: str, table_name: str) -> DataFrame:
    """Select and cast the declared columns, raising `MissingColumnsError` if any are missing."""
    _require_columns(rows.columns, StructType.fromDDL(schema).names, table_name)
    return rows.to(StructType.fromDDL(schema))


def read_table_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files as they land in a folder or its subfolders."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists.

    Partitioned tables are rebalanced first, which avoids small files while still splitting skewed
    partitions across tasks. Options are passed to the Parquet writer.
    """
    output_df = rows if partition_by is None else rows.hint("rebalance", partition_by)
    output_df.write.options(**options).parquet(path, partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with size statistics for the optimizer."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pyarrow.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def conform_to_schema(
    rows: DataFrame, schema: str, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select and cast columns to match a schema, filling missing ones with a default or null.

    Nulls in existing columns are preserved.
    """
    column_exprs = {**(defaults or {}), **{name: F.col(name) for name in rows.columns}}
    return rows.select(
        *(
            column_exprs.get(field.name, F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        )
    )


def union_all(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union DataFrames by column name, skipping None and filling missing columns with null."""
    present_dfs = (df for df in dfs if df is not None)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), present_dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, adding each one's name as the first column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def _read_stored_columns(rows: DataFrame) -> list[str]:
    """Return the footer and partition columns of the first input file, without a Spark job."""
    if not (files := rows._jdf.inputFiles()):
        return []
    folder, _, name = files[0].rpartition("/")
    folder = Folder(rows.sparkSession, unquote(folder))
    return [
        *folder.parquet_columns(unquote(name)),
        *re.findall(r"/(\w+)=", folder.path),
    ]


def _require_columns(
    actual_cols: Iterable[str], required_cols: Iterable[str], table_name: str
) -> None:
    available = {column.lower() for column in actual_cols}
    if missing := [
        column for column in required_cols if column.lower() not in available
    ]:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )
