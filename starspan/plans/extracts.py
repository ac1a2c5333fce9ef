"""Access to landed source tables, and the batches and files they arrived in."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.concurrency import run_concurrently
from starspan.functions.clock import instant
from starspan.operators.skew import NO_HOT_KEYS, HotKeys
from starspan.sources.catalog import qualify_table_name
from starspan.sources.files import Folder
from starspan.sources.schemas import BATCH_COLUMN, RAW_TABLES, SCHEMAS
from starspan.sources.store import BatchSizes
from starspan.sources.tables import (
    enforce_schema,
    create_literal_df,
    read_table,
    union_with_label,
    union_all,
)

# The columns that identify a landed file. A file rewritten at the same path counts as a new file.
FILE_IDENTITY_SCHEMA = "table string, path string, size bigint, modified bigint"


def in_batches(batches: Iterable[datetime]) -> Column:
    """Return a predicate matching rows in any of the given batches."""
    return F.col(BATCH_COLUMN).isin([instant(batch) for batch in batches])


def source_file_columns() -> list[Column]:
    """Return the ``path``, ``size`` and ``modified`` columns for each row's source file."""
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return _normalize_file_columns(
        path, "_metadata.file_size", "_metadata.file_modification_time"
    )


def files_holding(rows: DataFrame) -> DataFrame:
    """Return a scan's distinct `source_file_columns`, decoding paths per file rather than per row."""
    fields = (
        f"_metadata.file_{name}" for name in ("path", "size", "modification_time")
    )
    files = rows.select(*fields).distinct().select(F.struct("*").alias("_metadata"))
    # Make the path non-nullable, or a join would push a null check to the scan and decode it per row.
    return files.select(*source_file_columns()).fillna({"path": ""})


class Extracts:
    """A job's source tables, opened lazily by name: ``extracts["raw_status"]``.

    Attributes:
        batches: The batches that `only` filtered the tables to, oldest first.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        batches: Iterable[datetime] = (),
    ):
        self.spark, self.batches = spark, sorted(batches)
        self._table = cache(open_table)
        self._hot_keys: dict[tuple[str, ...], HotKeys] = {}

    @staticmethod
    def in_folder(
        spark: SparkSession, folder: str, schemas: Mapping[str, str] = SCHEMAS
    ) -> "LandedFiles":
        """Read ``<folder>/<name>.parquet`` files or directories, optionally partitioned by batch."""
        return LandedFiles(spark, folder, schemas)

    @staticmethod
    def in_catalog(
        spark: SparkSession, namespace: str, schemas: Mapping[str, str] = SCHEMAS
    ) -> "Extracts":
        """Read tables from a catalog namespace. They must not be written to while a job reads them."""

        def open_table(name: str) -> DataFrame:
            spark.catalog.refreshTable(table := qualify_table_name(namespace, name))
            return enforce_schema(spark.table(table), schemas[name], table)

        return Extracts(spark, open_table)

    @staticmethod
    def of(**tables: DataFrame) -> "Extracts":
        """Wrap DataFrames from any other source, such as another file format or a micro-batch."""
        return Extracts(next(iter(tables.values())).sparkSession, tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._table(name)

    def opened(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Open several tables concurrently and return them by name."""
        jobs = {name: partial(self._table, name) for name in tables}
        return dict(zip(jobs, run_concurrently(self.spark, *jobs.values())))

    def only(self, batches: Iterable[datetime]) -> "Extracts":
        """Return the same tables filtered to the given batches."""
        batches = list(batches)
        batch_filter = in_batches(batches)
        return Extracts(
            self.spark, lambda name: self[name].where(batch_filter), batches
        )

    def latest(self, name: str) -> DataFrame:
        """Return the rows of the latest batch present in the table."""
        return self[name].where(
            F.col(BATCH_COLUMN) == self[name].agg(F.max(BATCH_COLUMN)).scalar()
        )

    def inventory(self, tables: Sequence[str] = RAW_TABLES) -> BatchSizes:
        """Return row counts by batch and table, oldest batch first, omitting zero counts."""
        batch_dfs = {
            name: df.select(BATCH_COLUMN) for name, df in self.opened(tables).items()
        }
        labeled_df = union_with_label("table", batch_dfs)
        batch_sizes = {}
        for batch, table, count in sorted(
            labeled_df.groupBy(BATCH_COLUMN, "table").count().collect()
        ):
            batch_sizes.setdefault(batch, {})[table] = count
        return batch_sizes

    def hot_keys(self, table: str, *columns: str) -> HotKeys:
        """Return the hot keys for the given columns, detected on first use and cached."""
        self.probe(table, [columns])
        return self._hot_keys.get((table, *columns), NO_HOT_KEYS)

    def probe(self, table: str, keys: Iterable[Sequence[str]]) -> None:
        """Detect and cache `hot_keys` for several column sets from a single sample of the table."""
        if uncached := [key for key in keys if (table, *key) not in self._hot_keys]:
            detected = HotKeys.of_each(self[table], uncached)
            self._hot_keys |= {
                (table, *key): hot_keys for key, hot_keys in zip(uncached, detected)
            }


class LandedFiles(Extracts):
    """Source tables that land as Parquet files, which can be listed and read individually.

    Args:
        listing: The files to treat as landed. Defaults to all files present.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, str] = SCHEMAS,
        listing: DataFrame | None = None,
    ):
        super().__init__(
            spark, lambda name: read_table(spark, self._path(name), schemas[name])
        )
        self._folder = Folder(spark, folder)
        self._schemas = schemas
        self._listing = listing

    def files(self, tables: Sequence[str], optional: Iterable[str] = ()) -> DataFrame:
        """List the tables' files as `FILE_IDENTITY_SCHEMA` rows, without opening them.

        Args:
            optional: The tables whose directory may be missing.
        """
        if self._listing is not None:
            return self._listing.where(F.col("table").isin(*tables))
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        missing = {*optional} - {
            name.removesuffix(".parquet") for name in self._folder.names()
        }
        columns = _normalize_file_columns(F.col("path"), "length", "modificationTime")
        listings = (
            reader.load(self._path(name)).select(F.lit(name).alias("table"), *columns)
            for name in tables
            if name not in missing
        )
        return union_all(
            [create_literal_df(self.spark, [], FILE_IDENTITY_SCHEMA), *listings]
        )

    def within(self, files: Iterable[Sequence]) -> Extracts:
        """Return the same tables restricted to the given subset of their `files`."""
        paths = {}
        for name, path, *_ in files:
            paths.setdefault(name, []).append(re.sub(r"[][{}*?\\]", r"\\\g<0>", path))

        def open_table(name: str) -> DataFrame:
            if name not in paths:
                return create_literal_df(self.spark, [], self._schemas[name])
            return read_table(
                self.spark, paths[name], self._schemas[name], self._folder.path
            )

        return Extracts(self.spark, open_table)

    def _path(self, name: str) -> str:
        return f"{self._folder.path}/{name}.parquet"


def _normalize_file_columns(
    path: Column, size_col: str, modified_col: str
) -> list[Column]:
    """Normalize file metadata columns. Spark formats hostless URIs with either one or three slashes."""
    path = F.regexp_replace(path, r"^(\w+):///", "$1:/").alias("path")
    return [
        path,
        F.col(size_col).alias("size"),
        F.unix_millis(modified_col).alias("modified"),
    ]
