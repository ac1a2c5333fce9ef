"""Physical layout and merge-on-read logic for stored tables.

Rows are stored under ``write_id=<id>/table_part=<kind><partition>[~<partition group>]``. The kind
indicates whether the rows are inserts, or update or delete earlier rows with the same key.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starspan.functions.rows import quoted
from starspan.session import bucket_count
from starspan.sources.catalog import PART, WRITE, TransformFn, ExternalTable
from starspan.sources.evolution import evolve_schema
from starspan.sources.files import Folder
from starspan.sources.tables import COMPACT_PARQUET_OPTIONS

ADDED, CORRECTED, REMOVED = KINDS = "A", "C", "R"
# Optional column that sets a row's partition group, overriding the `Table.shelf_by` expression.
PARTITION_GROUP = "_shelf"

_WRITE_NUMBER = "_write_no"


@dataclass(frozen=True)
class Table:
    """A table's storage layout.

    Attributes:
        name: The table's name in its store.
        key: Non-null columns used to match an update to the rows it replaces.
        part_by: A SQL expression that splits the table into independently readable partitions.
            Its value must be non-null and must never change for a given key.
        numbered_by: A surrogate key column whose high-water mark is tracked by the store.
        shelf_by: A SQL expression that splits each partition into groups. An update may change
            its value.
        bucketed: Whether files are bucketed by key, so that merging updates needs no shuffle.
        gathered: Whether rows are rebalanced on write to reduce the file count per partition.
    """

    name: str
    key: tuple[str, ...] = ()
    part_by: str | None = None
    numbered_by: str | None = None
    shelf_by: str | None = None
    bucketed: bool = False
    gathered: bool = True

    def part(self) -> Column:
        """Return a row's partition value as a string column."""
        return F.expr(f"CAST({self.part_by or 0} AS STRING)")


def month_partition_expr(column: str) -> str:
    """Return a `Table.part_by` expression that partitions by the month of a timestamp column."""
    return f"trunc(CAST({column} AS DATE), 'month')"


def id_range_partition_expr(column: str) -> str:
    """Return a `Table.part_by` expression that maps ID ranges to at most 256 partitions."""
    return f"pmod(shiftright({column}, 24), 256)"


def get_partition(folder: str) -> str:
    """Parse the partition from a folder path."""
    return _parse_partition_value(folder)[1:].partition("~")[0]


def get_partition_group(folder: str) -> str:
    """Parse the partition group from a folder path."""
    return _parse_partition_value(folder).partition("~")[2]


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A snapshot of a table's metadata and data folders.

    Attributes:
        layout: The `Table` definition, as JSON values.
        schema: The schema, as JSON values. Columns added after a row was written read as null.
        buckets: The number of buckets, or 0 if the table is not bucketed.
        writes: The number of writes to the table so far.
        parts: The data folders for each partition.
    """

    spark: SparkSession
    path: str
    layout: dict
    schema: dict
    buckets: int
    writes: int
    parts: dict[str, list[str]]

    @classmethod
    def empty(cls, spark: SparkSession, path: str, table: Table, schema: StructType):
        """Return an empty table with no writes."""
        num_buckets = bucket_count(spark) if table.bucketed else 0
        return cls(spark, path, asdict(table), schema.jsonValue(), num_buckets, 0, {})

    @property
    def table(self) -> Table:
        """The table's storage layout."""
        return Table(**self.layout | {"key": tuple(self.layout["key"])})

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromJson(self.schema).names

    def description(self) -> dict:
        """Return the table metadata recorded in the store's manifest."""
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("spark", "path")
        }

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """List the data folders of the given partitions, or of all partitions by default."""
        selected = self.parts if partitions is None else partitions
        return [
            folder for partition in selected for folder in self.parts.get(partition, [])
        ]

    def writes_to(self, partition: str) -> int:
        """Count the distinct writes that make up a partition."""
        return len({folder.partition("/")[0] for folder in self.parts[partition]})

    def scan(self, folders: Iterable[str], kinds: Collection[str] = KINDS) -> DataFrame:
        """Read the raw rows in the given folders without applying updates or deletes."""
        paths = (
            f"{self.path}/{folder}"
            for folder in _filter_folders_by_kind(folders, kinds)
        )
        return self.spark.read.schema(StructType.fromJson(self.schema)).parquet(*paths)

    def read(
        self,
        folders: Sequence[str],
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the given folders, applying the updates and deletes they contain.

        Only partitions with updates or deletes need an anti join.

        Args:
            narrow: A row filter applied at scan time, before the anti join.
        """
        narrow = narrow or (lambda df: df)
        append_only, modified = _split_append_only_folders(folders)
        if not modified:
            return narrow(self.scan(append_only))
        join_sides = [
            _filter_folders_by_kind(modified, kinds)
            for kinds in ((ADDED, CORRECTED), (CORRECTED, REMOVED))
        ]
        if self.buckets:
            data_df, changes_df = map(
                self.spark.sql, map(self._in_catalog().select, join_sides)
            )
        else:
            data_df, changes_df = map(
                replace(self, schema=self._file_schema().jsonValue()).scan, join_sides
            )
        current_df = (
            narrow(data_df)
            .alias("old")
            .join(changes_df.alias("new"), F.expr(self._replaces()), "anti")
        )
        return narrow(self.scan(append_only)).unionByName(
            current_df.drop(_WRITE_NUMBER)
        )

    def query(self, namespace: str) -> str:
        """Return SQL equivalent to `read` on all folders, using a table in the given namespace."""
        append_only, modified = _split_append_only_folders(self.folders())
        select = self._in_catalog(namespace).select
        rows_sql = select(append_only)
        if modified:
            data_sql, changes_sql = (
                select(_filter_folders_by_kind(modified, {CORRECTED, kind}))
                for kind in (ADDED, REMOVED)
            )
            anti_join_sql = (
                f"({data_sql}) old ANTI JOIN ({changes_sql}) new ON {self._replaces()}"
            )
            rows_sql += f" UNION ALL SELECT * FROM {anti_join_sql}"
        return f"SELECT {', '.join(map(quoted, self.columns))} FROM ({rows_sql})"

    def ready_for(self, schema: StructType) -> "StoredTable":
        """Return a copy for the next write, which may add or widen columns. See `evolve_schema`."""
        merged_schema = evolve_schema(
            StructType.fromJson(self.schema), schema, self.table.key, self.table.name
        )
        changes = {"schema": merged_schema.jsonValue(), "parts": deepcopy(self.parts)}
        return replace(self, writes=self.writes + 1, **changes)

    def write(
        self, df: DataFrame, kind: Column, derive: TransformFn, rebalance: bool
    ) -> list[str]:
        """Write rows, each tagged with one of `KINDS`, to new folders and return those folders."""
        table, write_id = self.table, uuid.uuid4().hex
        partition_value = F.concat(kind, table.part())
        if table.shelf_by:
            partition_group = F.expr(
                PARTITION_GROUP if PARTITION_GROUP in df.columns else table.shelf_by
            )
            partition_value = F.concat_ws("~", partition_value, partition_group)
        output_df = df.withColumns(
            {_WRITE_NUMBER: F.lit(self.writes), PART: partition_value}
        )
        target = Folder(self.spark, f"{self.path}/{WRITE}={write_id}")
        if self.buckets:
            self._in_catalog().insert(output_df, write_id, derive, rebalance)
        else:
            if rebalance and table.part_by and table.gathered:
                output_df = output_df.hint("rebalance", PART)
            output_df = derive(output_df).select(
                *map(quoted, self.columns), _WRITE_NUMBER, PART
            )
            output_df.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(
                PART
            ).parquet(target.path)
        return [
            f"{WRITE}={write_id}/{name}"
            for name in target.names()
            if name.startswith(PART)
        ]

    def _file_schema(self) -> StructType:
        return StructType.fromJson(self.schema).add(_WRITE_NUMBER, "integer")

    def _in_catalog(self, namespace: str | None = None) -> ExternalTable:
        folder = Folder(self.spark, self.path)
        return ExternalTable(
            folder, self._file_schema(), self.table.key, self.buckets, namespace
        )

    def _replaces(self) -> str:
        key_conditions = (
            f"old.{name} = new.{name}" for name in map(quoted, self.table.key)
        )
        return " AND ".join(
            [*key_conditions, f"old.{_WRITE_NUMBER} < new.{_WRITE_NUMBER}"]
        )


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])


def _filter_folders_by_kind(
    folders: Iterable[str], kinds: Collection[str]
) -> list[str]:
    return [folder for folder in folders if _parse_partition_value(folder)[0] in kinds]


def _split_append_only_folders(folders: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split folders by whether their partition is append-only or has updates or deletes."""
    modified_partitions = {
        get_partition(folder)
        for folder in _filter_folders_by_kind(folders, (CORRECTED, REMOVED))
    }
    append_only = [
        folder for folder in folders if get_partition(folder) not in modified_partitions
    ]
    return append_only, [
        folder for folder in folders if get_partition(folder) in modified_partitions
    ]
