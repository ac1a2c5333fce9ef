"""A store of Parquet tables with atomic multi-table commits.

Parquet cannot be updated in place, so every write goes to a new subfolder and updates are merged
on read, superseding older rows. `TableStore.publish` commits a small manifest that lists the
subfolders of each table. Readers use the latest manifest, so they never see writes from a failed
job. Files are never overwritten or deleted.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from copy import copy, deepcopy
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starspan.session import bucket_count
from starspan.sources.catalog import TransformFn, compute_bucket_id
from starspan.sources.files import Folder
from starspan.sources.layout import (
    ADDED,
    CORRECTED,
    REMOVED,
    PARTITION_GROUP,
    StoredTable,
    Table,
    get_partition,
)

# Row counts by batch and source table. Tables with no rows in a batch are omitted.
BatchSizes = dict[datetime, dict[str, int]]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class TableStore:
    """A published version of a store (the latest by default) plus this instance's pending writes.

    A store supports one writer at a time, whose threads may write different tables concurrently.

    Attributes:
        version: The published version number, or 0 if nothing has been published.
        consumed: The ingested batches and their row counts.
        notes: Additional job metadata published with the tables, as JSON values.
        superseded: The store's state before `return_to`, kept until the next publish.
    """

    def __init__(self, spark: SparkSession, folder: str, version: int | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._published = Folder(spark, f"{self.folder}/_published")
        if version is None:
            stems = (name.partition(".")[0] for name in self._published.names())
            version = max(map(int, filter(str.isdigit, stems)), default=0)
        manifest = (
            json.loads(self._published.read_text(f"{version:010d}.json"))
            if version
            else {}
        )
        consumed = manifest.get("consumed", {})
        self.version = version
        self.notes = manifest.get("notes", {})
        self.consumed: BatchSizes = {
            datetime.fromisoformat(batch): consumed[batch] for batch in consumed
        }
        self.superseded: TableStore | None = None
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._greatest: dict[str, int] = manifest.get("greatest", {})

    @property
    def batches(self) -> list[datetime]:
        """The ingested batches, oldest first."""
        return sorted(self.consumed)

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    def __getitem__(self, table: Table) -> StoredTable:
        if table not in self:
            raise KeyError(f"{self.folder} has no table {table.name}")
        return StoredTable(
            self.spark, f"{self.folder}/{table.name}", **self._tables[table.name]
        )

    def get(self, table: Table, **options) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        return self.read(table, **options) if table in self else None

    def read(
        self,
        table: Table,
        parts: Iterable[str] | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read an existing table, or only the given partitions. See `StoredTable.read`."""
        return self[table].read(self[table].folders(parts), narrow)

    def written_since(self, snapshot: "TableStore", table: Table) -> DataFrame:
        """Return the rows stored in only one of two versions. These include every changed key."""
        return self[table].scan({*snapshot[table].folders()} ^ {*self[table].folders()})

    def create_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for name in self._tables:
            self.read(Table(name)).createOrReplaceTempView(name)

    def beside(self, table: Table, rows: DataFrame) -> DataFrame | None:
        """Read the partitions that the rows map to, or return None if the table does not exist."""
        if table not in self:
            return None
        partitions = rows.select(table.part()).distinct().collect()
        return self.read(table, [partition for (partition,) in partitions])

    def places(self, table: Table) -> list[Column]:
        """Return the partition and bucket ID expressions for a bucketed table."""
        num_buckets = self[table].buckets if table in self else bucket_count(self.spark)
        return [table.part(), compute_bucket_id(table.key, max(num_buckets, 1))]

    def greatest_number(self, table: Table) -> int:
        """Return the high-water mark of the `Table.numbered_by` column, which is at least 0."""
        return self._greatest.get(table.name, 0)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace the table's contents and return the written rows."""
        return self.replace_parts(
            table, rows, [*self[table].parts] if table in self else []
        )

    def replace_parts(
        self, table: Table, rows: DataFrame, parts: Iterable[str]
    ) -> DataFrame:
        """Replace the contents of the given partitions and return the written rows."""
        return self._write(table, rows, F.lit(ADDED), parts)

    def append(self, table: Table, rows: DataFrame, gather: bool = True) -> DataFrame:
        """Append to the table and return the written rows.

        Args:
            gather: Pass False to skip the shuffle if the rows are already partitioned by `places`.
        """
        return self._write(table, rows, F.lit(ADDED), gather=gather)

    def upsert(
        self, table: Table, rows: DataFrame, derive: TransformFn = _identity
    ) -> DataFrame:
        """Upsert by key without rewriting existing data, and return the written rows.

        An optional ``merge_action`` column marks a key for deletion (``DELETE``) or as known to be
        new (``INSERT``), so that readers need not look for rows it replaces. Rows with a new
        surrogate key are detected as inserts without this column.

        Args:
            derive: Adds derived columns after rebalancing, so that they are not shuffled.
        """
        is_update = F.lit(table in self and bool(self[table].folders()))
        if "merge_action" in rows.columns:
            is_update &= F.col("merge_action") != "INSERT"
            kind = F.when(F.col("merge_action") == "DELETE", REMOVED).when(
                is_update, CORRECTED
            )
            return self._write(
                table, rows, kind.otherwise(ADDED), (), ["merge_action"], derive
            )
        if table.numbered_by:
            is_update &= F.col(table.numbered_by) <= self.greatest_number(table)
        return self._write(
            table, rows, F.when(is_update, CORRECTED).otherwise(ADDED), derive=derive
        )

    def compact(self, min_writes: int = 2) -> None:
        """Rewrite partitions with at least ``min_writes`` writes, applying updates and deletes."""
        for name in [*self._tables]:
            stored = self[Table(name)]
            if partitions := [
                partition
                for partition in stored.parts
                if stored.writes_to(partition) >= min_writes
            ]:
                self.replace_parts(
                    stored.table, self.read(stored.table, partitions), partitions
                )

    def return_to(self, snapshot: "TableStore") -> None:
        """Roll the tables back to an earlier version. Surrogate keys are never reused."""
        self.superseded = copy(self)
        self.consumed, self._tables = snapshot.consumed, snapshot._tables

    @contextmanager
    def all_or_nothing(self) -> Iterator[None]:
        """Roll back a ``with`` block's writes, metadata and ingested batches if it raises."""
        savepoint = deepcopy((self.consumed, self.notes, self._tables, self._greatest))
        try:
            yield
        except Exception:
            self.consumed, self.notes, self._tables, self._greatest = savepoint
            raise

    def publish(self) -> None:
        """Atomically commit all pending writes, making them visible to readers."""
        manifest = {
            "consumed": {
                batch.isoformat(): row_counts
                for batch, row_counts in self.consumed.items()
            },
            "notes": self.notes,
            "tables": self._tables,
            "greatest": self._greatest,
        }
        self._published.create_text(
            f"{self.version + 1:010d}.json", json.dumps(manifest)
        )
        self.version += 1
        self.superseded = None

    def live_paths(self) -> list[str]:
        """Return the paths of all data folders that the tables currently reference."""
        tables = [self[Table(name)] for name in self._tables]
        return sorted(
            f"{stored.path}/{folder}"
            for stored in tables
            for folder in stored.folders()
        )

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        kind: Column,
        replaced_partitions: Iterable[str] = (),
        excluded_cols: Iterable[str] = (),
        derive: TransformFn = _identity,
        gather: bool = True,
    ) -> DataFrame:
        schema = StructType(
            [
                field
                for field in derive(rows).schema
                if field.name not in (PARTITION_GROUP, *excluded_cols)
            ]
        )
        empty_table = StoredTable.empty(
            self.spark, f"{self.folder}/{table.name}", table, schema
        )
        stored = (self[table] if table in self else empty_table).ready_for(schema)
        new_folders = stored.write(rows, kind, derive, gather)
        stored.parts.update((partition, []) for partition in replaced_partitions)
        for folder in new_folders:
            stored.parts.setdefault(get_partition(folder), []).append(folder)
        self._tables[table.name] = stored.description()
        rows = stored.scan(new_folders, kinds=(ADDED, CORRECTED))
        if (id_col := table.numbered_by) and new_folders:
            for (max_id,) in rows.select(id_col).orderBy(F.desc(id_col)).head(1):
                self._greatest[table.name] = max(max_id, self.greatest_number(table))
        return rows
