"""Clean up a landing area after a load has published its data."""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspan.concurrency import run_concurrently
from starspan.plans.extracts import LandedFiles, files_holding
from starspan.plans.ledger import SEEN_FILES, Received, get_ledger
from starspan.sources.files import ManagedFolder
from starspan.sources.schemas import BATCH_COLUMN, RAW_TABLES, SCHEMAS
from starspan.sources.store import TableStore
from starspan.sources.tables import COMPACT_PARQUET_OPTIONS, union_all

_LANDING = "landing"


def get_file_statuses(
    raw: LandedFiles, store: TableStore, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """List landed files, with ``is_spent`` marking those that are safe to archive or delete.

    A file is fully processed once the store has published every batch it contains, whether its rows
    were loaded or skipped as a redelivery. New files, and those of pending batches or a failed
    load, are not.
    """
    ledger = get_ledger(store)
    files_df = raw.files(tables, optional=tables)
    processed_df = (
        files_df.intersect(ledger.read(SEEN_FILES))
        if SEEN_FILES in ledger
        else files_df.limit(0)
    )
    published = TableStore(store.spark, store.folder).consumed
    if pending_batches := Received(ledger).beyond(published).inventory(tables):
        candidate_files = processed_df.where(
            F.col("table").isin([*chain(*pending_batches.values())])
        ).collect()
        pending_extracts = raw.within(candidate_files).only(pending_batches)
        if table_names := {file.table for file in candidate_files}:
            pending_files_df = union_all(
                map(files_holding, pending_extracts.opened(table_names).values())
            )
            processed_df = processed_df.join(pending_files_df, "path", "anti")
    flagged_df = processed_df.withColumn("is_spent", F.lit(True))
    return files_df.join(flagged_df, files_df.columns, "left").fillna(False)


class LandingArea(LandedFiles):
    """A new landing folder that a job writes its own extracts to and can safely clean up.

    Only files written by this instance are deleted. For other folders, see `get_file_statuses`.
    """

    def __init__(
        self, spark: SparkSession, parent: str, schemas: Mapping[str, str] = SCHEMAS
    ):
        self._own = ManagedFolder(spark, parent, _LANDING)
        super().__init__(spark, self._own.path, schemas)
        self._written: set[str] = set()

    @property
    def path(self) -> str:
        """The path of the landing folder."""
        return self._own.path

    def land(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to each table under ``<name>.parquet/loaded_at=<batch>/landing=<id>``."""
        landing_id = f"n{uuid.uuid4().hex}"

        def write(name: str) -> None:
            folder = self._own / f"{name}.parquet"
            leaf_dir = f"{_LANDING}={landing_id}"
            df = tables[name].withColumn(_LANDING, F.lit(landing_id))
            df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
                folder.path, "append", [BATCH_COLUMN, _LANDING]
            )
            batch_dirs = (
                batch_dir
                for batch_dir in folder.names()
                if leaf_dir in (folder / batch_dir).names()
            )
            self._written.update(
                [f"{name}.parquet/{batch_dir}/{leaf_dir}" for batch_dir in batch_dirs]
            )

        run_concurrently(self.spark, *(partial(write, name) for name in tables))

    def clear(self, store: TableStore) -> None:
        """Delete each folder written by `land` that contains only fully processed files."""
        tables = sorted({path.partition(".parquet/")[0] for path in self._written})
        folder = F.regexp_extract("path", r"([^/]+/[^/]+/[^/]+)/[^/]+$", 1)
        statuses_df = (
            get_file_statuses(self, store, tables)
            .groupBy(folder)
            .agg(F.bool_and("is_spent"))
        )
        is_processed = dict(statuses_df.collect())
        for processed_path in [
            path for path in self._written if is_processed.get(path)
        ]:
            self._own.remove(processed_path)
            self._written.remove(processed_path)
