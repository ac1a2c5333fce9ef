"""Tables and views in the session catalog. No metastore server is required."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starspan.functions.rows import quoted
from starspan.sources.files import Folder
from starspan.sources.tables import COMPACT_PARQUET_OPTIONS

# Spark partition columns for the two folder levels under a stored table.
WRITE, PART = "write_id", "table_part"

# A transformation that adds derived columns to a DataFrame.
TransformFn = Callable[[DataFrame], DataFrame]

_UNION_VIEW = "published_together"


def qualify_table_name(namespace: str | None, name: str) -> str:
    """Return a table's quoted SQL name. Without a namespace, it resolves to the current one."""
    return f"{namespace}.{quoted(name)}" if namespace else quoted(name)


def create_namespace(
    spark: SparkSession, namespace: str, folder: str | None = None
) -> str:
    """Create a namespace in the given folder if it does not exist, and return its location."""
    location = f"LOCATION {_location(spark, folder)}" if folder else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} {location}")
    return spark.catalog.getDatabase(namespace).locationUri


def append_to_catalog_table(
    df: DataFrame, namespace: str, name: str, *partition_by: str
) -> None:
    """Append rows to a Parquet table in the catalog, creating it if needed."""
    writer = df.write.options(**COMPACT_PARQUET_OPTIONS)
    writer.saveAsTable(
        qualify_table_name(namespace, name), "parquet", "append", [*partition_by]
    )


def publish_views(
    spark: SparkSession, namespace: str, queries: Mapping[str, str]
) -> None:
    """Publish each query as a named view, switching all views to their new queries atomically.

    Each view selects its own branch of a shared union view, and only the union view is replaced.
    Spark prunes the other branches during planning, so the indirection adds no read cost.
    """

    def build_branch(view_name: str) -> str:
        columns = (
            f"{'struct(*)' if name == view_name else 'NULL'} AS {quoted(name)}"
            for name in queries
        )
        return f"SELECT {_sql_string_literal(view_name)} AS table_name, {', '.join(columns)} FROM ({queries[view_name]})"

    union_view = qualify_table_name(namespace, _UNION_VIEW)
    spark.sql(
        f"CREATE OR REPLACE VIEW {union_view} AS {' UNION ALL '.join(map(build_branch, queries))}"
    )
    for name in queries:
        if not spark.catalog.tableExists(view := qualify_table_name(namespace, name)):
            view_sql = f"SELECT {quoted(name)}.* FROM {union_view} WHERE table_name = {_sql_string_literal(name)}"
            spark.sql(f"CREATE VIEW {view} WITH SCHEMA EVOLUTION AS {view_sql}")


def compute_bucket_id(key: Sequence[str], num_buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to a row on write."""
    return F.pmod(F.hash(*key), F.lit(num_buckets))


class ExternalTable:
    """An external Parquet table in the catalog, backed by a stored table's folders.

    Spark needs a catalog entry to write and use buckets, and to reference files from a view.
    The entry holds no state of its own, so any session can recreate it if it is missing.

    Attributes:
        name: The catalog table name, derived from the folder and the layout.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        num_buckets: int,
        namespace: str | None = None,
    ):
        self._spark = folder.spark
        self._columns = [*map(quoted, schema.names)]
        self._key, self._buckets = key, num_buckets
        key_sql = ", ".join(map(quoted, key))
        options = ", ".join(
            f"{_sql_string_literal(name)} {_sql_string_literal(value)}"
            for name, value in COMPACT_PARQUET_OPTIONS.items()
        )
        definition = f"""
            ({schema.toNullable().toDDL()}, {WRITE} string, {PART} string)
            USING parquet OPTIONS ({options}) PARTITIONED BY ({WRITE}, {PART})
            {f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {num_buckets} BUCKETS" if num_buckets else ""}
            LOCATION {_location(self._spark, folder.path)}
        """
        base_name = folder.path.rpartition("/")[2]
        digest = sha256(definition.encode()).hexdigest()
        self.name = qualify_table_name(namespace, f"files_of_{base_name}_{digest[:16]}")
        self._spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} {definition}")

    def insert(
        self, df: DataFrame, write_id: str, derive: TransformFn, rebalance: bool
    ) -> None:
        """Insert rows that have a `PART` column, optionally rebalancing by partition and bucket."""
        if rebalance:
            bucket_id = compute_bucket_id(self._key, self._buckets)
            df = df.withColumn("_bucket", bucket_id).hint("rebalance", PART, "_bucket")
        derive(df).select(*self._columns, F.lit(write_id), PART).write.insertInto(
            self.name
        )

    def select(self, folders: Iterable[str]) -> str:
        """Return SQL that reads the given folders, registering any missing partitions.

        Folder names have the form ``write_id=.../table_part=...``.
        """
        partition_values = {
            folder: [
                _sql_string_literal(unquote(segment.partition("=")[2]))
                for segment in folder.split("/")
            ]
            for folder in folders
        }
        registered = {
            folder
            for (folder,) in self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        if missing := [
            values
            for folder, values in partition_values.items()
            if folder not in registered
        ]:
            specs = (
                f"PARTITION ({WRITE} = {write_id}, {PART} = {partition})"
                for write_id, partition in missing
            )
            self._spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(specs)}"
            )
        in_list = ", ".join(map(" || ".join, partition_values.values())) or "NULL"
        columns = ", ".join(self._columns)
        return (
            f"SELECT {columns} FROM {self.name} WHERE {WRITE} || {PART} IN ({in_list})"
        )


def _location(spark: SparkSession, folder: str) -> str:
    return _sql_string_literal(unquote(Folder(spark, folder).uri()))


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
