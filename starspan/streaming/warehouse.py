"""Streaming load of the full warehouse from a landing area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starspan.plans.extracts import LandedFiles, source_file_columns
from starspan.plans.star_load import Star
from starspan.plans.warehouse import WORK_ITEM_STAR, run_load
from starspan.sources.schemas import SCHEMAS
from starspan.sources.tables import union_with_label, read_table_stream


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table_name: str
) -> DataFrame:
    """Read ``<landing_dir>/<table_name>.parquet`` as a file stream with the declared schema."""
    return read_table_stream(
        spark, f"{landing_dir}/{table_name}.parquet", SCHEMAS[table_name]
    )


def build_warehouse_writer(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    star: Star = WORK_ITEM_STAR,
) -> DataStreamWriter:
    """Build a writer that maintains the warehouse `load_star` would build from this landing area.

    Each micro-batch runs that load over its new files. The warehouse's ledger detects micro-batches
    that Spark replays after a crash, so streaming and batch loads can alternate on one directory.
    A batch's tables may arrive late and in any order. A redelivery is detected however it is split
    into files, provided they all arrive in one micro-batch: move their directory in atomically.
    """

    def load_batch(files_df: DataFrame, _: int) -> None:
        landed_files = LandedFiles(files_df.sparkSession, landing_dir, listing=files_df)
        run_load(landed_files, warehouse_dir, star)

    def stream_file_listing(table_name: str) -> DataFrame:
        """List each file from its first row only, so its path is decoded and emitted once."""
        df = read_landing_stream(spark, landing_dir, table_name)
        return df.where("_metadata.row_index = 0").select(*source_file_columns())

    streams = {name: stream_file_listing(name) for name in star.tables}
    writer = union_with_label("table", streams).writeStream.foreachBatch(load_batch)
    return writer.option("checkpointLocation", f"{warehouse_dir}/_stream")
