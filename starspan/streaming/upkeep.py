"""Exactly-once streaming writes to a table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starspan.operators.updates import filter_new_rows
from starspan.sources.layout import Table
from starspan.sources.store import TableStore

# A stream is its store's only writer, so it compacts a partition itself after this many writes.
_WRITES_PER_PARTITION = 64


def build_stream_writer(
    stream: DataFrame,
    store_dir: str,
    process_batch: Callable[[TableStore, DataFrame], object],
    *,
    reads_once: bool = False,
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to ``process_batch`` and commits its writes.

    The micro-batch ID is committed with the tables, so a batch that Spark replays after a crash
    is detected and skipped. The streaming checkpoint is stored in the same directory.
    Set a trigger and start the writer, or pass it to `run_available_now`.

    Args:
        reads_once: Whether ``process_batch`` reads its input only once, so caching can be skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = TableStore(batch_df.sparkSession, store_dir)
        if batch_id < (last_committed_id := store.notes.get("epoch", -1)):
            raise RuntimeError(
                f"{store_dir} is ahead of its stream, whose saved progress was lost"
            )
        if batch_id == last_committed_id:
            # Upstream stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        try:
            process_batch(store, batch_df if reads_once else batch_df.persist())
        finally:
            batch_df.unpersist()
        store.compact(_WRITES_PER_PARTITION)
        store.notes["epoch"] = batch_id
        store.publish()

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{store_dir}/_stream")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the stream last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def append_new_keys(store: TableStore, table: Table, df: DataFrame) -> DataFrame:
    """Append the distinct non-null keys that are not yet in the table, and return them."""
    keys = df.select(*table.key).dropna()
    return store.append(
        table, filter_new_rows(store.beside(table, keys), keys.distinct(), table.key)
    )
