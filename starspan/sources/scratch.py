"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starspan.sources.files import TemporaryFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if context.master.partition("[")[0] != "local":
                raise ValueError(
                    f"set {CHECKPOINT_DIR_CONF} to a folder that executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="starspan-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return the given output directory, or a unique path under the checkpoint directory."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
    )


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame under the checkpoint directory and reads it back.

    Staged tables are deleted when the ``with`` block exits. Unlike checkpoints, they support column
    pruning and give the optimizer accurate sizes. Shuffle files are released as soon as each table
    is written, so peak disk usage is that of the largest step rather than the sum of all steps.
    """

    def stage(rows: DataFrame) -> DataFrame:
        path = f"{folder.path}/{uuid.uuid4().hex}"
        with _shuffle_cleanup_enabled(spark):
            rows.write.parquet(path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(path)

    with TemporaryFolder(spark, get_checkpoint_dir(spark), "staging") as folder:
        yield stage


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
