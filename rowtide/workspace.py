"""Scratch storage for intermediate data, shared by all executors and resilient to executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rowtide.files import Location, OwnFolder
from rowtide.session import is_local, scan_task_bytes, override_setting

PIECE_BYTES = 8 * 2**20
"""Row group size for stored lines. Kept small, as they are many times larger once decompressed."""

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts to the end of the enclosing :func:`scratch_scope`, or else of the application.
    """
    temp_dir = _create_temp_dir(spark, label)
    if (cleanup := _cleanup.get()) is None:
        temp_dir.remove_at_exit()
    else:
        cleanup.callback(temp_dir.remove)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the block's scratch directories on exit, so long-running streams do not leak them."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates lineage like a reliable checkpoint, and also gives downstream steps column
    pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a large DataFrame in a scratch table for the duration of the context.

    Caching would store each task's entire output as one block, with nested columns uncompressed.
    The table is read in small splits instead, regardless of the size of the tasks that wrote it.
    """
    spark = rows.sparkSession
    temp_dir = _create_temp_dir(spark, "stage")
    split_bytes = min(PIECE_BYTES, scan_task_bytes(spark))
    try:
        writer = rows.write.option("parquet.block.size", split_bytes)
        writer.parquet(temp_dir.path, mode="append", compression="zstd")
        with override_setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
            yield spark.read.schema(rows.schema).parquet(temp_dir.path)
    finally:
        temp_dir.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files after each action rather than on garbage collection."""
    return override_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


def _create_temp_dir(spark: SparkSession, label: str) -> OwnFolder:
    return Location(spark, _get_checkpoint_dir(spark)).new_folder(f"rowtide-{label}-")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
    return sc.getCheckpointDir()
