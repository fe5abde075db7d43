"""Spark session helpers with defaults tuned for these jobs, which also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # A micro-batch generates a few hundred classes, so the default codegen cache size of 100 would
    # force every batch to recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Avoid building debug details for every plan and expression, which is slow on wide tables.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    name: str = "rowtide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding ``DEFAULT_SETTINGS``."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=merged_settings).getOrCreate()


@contextmanager
def override_setting(
    spark: SparkSession, name: str, value: str | int
) -> Iterator[None]:
    """Temporarily override a setting. Each stream has its own session, so others are unaffected."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def scan_task_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes per file scan task (``spark.sql.files.maxPartitionBytes``)."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's memory and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def is_stopped(spark: SparkSession) -> bool:
    java_context = spark.sparkContext._jsc
    return java_context is None or java_context.sc().isStopped()
