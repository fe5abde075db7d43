"""Audit log of a table's replication batches and failures, persisted across restarts."""

import time
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rowtide.files import Location
from rowtide.sinks.store import Batch

LATENCY_GOAL_SECONDS = 1.0
"""Target latency from the start of batch processing to commit."""

_SCHEMA = """
    recorded_at double, batch bigint, line_count bigint, rows_synced bigint, seconds double,
    within_goal boolean, error string"""


class Journal:
    """A directory of small JSON entries containing metrics and error classes, never row data."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Location(spark, folder)
        self._folder.make_folder()

    def committed(
        self, batch: Batch, line_count: int, rows_synced: int, elapsed_seconds: float
    ) -> None:
        """Record a committed batch. A replayed batch keeps its existing entry."""
        entry = self._folder / f"batch-{batch.stream_id}-{batch.number:012d}.json"
        if not entry.exists():
            counts = {
                "batch": batch.number,
                "line_count": line_count,
                "rows_synced": rows_synced,
            }
            latency = {
                "seconds": elapsed_seconds,
                "within_goal": elapsed_seconds < LATENCY_GOAL_SECONDS,
            }
            entry.create_json({"recorded_at": time.time(), **counts, **latency})

    def failed(self, batch_number: int | None, error: str) -> None:
        entry = self._folder / f"failure-{uuid4().hex}.json"
        entry.create_json(
            {"recorded_at": time.time(), "batch": batch_number, "error": error}
        )

    def read(self) -> DataFrame:
        return self._spark.read.schema(_SCHEMA).json(
            self._folder.path, pathGlobFilter="*.json"
        )

    def summary(self) -> DataFrame:
        """Return one row of aggregate metrics, even if the journal is empty."""
        return self.read().selectExpr(
            "nvl(sum(line_count), 0) AS line_count",
            "nvl(sum(rows_synced), 0) AS rows_synced",
            "count(error) AS failures",
            "max_by(error, recorded_at) FILTER (WHERE error IS NOT NULL) AS last_error",
            "count(line_count) AS batch_count",
            "nvl(max(line_count), 0) AS largest_batch",
        )
