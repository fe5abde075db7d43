"""Change feed line counts, maintained by Spark's built-in streaming aggregation."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rowtide.functions.clock import HOUR, period_index, period_start
from rowtide.functions.sql import Schema
from rowtide.sinks.store import Batch
from rowtide.sources.envelope import operation_counts, decode_well_formed
from rowtide.streaming.job import StreamJob
from rowtide.streaming.views.base import ResultTable, MaterializedView

STATE_PARTITIONS = 8
"""Kept low: partial aggregation leaves little data, and each partition writes a file per batch."""


class AggregateView(MaterializedView):
    """Stores a streaming aggregate in update mode, where each batch contains the changed groups.

    Intended for grouping keys such as table and hour, whose cardinality does not grow with the
    feed's volume.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: Schema, keys: Sequence[str]
    ):
        super().__init__(spark, root)
        self._groups = ResultTable(self.store, "groups", schema, keys)

    def job(self, stream: DataFrame) -> StreamJob:
        settings = {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
        return replace(super().job(stream), output_mode="update", settings=settings)

    def write(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Commit every batch, including replays.

        Spark's state advances only if the batch is executed. A replay upserts the same values.
        """
        with self.store.commit(batch):
            self.update(rows)

    def update(self, rows: DataFrame) -> None:
        self._groups.restate(rows)

    def read(self) -> DataFrame:
        return self._groups.read()


def compute_feed_stats(lines: DataFrame, root: str) -> DataFrame:
    """Update and return the line count and log position range per database, table and operation."""
    keys = ["db", "table_name", "op"]
    stats = (
        decode_well_formed(lines)
        .groupBy(*keys)
        .agg(
            count("*").alias("line_count"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
    )
    return _run_aggregate(stats, keys, root)


def compute_hourly_rates(lines: DataFrame, root: str) -> DataFrame:
    """Update and return the operation counts per database, table and commit hour."""
    keys = ["db", "table_name", "hour_start"]
    rates = (
        decode_well_formed(lines)
        .withColumn(
            "hour_start", period_start(period_index("committed_at", HOUR), HOUR)
        )
        .groupBy(*keys)
        .agg(*operation_counts(), F.max("seq").alias("max_seq"))
    )
    return _run_aggregate(rates, keys, root)


def _run_aggregate(aggregate: DataFrame, keys: Sequence[str], root: str) -> DataFrame:
    return AggregateView(
        aggregate.sparkSession, root, dict(aggregate.dtypes), keys
    ).catch_up(aggregate)
