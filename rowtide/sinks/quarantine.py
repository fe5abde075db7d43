"""A quarantine table that stores rejected records unchanged, with a reason, for later repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rowtide.functions.sql import Schema
from rowtide.sinks.parquet import Table
from rowtide.sinks.store import Batch, Store
from rowtide.sources.envelope import filter_accepted, filter_rejected
from rowtide.workspace import materialize, create_scratch_dir

QUARANTINE_SCHEMA: Schema = {
    "line_id": "bigint",
    "batch_id": "bigint",
    "payload": "string",
    "reason": "string",
    "bad_column": "string",
}


class Quarantine:
    """A table of rejected records, stored at ``root`` or in a scratch directory by default."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self._store = Store(spark, root or create_scratch_dir(spark, "quarantine"))
        self._lines = Table(self._store, "lines", QUARANTINE_SCHEMA)

    def set_aside(self, validated_df: DataFrame, batch: Batch | None = None) -> None:
        """Quarantine the rejected records in ``validated_df``, skipping already applied batches."""
        if self._store.has_applied(batch):
            return
        if "bad_column" not in validated_df.columns:
            validated_df = validated_df.selectExpr("*", "string(NULL) AS bad_column")
        with self._store.commit(batch):
            self._lines.add(filter_rejected(validated_df))

    def sift(self, validated_df: DataFrame) -> DataFrame:
        """Quarantine rejected records and return valid ones, evaluating ``validated_df`` only once.

        Both are materialized together, as a partitioned write would make each task sort its rows.
        """
        rejected_payload = expr("if(reason IS NULL, NULL, payload)")
        materialized_df = materialize(
            validated_df.withColumn("payload", rejected_payload)
        )
        self.set_aside(materialized_df)
        return filter_accepted(materialized_df).drop("payload")

    def read(self) -> DataFrame:
        return self._lines.read()
