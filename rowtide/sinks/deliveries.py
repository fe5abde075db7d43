"""A strict target for feeds in which one invalid record should fail the entire delivery batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from rowtide.operators.conform import conform, validate
from rowtide.operators.skew import lookup_join
from rowtide.sinks.parquet import KeyedTable, Table
from rowtide.sinks.store import Store
from rowtide.sinks.target import POSITION_SCHEMA
from rowtide.sources.envelope import MALFORMED_REASONS, decode, filter_rejected
from rowtide.sources.registry import Source, is_from, tag_source
from rowtide.tables import DB_ID, LINE_ORDER, TableSpec
from rowtide.workspace import staged

_FAILURE_SCHEMA = {
    "batch_id": "bigint",
    "bad_lines": "bigint",
    "line_id": "bigint",
    "reason": "string",
}


class DeliveryTable:
    """A table that atomically applies each delivery batch (the records sharing a ``batch_id``).

    A batch fails if it contains an invalid record for this table or any malformed record, which
    could belong to this table. A failed batch is skipped entirely and the failure is recorded.
    """

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, sources: Sequence[Source]
    ):
        self._spec = spec
        self._sources = sources
        self._store = Store(spark, root)
        schema = {**spec.target_schema, **POSITION_SCHEMA, "batch_id": "bigint"}
        self._rows = KeyedTable(self._store, "rows", schema, spec.row_id, LINE_ORDER)
        self._failures = Table(self._store, "failures", _FAILURE_SCHEMA)

    def write(self, raw_df: DataFrame) -> None:
        """Upsert the valid batches in ``raw_df`` and record the failed ones in a single commit."""
        spec = self._spec
        validated_df = validate(decode(raw_df, spec.columns), [spec]).drop("payload")
        is_relevant = is_from(self._sources, spec.name) | col("reason").isin(
            *MALFORMED_REASONS
        )
        with staged(validated_df.where(is_relevant)) as staged_df, self._store.commit():
            failed_batches = self._failures.add(
                _summarize_batch_failures(staged_df)
            ).select("batch_id")
            tagged_df = tag_source(staged_df, self._sources)
            changes = conform(tagged_df, spec, [DB_ID, *POSITION_SCHEMA, "batch_id"])
            self._rows.add(lookup_join(changes, failed_batches, ["batch_id"], "anti"))

    def read(self) -> DataFrame:
        """Return the current rows with their source log position and ``batch_id``."""
        return self._rows.read()

    def failures(self) -> DataFrame:
        """Return each failed batch with its rejected record count and first rejection."""
        return self._failures.read()


def _summarize_batch_failures(validated_df: DataFrame) -> DataFrame:
    return (
        filter_rejected(validated_df)
        .groupBy("batch_id")
        .agg(
            count("*").alias("bad_lines"),
            F.min("line_id").alias("line_id"),
            min_by("reason", "line_id").alias("reason"),
        )
    )
