"""Access to the payment service's feeds and warehouse tables, stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.sql import Schema, to_ddl
from rowtide.operators.merge import DeleteMode
from rowtide.operators.skew import spread
from rowtide.sinks.target import ParquetTarget
from rowtide.sources.feeds import LINE_SCHEMA, ParquetFeed
from rowtide.sources.registry import REGISTRY_SCHEMA, Source, load_sources
from rowtide.tables import TRANSACTION, TableSpec
from rowtide.workspace import create_scratch_dir

MAIN_DB = "pay_core"
"""The database that the single-source jobs replicate."""

_CHANGE_LOGS = {
    "transaction": "transaction_changes",
    "api_logs": "api_log_changes",
    "chargeback": "chargeback_changes",
    "refund_requests": "refund_changes",
}


@dataclass(frozen=True)
class Dataset:
    """Reads the tables under ``root`` with their declared schemas."""

    spark: SparkSession
    root: str

    def line_feed(self) -> ParquetFeed:
        """Return the raw CDC feed, with undecoded lines from all databases and tables."""
        return ParquetFeed(self._path("change_lines"), LINE_SCHEMA)

    def change_feed(self, spec: TableSpec) -> ParquetFeed:
        """Return a table's change feed from the databases that deliver typed rows."""
        return ParquetFeed(self._path(_CHANGE_LOGS[spec.name]), spec.change_schema)

    def lines(self) -> DataFrame:
        """Read all of :meth:`line_feed`, partitioned for parallel decoding."""
        return spread(self.line_feed().read(self.spark), by="line_id")

    def changes(self, spec: TableSpec) -> DataFrame:
        return self.change_feed(spec).read(self.spark)

    def warehouse_path(self, spec: TableSpec) -> str:
        return self._path(f"wh_{spec.name}")

    def warehouse(self, spec: TableSpec) -> DataFrame:
        """Read a warehouse table's initial snapshot, before any feed changes are applied."""
        return self._read(f"wh_{spec.name}", spec.target_schema)

    def replica(
        self,
        spec: TableSpec,
        target_dir: str | None = None,
        delete_mode: DeleteMode = DeleteMode.KEEP,
    ) -> ParquetTarget:
        """Return the target in ``target_dir`` or a scratch dir, seeded from the warehouse if new."""
        target_dir = target_dir or create_scratch_dir(self.spark, spec.name)
        return ParquetTarget(
            self.spark, target_dir, spec, delete_mode, seed=self.warehouse_path(spec)
        )

    def payment_export(self) -> DataFrame:
        """Read the full payment export for the databases that have a ``dump_seq``."""
        return self._read("transaction_dump", TRANSACTION.target_schema)

    def sources(self) -> list[Source]:
        """Load the registered source databases."""
        return load_sources(self._read("source_dbs", REGISTRY_SCHEMA))

    def main_source(self) -> list[Source]:
        """Return :meth:`sources` filtered to the main database."""
        return [source for source in self.sources() if source.db == MAIN_DB]

    def _read(self, name: str, schema: Schema) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{str(self.root).rstrip('/')}/{name}.parquet"
