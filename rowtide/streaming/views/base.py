"""Shared components of materialized views: batch commits, result tables and state tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rowtide.functions.sql import Schema
from rowtide.sinks.parquet import KeyedTable
from rowtide.sinks.store import Batch, Store
from rowtide.streaming.job import StreamJob
from rowtide.tables import DB_ID, LOG_ORDER, TableSpec
from rowtide.workspace import scratch_scope


class MaterializedView(ABC):
    """A result stored under ``root``, together with its state and streaming checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, f"{root}/tables")
        self._progress = f"{root}/progress"

    def job(self, stream: DataFrame) -> StreamJob:
        """Create the streaming job that writes ``stream`` to this view."""
        return StreamJob(type(self).__name__, stream, self.write, self._progress)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data added to ``stream`` since the last run and return the result."""
        self.job(stream).drain()
        return self.read()

    def write(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Update state and result in one commit, skipping empty or already committed batches."""
        if not self.store.has_applied(batch) and not rows.isEmpty():
            with scratch_scope(), self.store.commit(batch):
                self.update(rows)

    @abstractmethod
    def update(self, rows: DataFrame) -> None:
        """Apply a batch to the view's tables within the open commit."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last commit."""


class ResultTable:
    """Derived rows, unique on ``keys``, that later commits may upsert or delete."""

    def __init__(
        self,
        store: Store,
        name: str,
        schema: Schema,
        keys: Sequence[str],
        sorted_by: Sequence[str] = (),
    ):
        meta = {"revision": "bigint", "stands": "boolean"}
        self._columns = list(schema)
        self._rows = KeyedTable(
            store, name, {**schema, **meta}, keys, [*meta], (), sorted_by
        )

    def read(self) -> DataFrame:
        return self._standing(self._rows.read())

    def lookup(self, lookup_keys: DataFrame, since: str | None = None) -> DataFrame:
        return self._standing(self._rows.lookup(lookup_keys, since))

    def restate(self, rows: DataFrame, stands: Column | None = None) -> None:
        """Upsert ``rows`` by key, writing tombstones where ``stands`` is not true."""
        meta = {
            "revision": lit(self._rows.store.state.version).cast("bigint"),
            "stands": lit(True) if stands is None else stands,
        }
        self._rows.add(rows.withColumns(meta))

    def swap(self, old: DataFrame, new: DataFrame) -> None:
        """Delete the ``old`` rows and upsert the ``new`` ones. A key in both keeps its new row."""
        changes = new.withColumn("is_new", lit(True)).unionByName(
            old.select(*self._rows.keys, lit(False).alias("is_new")),
            allowMissingColumns=True,
        )
        self.restate(changes, stands=col("is_new"))

    def _standing(self, rows: DataFrame) -> DataFrame:
        return rows.where("stands").select(*self._columns)


def row_state_table(
    store: Store, spec: TableSpec, columns: Sequence[str]
) -> KeyedTable:
    """Return a state table with the latest log position and ``columns`` of each source row."""
    schema = {
        name: spec.change_schema[name] for name in (*spec.row_id, *LOG_ORDER, *columns)
    }
    return KeyedTable(
        store, spec.name, schema, spec.row_id, LOG_ORDER, sorted_by=[DB_ID, spec.key]
    )
