"""Replication targets: the interface that streams write to, and its Parquet implementation."""

from dataclasses import asdict
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from rowtide.functions.sql import quote_identifier
from rowtide.operators.evolve import is_evolution_of, diff_schemas
from rowtide.operators.merge import DeleteMode, visible
from rowtide.sinks.parquet import KeyedTable
from rowtide.sinks.store import Batch, Store
from rowtide.tables import LINE_ORDER, LOG_ORDER, TableSpec

POSITION_SCHEMA = {"seq": "bigint", "sub": "int", "line_id": "bigint"}
MIN_BIGINT = -(2**63)


class Target(Protocol):
    """A warehouse table that is unique on the source key and ``dbId``."""

    declared: TableSpec
    """The table spec that the target was opened with."""
    spec: TableSpec
    """The current table spec, after any schema evolution."""

    def write(self, changes: DataFrame, batch: Batch | None = None) -> int:
        """Apply change rows atomically and return the number of rows synced.

        ``changes`` has the declared columns, ``dbId``, ``seq``, ``sub`` and optionally ``line_id``.
        Writes must be idempotent per batch.
        """

    def evolve(self, spec: TableSpec) -> None:
        """Evolve the schema to ``spec`` by adding or widening columns. Reject any other change."""

    def read(self) -> DataFrame:
        """Return the current rows, with the declared columns followed by ``dbId``."""


def with_replication_metadata(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Select each change's target columns and log position, and set ``rows_applied`` to 1."""
    line_id_expr = (
        "line_id" if "line_id" in changes.columns else f"{MIN_BIGINT}L AS line_id"
    )
    columns = map(quote_identifier, spec.target_schema)
    return changes.selectExpr(*columns, *LOG_ORDER, line_id_expr, "1L AS rows_applied")


class ParquetTarget:
    """A :class:`Target` backed by a directory of Parquet files.

    Every key, even a deleted one, is stored with its log position, so changes may arrive out of
    order. ``seed`` is the path of a Parquet table with the same schema that initializes a new
    target. It is not copied and must remain in place until :meth:`compact` has run. An existing
    target retains any previously added columns, and its schema is evolved if ``spec`` is newer.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        deletes: DeleteMode = DeleteMode.KEEP,
        seed: str | None = None,
    ):
        self.declared = spec
        self._store = Store(spark, root)
        self._deletes = deletes
        if stored_spec := self._store.state.notes.get("spec"):
            self.spec = TableSpec(**stored_spec)
            if not is_evolution_of(self.spec, spec):
                self.evolve(spec)
            return
        self.spec = spec
        with self._store.commit() as commit:
            commit.notes["spec"] = asdict(spec)
            if seed is not None:
                self._rows.adopt(seed, spec.target_schema)

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, deletes: DeleteMode = DeleteMode.KEEP
    ) -> Self:
        """Open a target with its stored spec. Deletes are retained, so either delete mode works."""
        if (stored_spec := Store(spark, root).state.notes.get("spec")) is None:
            raise FileNotFoundError(f"there is no target at {root}")
        return cls(spark, root, TableSpec(**stored_spec), deletes)

    def write(self, changes: DataFrame, batch: Batch | None = None) -> int:
        if self._store.has_applied(batch) or not (row_count := changes.count()):
            return 0
        with self._store.commit(batch) as commit:
            self._rows.add(with_replication_metadata(changes, self.spec))
            commit.notes["rows_synced_last"] = row_count
        return row_count

    def evolve(self, spec: TableSpec) -> None:
        """Evolve the schema without a rewrite. Older parts are widened and null-padded on read."""
        if diff_schemas(self.spec, spec):
            with self._store.commit() as commit:
                commit.notes["spec"] = asdict(spec)
            self.spec = spec

    def compact(self) -> None:
        """Compact the target into one self-contained part that can be read without joins."""
        with self._store.commit():
            self._rows.compact()

    def read(self) -> DataFrame:
        return self.read_with_counts().drop("rows_applied")

    def read_with_counts(self) -> DataFrame:
        """Return the current rows with the cumulative number of changes applied to each key."""
        rows_applied = coalesce("rows_applied", lit(0)).alias("rows_applied")
        df = visible(self._rows.read(), self._deletes)
        return df.select(*self.spec.target_schema, rows_applied)

    @property
    def _rows(self) -> KeyedTable:
        schema = {
            **self.spec.target_schema,
            **POSITION_SCHEMA,
            "rows_applied": "bigint",
        }
        return KeyedTable(
            self._store,
            "rows",
            schema,
            self.spec.row_id,
            LINE_ORDER,
            counters=["rows_applied"],
        )
