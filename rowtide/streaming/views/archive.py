"""Deduplicate an at-least-once feed so that each change is stored exactly once."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.sql import Schema
from rowtide.operators.pruning import near
from rowtide.sinks.parquet import Table
from rowtide.sinks.store import Store
from rowtide.streaming.views.base import MaterializedView
from rowtide.tables import CHANGE_ID, TableSpec


class DeduplicatedChanges(Table):
    """A table of unique change rows that also serves as its own deduplication state.

    The table is sorted by log position, so a batch is checked only against the pages near its own
    positions, regardless of the table's age or how late a duplicate arrives.
    """

    def __init__(self, store: Store, name: str, schema: Schema):
        super().__init__(store, name, schema, sorted_by=CHANGE_ID)

    def add_unseen(self, changes: DataFrame) -> DataFrame:
        """Append and return the distinct changes that are not already stored."""
        ids = changes.select(*CHANGE_ID)
        existing = near(self.read(), ids, "seq").join(ids, list(CHANGE_ID), "semi")
        return self.add(changes.distinct().join(existing, list(CHANGE_ID), "anti"))


class ChangeArchive(MaterializedView):
    """An append-only archive of one table's typed changes."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        super().__init__(spark, root)
        self._changes = DeduplicatedChanges(self.store, spec.name, spec.change_schema)

    def update(self, rows: DataFrame) -> None:
        self._changes.add_unseen(rows)

    def read(self) -> DataFrame:
        return self._changes.read()
