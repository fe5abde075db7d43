"""Atomic multi-table publishing that gives readers a consistent snapshot across tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from rowtide.operators.skew import lookup_join
from rowtide.sinks.parquet import KeyedTable, Table
from rowtide.sinks.store import Store
from rowtide.tables import CHANGE_HEADER, DB_ID, LOG_ORDER, TableSpec


class AlignedTableSet:
    """A set of tables aligned to a common cutoff log position for each database.

    The cutoff is the highest position that every table's feed has reached. Later changes are
    buffered until another run advances it. Deleted rows are retained with their last values. For
    consistent reads during a concurrent commit, open the tables inside ``store.pinned()``.
    """

    def __init__(self, spark: SparkSession, root: str, specs: Sequence[TableSpec]):
        self.store = Store(spark, root)
        self._specs = specs
        high_watermark_schema = {
            "table_name": "string",
            DB_ID: "bigint",
            "seq": "bigint",
        }
        self._heads = Table(self.store, "heads", high_watermark_schema)
        self._cuts = Table(self.store, "cuts", {DB_ID: "bigint", "cut_seq": "bigint"})

    def publish(
        self, changes: Mapping[str, DataFrame], seeds: Mapping[str, str]
    ) -> None:
        """Ingest each table's new or redelivered ``changes`` and advance all tables in one commit.

        The first run initializes each table from its Parquet path in ``seeds``, if there is one.
        """
        with self.store.commit() as commit:
            cutoffs = self._advance(changes)
            for spec in self._specs:
                target_table, buffer_table = self._rows(spec), self._held(spec)
                if commit.version == 0 and spec.name in seeds:
                    target_table.adopt(seeds[spec.name], spec.target_schema)
                pending = lookup_join(
                    buffer_table.read().unionByName(changes[spec.name]),
                    cutoffs,
                    [DB_ID],
                )
                target_table.add(pending.where("seq <= cut_seq"))
                buffer_table.replace(
                    pending.where("cut_seq IS NULL OR seq > cut_seq").distinct()
                )

    def read(self, spec: TableSpec) -> DataFrame:
        """Return a table's rows with their last applied ``seq`` and ``sub``, null for seed rows."""
        return self._rows(spec).read()

    def held(self, spec: TableSpec) -> DataFrame:
        return self._held(spec).read()

    def cuts(self) -> DataFrame:
        """Return each database's ``cut_seq``, which is null until every feed has data from it."""
        return self._cuts.read()

    def _advance(self, changes: Mapping[str, DataFrame]) -> DataFrame:
        positions = (
            changes[spec.name].select(lit(spec.name), DB_ID, "seq")
            for spec in self._specs
        )
        all_positions = reduce(DataFrame.union, positions, self._heads.read())
        max_positions = all_positions.groupBy("table_name", DB_ID).agg(
            F.max("seq").alias("seq")
        )
        high_watermarks = self._heads.replace(max_positions)
        cutoff = when(count("*") == len(self._specs), F.min("seq"))
        return self._cuts.replace(
            high_watermarks.groupBy(DB_ID).agg(cutoff.alias("cut_seq"))
        )

    def _rows(self, spec: TableSpec) -> KeyedTable:
        schema = spec.target_schema | {name: CHANGE_HEADER[name] for name in LOG_ORDER}
        return KeyedTable(
            self.store, f"rows-{spec.name}", schema, spec.row_id, LOG_ORDER
        )

    def _held(self, spec: TableSpec) -> Table:
        return Table(self.store, f"held-{spec.name}", spec.change_schema)
