"""Append tables and keyed upsert tables backed by a :class:`~rowtide.sinks.store.Store`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtide.files import Location
from rowtide.functions.sql import Schema, quote_identifier
from rowtide.operators.merge import latest_per_key
from rowtide.operators.pruning import semi_join_changed, near, anti_join_changed
from rowtide.operators.skew import lookup_join
from rowtide.sinks.store import Part, Store
from rowtide.workspace import create_scratch_dir

MAX_PARTS = 16
"""Part count above which a table is compacted, to bound read amplification."""

PAGE_ROWS = 128
"""Rows per Parquet page in sorted tables. Kept small because a lookup reads at least one page."""


class Table:
    """A table that stores rows in appended parts. Mutating methods require an open commit.

    Set ``sorted_by`` to the lookup columns if the table is used for lookups.
    """

    def __init__(
        self, store: Store, name: str, schema: Schema, sorted_by: Sequence[str] = ()
    ):
        self.store = store
        self.name = name
        self.schema = schema
        self.sorted_by = sorted_by

    @property
    def parts(self) -> list[Part]:
        """The table's parts, oldest first."""
        return self.store.state.tables.setdefault(self.name, [])

    def read(self) -> DataFrame:
        return self._stored()

    def search(self, keys_df: DataFrame, since: str | None = None) -> DataFrame:
        """Return all stored rows matching ``keys_df``, including superseded versions.

        Rows in ``keys_df`` must be distinct. The column named by ``since`` is an inclusive lower
        bound rather than a join key.
        """
        keys = [name for name in keys_df.columns if name != since]
        candidates = near(self._stored(), keys_df, keys[0], since)
        if since is None:
            return lookup_join(candidates, keys_df, keys, "semi")
        joined_df = lookup_join(
            candidates, keys_df.withColumnRenamed(since, "_since"), keys, "inner"
        )
        return joined_df.where(f"{quote_identifier(since)} >= _since").drop("_since")

    def adopt(self, path: str, schema: Schema) -> None:
        """Initialize from an existing Parquet table, which is read in place and never modified."""
        location = Location(self.store.spark, path)
        self.parts[:] = [Part(location.qualified(), schema, location.size())]

    def load(self, path: str, schema: Schema) -> None:
        """Initialize with a sorted copy of a Parquet table, projected to this table's columns."""
        self.adopt(path, schema)
        df = self._stored()
        self.clear()
        self._write(df.repartitionByRange(*self.sorted_by))

    def add(self, df: DataFrame) -> DataFrame:
        """Append ``df`` as a new part, regardless of table size, and return the written rows."""
        new_parts = self._write(
            self._reduce(df.select(*map(quote_identifier, self.schema)))
        )
        if len(self.parts) > MAX_PARTS:
            self.compact(_count_parts_to_compact(self.parts))
        return self.store.scan(new_parts, self.schema)

    def clear(self) -> None:
        self.parts.clear()

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.clear()
        return self.add(df)

    def compact(self, num_parts: int | None = None) -> None:
        """Compact the latest ``num_parts`` parts (all by default) into one."""
        start = -num_parts if num_parts else 0
        df = self.store.scan(self.parts[start:], self.schema)
        del self.parts[start:]
        if self.sorted_by:
            self._write(self._reduce(df).repartitionByRange(*self.sorted_by))
        else:
            self._write(self._gather(df))

    def _write(self, df: DataFrame) -> list[Part]:
        if not self.sorted_by:
            return self.store.write(self.name, df)
        sorted_df = df.sortWithinPartitions(*self.sorted_by)
        return self.store.write(self.name, sorted_df, page_rows=PAGE_ROWS)

    def _stored(self) -> DataFrame:
        return self.store.scan(self.parts, self.schema)

    def _reduce(self, df: DataFrame) -> DataFrame:
        """Return the rows to store. Subclasses override this to deduplicate or aggregate."""
        return df

    def _gather(self, df: DataFrame) -> DataFrame:
        """Rebalance the rows being compacted to produce reasonably sized files."""
        return df.hint("rebalance")


class KeyedTable(Table):
    """A merge-on-read table that exposes the latest row per key according to ``order``.

    Each write is deduplicated by key, and reads merge versions across parts. A stale row never
    overrides a newer one, regardless of arrival order, and a replayed row changes nothing.
    ``counters`` columns are summed. Keys must not be null.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: Schema,
        keys: Sequence[str],
        order: Sequence[str],
        counters: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
    ):
        super().__init__(store, name, schema, sorted_by)
        self.keys = list(keys)
        self.order = order
        self.counters = counters

    def read(self) -> DataFrame:
        """Read the table, merging only changed keys from the base (oldest and largest) part."""
        parts = self.parts
        base_df = self.store.scan(parts[:1], self.schema)
        if len(parts) <= 1:
            return base_df
        delta_df = self.store.scan(parts[1:], self.schema)
        unchanged_df = anti_join_changed(base_df, delta_df, self.keys)
        # A seed table has no log positions, so any later row with the same key supersedes its row.
        if self.order[0] in parts[0].schema:
            delta_df = self._reduce(
                delta_df.union(semi_join_changed(base_df, delta_df, self.keys))
            )
        elif len(parts) > 2:
            delta_df = self._reduce(delta_df)
        return unchanged_df.union(delta_df)

    def lookup(self, keys_df: DataFrame, since: str | None = None) -> DataFrame:
        """Return the latest row per key from a :meth:`search` on a full or partial key."""
        if since is not None or set(keys_df.columns) < set(self.keys):
            return self._reduce(self.search(keys_df, since))
        # Full keys are unique within each part, so hot key detection is unnecessary.
        candidates = near(self._stored(), keys_df, self.keys[0])
        return self._reduce(candidates.join(keys_df, self.keys, "semi"))

    def _reduce(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.order, self.counters)

    def _gather(self, df: DataFrame) -> DataFrame:
        return self._reduce(df)


def publish(df: DataFrame, target: str | None = None) -> DataFrame:
    """Atomically overwrite the table at ``target`` with ``df`` and return the written rows.

    The previous version remains readable until the write commits, and ``df`` may be derived from
    it. If ``target`` is omitted, the table is written to a scratch directory.
    """
    spark = df.sparkSession
    store = Store(spark, target or create_scratch_dir(spark, "table"))
    schema = dict(df.dtypes)
    with store.commit() as commit:
        commit.notes["schema"] = schema
        return Table(store, "rows", schema).replace(df)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest version that :func:`publish` wrote to ``target``."""
    store = Store(spark, target)
    if "schema" not in store.state.notes:
        raise FileNotFoundError(f"nothing has been published to {target}")
    return Table(store, "rows", store.state.notes["schema"]).read()


def _count_parts_to_compact(parts: Sequence[Part]) -> int:
    """Return how many of the latest parts to merge, using size-tiered compaction.

    An older part is included only if it is no larger than the selected parts combined. This limits
    write amplification: a row is rewritten fewer than ten times in a million batches, and a few
    small batches never trigger a rewrite of a large table.
    """
    count = MAX_PARTS // 4
    total_size = sum(part.size for part in parts[-(MAX_PARTS // 4) :])
    while count < len(parts) and parts[-count - 1].size <= total_size:
        count += 1
        total_size += parts[-count].size
    return count
