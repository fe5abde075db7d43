"""A large date-partitioned table whose upserts rewrite only the affected partitions."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import to_date

from rowtide.operators.merge import latest_per_key, upsert
from rowtide.operators.pruning import semi_join_changed
from rowtide.operators.skew import repartition_for_write
from rowtide.sinks.store import Part, Store
from rowtide.tables import TableSpec
from rowtide.workspace import materialize

Day = date | None

_TABLE = "days"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DayPartitionedTable:
    """A warehouse table partitioned as ``<day_column>=<date>`` by the date of ``time_column``.

    An upsert replaces all affected partitions in one commit, so a row that moves between partitions
    is never duplicated or missing. An in-place partition overwrite cannot guarantee this.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        time_column: str,
        day_column: str,
    ):
        self.path = f"{root}/{_TABLE}"
        self._store = Store(spark, root)
        self._spec = spec
        self._time_column = time_column
        self._day_column = day_column

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (all by default), with the partition column last."""
        parts = [
            part for day, part in self._parts().items() if days is None or day in days
        ]
        return self._store.scan(parts, self._spec.target_schema).select(
            "*", self._day()
        )

    def load(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._rewrite(self._parts(), df)

    def upsert(self, changes: DataFrame) -> set[Day]:
        """Upsert the latest change per key and return those keys' old and new partition dates.

        Finding the affected partitions scans only the table's key and time columns. The collected
        result is bounded by the number of calendar days.
        """
        keys = self._spec.row_id
        latest_changes = materialize(
            latest_per_key(changes, keys).select(*self._spec.target_schema)
        )
        old_days = semi_join_changed(self.read(), latest_changes, keys).select(
            self._day_column
        )
        days = {
            row[0]
            for row in old_days.union(latest_changes.select(self._day()))
            .distinct()
            .collect()
        }
        if days:
            self._rewrite(
                days,
                upsert(self.read(days).drop(self._day_column), latest_changes, keys),
            )
        return days

    def sweep(self) -> None:
        """Delete replaced partitions written by this instance. Call only once readers are done."""
        self._store.sweep(retention=timedelta(0))

    def _rewrite(self, days: Collection[Day], df: DataFrame) -> None:
        """Replace the partitions for ``days`` with ``df``."""
        output_df = df.select(*self._spec.target_schema, self._day())
        output_df = repartition_for_write(output_df, self._day_column, self._spec.key)
        with self._store.commit() as commit:
            commit.tables[_TABLE] = [
                part for day, part in self._parts().items() if day not in days
            ]
            self._store.write(_TABLE, output_df, split_by=self._day_column)

    def _parts(self) -> dict[Day, Part]:
        return {
            _parse_partition_date(part): part
            for part in self._store.state.tables.get(_TABLE, [])
        }

    def _day(self) -> Column:
        return to_date(self._time_column).alias(self._day_column)


def _parse_partition_date(part: Part) -> Day:
    partition_value = part.path.rpartition("=")[2]
    return (
        None
        if partition_value == _NULL_PARTITION
        else date.fromisoformat(partition_value)
    )
