"""Stored counts and monetary totals that are updated incrementally instead of recomputed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from rowtide.functions.payments import TOTAL_TYPE
from rowtide.functions.sql import Schema
from rowtide.sinks.parquet import Table
from rowtide.sinks.store import Store


class AggregateTable(Table):
    """A table of row counts (``count_column``) and amount sums (``totals``) per group.

    Deltas are appended, then summed on read or compaction. Groups whose measures are all zero are
    dropped. Null grouping keys form their own groups.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        group_schema: Schema,
        count_column: str,
        totals: Mapping[str, str],
    ):
        self._group = list(group_schema)
        self._figures = {count_column: "bigint", **dict.fromkeys(totals, TOTAL_TYPE)}
        self._addends = {count_column: "1", **totals}
        super().__init__(store, name, {**group_schema, **self._figures})

    def read(self) -> DataFrame:
        return self._reduce(super().read())

    def correct(self, signed_df: DataFrame) -> DataFrame:
        """Add rows with ``sign`` 1, retract rows with ``sign`` -1, and return the net deltas."""
        delta_exprs = (
            f"sign * {addend} AS {name}" for name, addend in self._addends.items()
        )
        return self.add(signed_df.selectExpr(*self._group, *delta_exprs))

    def _reduce(self, df: DataFrame) -> DataFrame:
        sums = (
            coalesce(F.sum(name), lit(0)).cast(dtype).alias(name)
            for name, dtype in self._figures.items()
        )
        any_nonzero = " OR ".join(f"{name} != 0" for name in self._figures)
        return df.groupBy(*self._group).agg(*sums).where(any_nonzero)

    def _gather(self, df: DataFrame) -> DataFrame:
        return self._reduce(df)
