"""SCD Type 2 history of selected columns, with support for late-arriving changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rowtide.functions.sql import struct_of
from rowtide.operators.merge import latest_per_key
from rowtide.operators.timeline import SkewAwareWindow, next_row, previous_row
from rowtide.sinks.parquet import KeyedTable
from rowtide.streaming.views.base import ResultTable, MaterializedView
from rowtide.tables import DB_ID, LOG_ORDER, NEW, TableSpec
from rowtide.workspace import materialize


class PeriodHistory(MaterializedView):
    """Validity periods during which each row's ``tracked`` columns were unchanged.

    Every change to a key is stored, since a late arrival can turn a no-op change into the start of
    a period. A batch reads a key's stored changes only from its earliest incoming change onward,
    and takes the prior state from the period in effect at that point. Periods are keyed by their
    end position, so earlier periods are skipped too.
    """

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, tracked: Sequence[str]
    ):
        super().__init__(spark, root)
        self._keys = spec.row_id
        self._tracked = tracked
        self.columns = [*self._keys, *LOG_ORDER, "committed_at", *tracked]
        types = spec.change_schema
        step_schema = {name: types[name] for name in self.columns}
        period_schema = {
            **{name: types[name] for name in self._keys},
            **dict.fromkeys(["from_seq", "to_seq", "until"], "bigint"),
            **{name: types[name] for name in tracked},
            **dict.fromkeys(["valid_from", "valid_to"], "timestamp_ntz"),
        }
        sort_keys = [DB_ID, spec.key]
        self._steps = KeyedTable(
            self.store,
            "steps",
            step_schema,
            [*self._keys, "seq"],
            ["sub"],
            sorted_by=[*sort_keys, "seq"],
        )
        self._periods = ResultTable(
            self.store,
            "periods",
            period_schema,
            [*self._keys, "until"],
            sorted_by=[*sort_keys, "until"],
        )

    def update(self, rows: DataFrame) -> None:
        min_seqs = (
            self._steps.add(rows).groupBy(*self._keys).agg(F.min("seq").alias("seq"))
        )
        lower_bounds = min_seqs.selectExpr(
            *self._keys, "nvl(try_subtract(seq, 1), seq) AS until"
        )
        stale_periods = materialize(self._periods.lookup(lower_bounds, since="until"))
        change_exprs = [
            "from_seq AS seq",
            f"{NEW} AS sub",
            "valid_from AS committed_at",
        ]
        period_starts = stale_periods.selectExpr(
            *self._keys, *change_exprs, *self._tracked
        )
        changes = self._steps.search(min_seqs, since="seq").unionByName(period_starts)
        deduplicated = materialize(
            latest_per_key(changes, [*self._keys, "seq"], ["sub"])
        )
        self._periods.swap(stale_periods, self._periods_of(deduplicated))

    def read(self) -> DataFrame:
        return self._periods.read().drop("until")

    def _periods_of(self, changes: DataFrame) -> DataFrame:
        """Build periods from state transitions. State is the tracked values, or null if deleted."""
        window = SkewAwareWindow(changes, self._keys, ["seq"])
        states = changes.withColumn(
            "state", when(col("sub") == NEW, struct_of(self._tracked))
        )
        transitions = window.annotate(states, previous=previous_row("state")).where(
            "NOT state <=> previous.state"
        )
        return (
            window.annotate(transitions, successor=next_row("seq", "committed_at"))
            .where("state IS NOT NULL")
            .selectExpr(
                *self._keys,
                "state.*",
                "seq AS from_seq",
                "successor.seq AS to_seq",
                f"coalesce(successor.seq - 1, {2**63 - 1}L) AS until",
                "committed_at AS valid_from",
                "successor.committed_at AS valid_to",
            )
        )
