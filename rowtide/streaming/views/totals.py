"""Paid totals per merchant, updated incrementally as payments change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import first, lit, max_by

from rowtide.functions.payments import is_paid
from rowtide.functions.sql import struct_of
from rowtide.operators.merge import is_present
from rowtide.sinks.summary import AggregateTable
from rowtide.streaming.views.base import MaterializedView, row_state_table
from rowtide.tables import LOG_ORDER, TRANSACTION

_GROUP_SCHEMA = {"merchantID": "bigint", "currency": "string"}
_TOTAL_COLUMNS = {"paid_amount": "amount", "fee_amount": "feeAmount"}


class MerchantTotals(MaterializedView):
    """Count, amount and fees of the paid payments per merchant and currency.

    A payment's previous contribution is retracted using its stored state. The before image is
    unreliable for this, because the change that produced it may be lost or arrive late.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str):
        super().__init__(spark, root)
        value_cols = [*_GROUP_SCHEMA, "status", *_TOTAL_COLUMNS.values()]
        self._payments = row_state_table(self.store, TRANSACTION, value_cols)
        self._totals = AggregateTable(
            self.store, "totals", _GROUP_SCHEMA, "paid_count", _TOTAL_COLUMNS
        )
        self.columns = list(self._payments.schema)
        if self.store.state.version == 0:
            with self.store.commit():
                self._payments.load(seed, TRANSACTION.target_schema)
                self._count(self._payments.read().withColumn("sign", lit(1)))

    def update(self, rows: DataFrame) -> None:
        keys = TRANSACTION.row_id
        existing = self._payments.lookup(rows.select(*keys).distinct())
        incoming = self._payments.add(rows)
        state = struct_of(self.columns)
        transitions = (
            existing.withColumn("was", state)
            .unionByName(incoming, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(
                first("was", ignorenulls=True).alias("was"),
                max_by(state, struct_of(LOG_ORDER)).alias("now"),
            )
        )
        deltas = transitions.selectExpr("stack(2, -1, was, 1, now) AS (sign, state)")
        self._count(deltas.select("sign", "state.*"))

    def read(self) -> DataFrame:
        return self._totals.read()

    def _count(self, deltas: DataFrame) -> None:
        self._totals.correct(deltas.where(is_present() & is_paid()))
