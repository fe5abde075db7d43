"""Incremental join of refunds to their payments, maintained as both tables change."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.sql import struct_of
from rowtide.operators.merge import is_present
from rowtide.operators.skew import lookup_join
from rowtide.sinks.parquet import KeyedTable
from rowtide.streaming.views.base import ResultTable, MaterializedView, row_state_table
from rowtide.tables import DB_ID, REFUND_REQUESTS, TRANSACTION
from rowtide.workspace import materialize

_JOINED_SCHEMA = {
    "id": "bigint",
    DB_ID: "bigint",
    "transactionId": "bigint",
    "refund_status": "int",
    "refund_amount": "decimal(11,2)",
    "payment_found": "boolean",
    "payment_status": "int",
    "payment_amount": "decimal(11,2)",
    "merchantID": "bigint",
}
_JOIN_KEYS = ["transactionId", DB_ID]


class RefundsWithPayments(MaterializedView):
    """One row per current refund, left-joined to its payment.

    Spark's stream-stream join is append-only, so this view stores the latest state of both sides,
    and each batch rejoins only the refunds that changed or whose payment changed. The latter are
    found in an index of all current and past refund-to-payment links. A stale link only causes a
    redundant rejoin.
    """

    def __init__(
        self, spark: SparkSession, root: str, refund_seed: str, payment_seed: str
    ):
        super().__init__(spark, root)
        value_cols = ["status", "amount"]
        self._refunds = row_state_table(
            self.store, REFUND_REQUESTS, ["transactionId", *value_cols]
        )
        self._payments = row_state_table(
            self.store, TRANSACTION, ["merchantID", *value_cols]
        )
        link_schema = {
            name: self._refunds.schema[name] for name in (*_JOIN_KEYS, "id", "seq")
        }
        self._links = KeyedTable(
            self.store,
            "links",
            link_schema,
            [*_JOIN_KEYS, "id"],
            ["seq"],
            sorted_by=[*_JOIN_KEYS[::-1], "id"],
        )
        self._joined = ResultTable(
            self.store, "joined", _JOINED_SCHEMA, REFUND_REQUESTS.row_id
        )
        self.refund_columns = list(self._refunds.schema)
        self.payment_columns = list(self._payments.schema)
        if self.store.state.version == 0:
            with self.store.commit():
                self._refunds.load(refund_seed, REFUND_REQUESTS.target_schema)
                self._links.load(refund_seed, REFUND_REQUESTS.target_schema)
                self._payments.load(payment_seed, TRANSACTION.target_schema)
                self._rejoin(self._refunds.read(), self._payments.read())

    def interleave(
        self, refund_changes: DataFrame, payment_changes: DataFrame
    ) -> DataFrame:
        """Union both inputs so that they share a single checkpoint and a single commit."""
        refunds = refund_changes.select(struct_of(self.refund_columns).alias("refund"))
        payments = payment_changes.select(
            struct_of(self.payment_columns).alias("payment")
        )
        return refunds.unionByName(payments, allowMissingColumns=True)

    def update(self, rows: DataFrame) -> None:
        refund_key = REFUND_REQUESTS.row_id
        refunds = self._refunds.add(rows.where("refund IS NOT NULL").select("refund.*"))
        payments = self._payments.add(
            rows.where("payment IS NOT NULL").select("payment.*")
        )
        linked_refunds = self._links.search(
            _prepare_payments_for_join(payments).select(*_JOIN_KEYS)
        )
        self._links.add(refunds.where("transactionId IS NOT NULL"))
        affected_keys = refunds.select(*refund_key).union(
            linked_refunds.select(*refund_key)
        )
        affected_refunds = materialize(self._refunds.lookup(affected_keys.distinct()))
        payment_keys = (
            affected_refunds.select(*_JOIN_KEYS).distinct().toDF(*TRANSACTION.row_id)
        )
        self._rejoin(affected_refunds, self._payments.lookup(payment_keys))

    def read(self) -> DataFrame:
        return self._joined.read()

    def _rejoin(self, refunds: DataFrame, payments: DataFrame) -> None:
        joined = lookup_join(
            refunds,
            _prepare_payments_for_join(payments.where(is_present())),
            _JOIN_KEYS,
        ).selectExpr(
            "*",
            "status AS refund_status",
            "amount AS refund_amount",
            "payment IS NOT NULL AS payment_found",
            "payment.status AS payment_status",
            "payment.amount AS payment_amount",
            "payment.merchantID",
        )
        self._joined.restate(joined, stands=is_present())


def _prepare_payments_for_join(payments: DataFrame) -> DataFrame:
    return payments.selectExpr(
        "transactionID AS transactionId",
        DB_ID,
        "struct(status, amount, merchantID) AS payment",
    )
