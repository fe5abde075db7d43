"""Alerts on payments that do not reach a terminal status in time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, least, lit

from rowtide.functions.clock import epoch_micros
from rowtide.functions.payments import FAILED, PAID
from rowtide.operators.merge import latest_per_key
from rowtide.operators.skew import lookup_join
from rowtide.sinks.parquet import Table
from rowtide.streaming.views.base import ResultTable, MaterializedView
from rowtide.tables import CHANGE_HEADER, DB_ID, NEW, TRANSACTION
from rowtide.workspace import materialize

_KEY_SCHEMA = {"transactionID": "bigint", DB_ID: "bigint"}
_START_SCHEMA = {**_KEY_SCHEMA, "merchantID": "bigint", "started_at": "timestamp_ntz"}
_FINISH_SCHEMA = {"finished_at": "timestamp_ntz"}


class StuckPayments(MaterializedView):
    """New payments that are neither paid nor failed within ``timeout`` of their first insert.

    Stores each payment's start time and earliest finish time. Alerts are evaluated on read, by
    comparing the deadline with the feed's clock (its latest commit time). Advancing the clock thus
    rewrites no rows, and a late-arriving finish event retracts the alert. All finish events are
    also logged, but are reread only when a payment's first insert arrives or is superseded by an
    earlier one.
    """

    columns = (*CHANGE_HEADER, "transactionID", "merchantID", "status")

    def __init__(self, spark: SparkSession, root: str, timeout: timedelta):
        super().__init__(spark, root)
        keys = TRANSACTION.row_id
        sort_keys = [DB_ID, TRANSACTION.key]
        self._deadline = col("started_at") + timeout
        payments_schema = {**_START_SCHEMA, **_FINISH_SCHEMA, "start_seq": "bigint"}
        self._payments = ResultTable(
            self.store, "payments", payments_schema, keys, sort_keys
        )
        finishes_schema = {**_KEY_SCHEMA, "seq": "bigint", **_FINISH_SCHEMA}
        self._finishes = Table(
            self.store, "finishes", finishes_schema, [*sort_keys, "seq"]
        )

    def update(self, rows: DataFrame) -> None:
        keys = TRANSACTION.row_id
        is_insert = "row_kind = '+I'"
        is_finish = f"sub = {NEW} AND status IN ({PAID}, {FAILED})"
        inserts = rows.where(is_insert).selectExpr(
            *keys,
            "merchantID",
            "committed_at AS started_at",
            "seq AS start_seq",
            "false AS known",
        )
        new_finishes = rows.where(is_finish).selectExpr(
            *keys, "seq", "committed_at AS finished_at"
        )
        affected_keys = (
            rows.where(f"{is_insert} OR {is_finish}").select(*keys).distinct()
        )
        existing = self._payments.lookup(affected_keys).withColumn("known", lit(True))
        starts = existing.unionByName(inserts, allowMissingColumns=True)
        ranked = starts.withColumn("earliness", bitwise_not("start_seq"))
        first_starts = materialize(latest_per_key(ranked, keys, ["earliness", "known"]))

        new_starts = first_starts.where("NOT known").selectExpr(
            *keys, "start_seq AS seq"
        )
        finishes = new_finishes.unionByName(
            self._finishes.search(new_starts, since="seq")
        )
        first_finishes = (
            lookup_join(
                finishes, first_starts.select(*keys, "start_seq"), keys, "inner"
            )
            .where("seq >= start_seq")
            .groupBy(*keys)
            .agg(F.min("finished_at").alias("soonest"))
        )
        joined = first_starts.join(first_finishes, keys, "left")
        self._payments.restate(
            joined.withColumn("finished_at", least("finished_at", "soonest"))
        )
        self._finishes.add(new_finishes.distinct())
        self._advance_clock(rows)

    def read(self) -> DataFrame:
        clock = lit(self.store.state.notes.get("clock"))
        payments = self._payments.read().withColumn("deadline", self._deadline)
        overdue = payments.where("finished_at IS NULL OR finished_at > deadline")
        return overdue.where(epoch_micros("deadline") <= clock).drop(
            "deadline", "start_seq"
        )

    def _advance_clock(self, rows: DataFrame) -> None:
        metadata = self.store.state.notes
        max_commit_micros = rows.agg(epoch_micros("max(committed_at)")).first()[0]
        metadata["clock"] = max(
            max_commit_micros, metadata.get("clock", max_commit_micros)
        )
