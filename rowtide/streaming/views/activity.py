"""Sessionized activity views: API call bursts and feed stalls."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead

from rowtide.functions.clock import epoch_micros, seconds_between
from rowtide.functions.payments import SUCCESS_CODE
from rowtide.operators.skew import spread
from rowtide.operators.spells import merge_intervals
from rowtide.sinks.parquet import Table
from rowtide.sources.envelope import decode_well_formed
from rowtide.sources.registry import Source, tag_source
from rowtide.streaming.views.archive import DeduplicatedChanges
from rowtide.streaming.views.base import ResultTable, MaterializedView
from rowtide.tables import API_LOGS, CHANGE_HEADER, DB_ID, TRANSACTION

_INTERVAL_SCHEMA = {"first_at": "timestamp_ntz", "last_at": "timestamp_ntz"}
_PAYMENT_KEY_SCHEMA = {DB_ID: "bigint", "transactionID": "bigint"}
_CALL_COUNTS_SCHEMA = {"call_count": "bigint", "error_count": "bigint"}
_STALL_SCHEMA = {
    DB_ID: "bigint",
    "silent_from": "timestamp_ntz",
    "resumed_at": "timestamp_ntz",
    "silent_seconds": "bigint",
}


class CallBursts(MaterializedView):
    """Sessionizes each payment's API calls into bursts with at most ``gap`` between calls."""

    columns = (*CHANGE_HEADER, "transaction_transactionID", "ResponseCode")

    def __init__(self, spark: SparkSession, root: str, gap: timedelta):
        super().__init__(spark, root)
        self._gap = gap
        call_schema = {name: API_LOGS.change_schema[name] for name in self.columns}
        self._calls = DeduplicatedChanges(self.store, "calls", call_schema)
        # Key bursts by end time so lookups can skip those too old to merge with a new call.
        burst_schema = {
            **_PAYMENT_KEY_SCHEMA,
            **_INTERVAL_SCHEMA,
            **_CALL_COUNTS_SCHEMA,
            "ends": "bigint",
        }
        keys = [*TRANSACTION.row_id, "ends"]
        self._bursts = ResultTable(
            self.store, "bursts", burst_schema, keys, [*_PAYMENT_KEY_SCHEMA, "ends"]
        )

    def update(self, batch_df: DataFrame) -> None:
        calls_df = batch_df.where(
            "row_kind = '+I' AND transaction_transactionID IS NOT NULL"
        )
        new_intervals_df = self._calls.add_unseen(calls_df).selectExpr(
            DB_ID,
            "transaction_transactionID AS transactionID",
            "committed_at AS first_at",
            "committed_at AS last_at",
            "1L AS call_count",
            f"if(ResponseCode != '{SUCCESS_CODE}', 1L, 0L) AS error_count",
        )
        min_end_micros = F.min(epoch_micros("first_at")) - self._gap // timedelta(
            microseconds=1
        )
        affected_keys_df = new_intervals_df.groupBy(*TRANSACTION.row_id).agg(
            min_end_micros.alias("ends")
        )
        existing_df = self._bursts.lookup(affected_keys_df, since="ends")
        intervals_df = existing_df.drop("ends").unionByName(new_intervals_df)
        merged_df = merge_intervals(
            intervals_df,
            list(_PAYMENT_KEY_SCHEMA),
            self._gap,
            list(_CALL_COUNTS_SCHEMA),
        )
        self._bursts.swap(
            existing_df, merged_df.withColumn("ends", epoch_micros("last_at"))
        )

    def read(self) -> DataFrame:
        return self._bursts.read().drop("ends")


class FeedStalls(MaterializedView):
    """Tracks periods longer than ``stall_threshold`` in which a source delivered no data.

    The state holds only the activity intervals between stalls, so it is as small as the result.
    """

    columns = ("line_id", "received_at", "payload")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sources: Sequence[Source],
        stall_threshold: timedelta,
    ):
        super().__init__(spark, root)
        self._sources = sources
        self._patience = stall_threshold
        self._spells = Table(
            self.store, "spells", {DB_ID: "bigint", **_INTERVAL_SCHEMA}
        )
        self._stalls = Table(self.store, "stalls", _STALL_SCHEMA)

    def update(self, batch_df: DataFrame) -> None:
        lines_df = tag_source(
            decode_well_formed(spread(batch_df, by="line_id")), self._sources
        )
        new_intervals_df = lines_df.selectExpr(
            DB_ID, "received_at AS first_at", "received_at AS last_at"
        )
        merged_df = merge_intervals(
            self._spells.read().unionByName(new_intervals_df), [DB_ID], self._patience
        )
        intervals_df = self._spells.replace(merged_df)
        resumed_at = lead("first_at").over(
            Window.partitionBy(DB_ID).orderBy("first_at")
        )
        stall_seconds = seconds_between("silent_from", "resumed_at").cast("bigint")
        self._stalls.replace(
            intervals_df.withColumns(
                {"silent_from": col("last_at"), "resumed_at": resumed_at}
            )
            .where("resumed_at IS NOT NULL")
            .withColumn("silent_seconds", stall_seconds)
        )

    def read(self) -> DataFrame:
        return self._stalls.read()
