"""Reader for change events from Debezium's MySQL connector, which tails the binlog.

The connector must emit schemaless JSON (``value.converter.schemas.enable=false``) and encode
decimals as strings (``decimal.handling.mode=string``).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    struct,
    to_json,
    transform_values,
    translate,
    when,
)

from rowtide.functions.json import parse_object
from rowtide.sources.feeds import Feed
from rowtide.tables import TableSpec

_EVENT_SCHEMA = {
    "before": "map<string,string>",
    "after": "map<string,string>",
    "source": "struct<db string, table string, file string, pos bigint, row bigint>",
    "op": "string",
}

# A binlog position consists of a file number, an event offset and a row index within the event.
# Each row takes at least one byte, so offset + row index never reaches the next event's offset.
_SEQ_SQL = """
    shiftleft(try_cast(substring_index(event.source.file, '.', -1) AS bigint), 32)
    + event.source.pos + event.source.row"""


@dataclass(frozen=True)
class DebeziumFeed:
    """An adapter that converts ``events``, a feed of Debezium JSON, into a feed of envelopes.

    Unparseable events pass through unchanged and are quarantined downstream.
    """

    events: Feed
    specs: Sequence[TableSpec]

    def read(self, spark: SparkSession) -> DataFrame:
        return self._as_envelopes(self.events.read(spark))

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._as_envelopes(self.events.stream(spark))

    def _as_envelopes(self, raw_df: DataFrame) -> DataFrame:
        # Treat snapshot reads (op 'r') as inserts ordered just before their binlog position.
        envelope = struct(
            "event.source.db",
            "event.source.table",
            expr(f"{_SEQ_SQL} - int(event.op = 'r') AS seq"),
            expr("if(event.op = 'r', 'c', event.op) AS op"),
            transform_values("event.before", self._value).alias("before"),
            transform_values("event.after", self._value).alias("after"),
        )
        payload = when(col("event.source").isNull(), col("payload")).otherwise(
            to_json(envelope)
        )
        parsed_df = raw_df.withColumn("event", parse_object("payload", _EVENT_SCHEMA))
        return parsed_df.withColumn("payload", payload).drop("event")

    def _value(self, name: Column, value: Column) -> Column:
        """Convert a DATETIME from timezone-naive epoch milliseconds to an ISO 8601 string.

        All other values pass through unchanged.
        """
        timestamp_columns = [
            f"{spec.name}.{column}"
            for spec in self.specs
            for column, dtype in spec.types.items()
            if dtype == "timestamp_ntz"
        ]
        is_timestamp = concat_ws(".", "event.source.table", name).isin(
            timestamp_columns
        )
        epoch_offset = expr("INTERVAL 1 MILLISECOND") * value.cast("bigint")
        timestamp_str = (expr("TIMESTAMP_NTZ '1970-01-01'") + epoch_offset).cast(
            "string"
        )
        is_epoch_millis = is_timestamp & value.rlike(r"\A-?[0-9]{1,15}\z")
        return when(is_epoch_millis, translate(timestamp_str, " ", "T")).otherwise(
            value
        )
