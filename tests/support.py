"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from tempfile import TemporaryDirectory
from types import SimpleNamespace
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rowtide.functions.sql import to_ddl
from rowtide.functions.values import decimal_digits
from rowtide.sources.feeds import LINE_SCHEMA
from rowtide.sources.registry import REGISTRY_SCHEMA
from rowtide.tables import (
    API_LOGS,
    CHARGEBACK,
    REFUND_REQUESTS,
    TABLES,
    TRANSACTION,
    TableSpec,
)

NOTES = TableSpec("notes", "id", {"id": "bigint", "text": "string"})
"""A minimal table spec for testing table-agnostic code."""

NOON = datetime(2024, 5, 1, 12)
ONE_MICROSECOND = timedelta(microseconds=1)
SHOP_SOURCES = [{"dbId": 1, "db": "shop", "start_seq": 5, "dump_seq": 5}]

DATASET_SCHEMAS = {
    "change_lines": LINE_SCHEMA,
    "source_dbs": REGISTRY_SCHEMA,
    "transaction_changes": TRANSACTION.change_schema,
    "api_log_changes": API_LOGS.change_schema,
    "chargeback_changes": CHARGEBACK.change_schema,
    "refund_changes": REFUND_REQUESTS.change_schema,
    "transaction_dump": TRANSACTION.target_schema,
    **{f"wh_{spec.name}": spec.target_schema for spec in TABLES},
}


def make_arrow_table(rows, schema):
    """Build an Arrow table from the dicts in ``rows``, filling missing columns with null."""
    primitive_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "timestamp_ntz": pa.timestamp("us"),
    }

    def to_arrow_type(dtype):
        digits = decimal_digits(dtype)
        return (
            pa.decimal128(sum(digits), digits[1]) if digits else primitive_types[dtype]
        )

    fields = [(name, to_arrow_type(dtype)) for name, dtype in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(spark, rows, schema):
    table = make_arrow_table(rows, schema)
    return spark.createDataFrame(table if len(table) else [], to_ddl(schema))


def write_dataset(folder, **tables):
    """Write a Parquet dataset to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def make_change(seq, row_kind, dbId=1, committed_at=None, **values):
    """Build a typed change row. ``committed_at`` defaults to ``seq`` seconds after noon."""
    return {
        "seq": seq,
        "sub": int(row_kind.startswith("+")),
        "row_kind": row_kind,
        "dbId": dbId,
        "committed_at": committed_at or NOON + timedelta(seconds=seq),
        **values,
    }


def payment(seq, row_kind, key=1, at=None, **values):
    return make_change(seq, row_kind, 1, at, transactionID=key, **values)


def stored(key, **values):
    """Build a payment row for the warehouse table."""
    return {"transactionID": key, "dbId": 1, **values}


def payload(seq, before=None, after=None, table="notes", db="shop"):
    """Build a JSON CDC envelope, inferring the operation from the before and after images."""
    op = "c" if before is None else "d" if after is None else "u"
    envelope = {
        "db": db,
        "table": table,
        "seq": seq,
        "op": op,
        "before": before,
        "after": after,
    }
    return json.dumps(envelope)


def insert(seq, table, **image):
    return payload(seq, after=image, table=table)


def make_line_rows(payloads):
    return [
        {
            "line_id": n,
            "batch_id": 0,
            "committed_at": NOON,
            "received_at": NOON,
            "payload": text,
        }
        for n, text in enumerate(payloads)
    ]


def lines(spark, payloads):
    return make_df(spark, make_line_rows(payloads), LINE_SCHEMA)


def write_feed_file(folder, payloads):
    """Atomically write a text file to a feed directory, so readers never see a partial file."""
    folder.mkdir(exist_ok=True)
    temp_file = folder / f".{uuid4().hex}"
    temp_file.write_text("".join(f"{text}\n" for text in payloads), encoding="utf-8")
    temp_file.rename(folder / f"{temp_file.name[1:]}.json")


def to_multiset(rows):
    """Convert a DataFrame or a list of tuples to a multiset of plain tuples."""
    if not isinstance(rows, list):
        rows = rows.toArrow().to_pylist()
    return Counter(map(_to_tuples, rows))


def query(data_dir, sql):
    """Run ``sql`` on DuckDB with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in DATASET_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(sql)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def capture_task_metrics(spark):
    """Capture the number of rows tasks read, shuffle and write, using a Spark event log.

    ``scanned`` maps each file scan's location description to its output row count.
    ``shuffled_bytes`` is the compressed size of the shuffled rows.
    ``task_input`` and ``task_memory`` are the maximum input size and peak execution memory
    of any single task, in bytes.
    """
    metrics = SimpleNamespace(
        read=0,
        shuffled=0,
        shuffled_bytes=0,
        written=0,
        scanned=Counter(),
        task_input=0,
        task_memory=0,
    )
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = context.getConf().set("spark.eventLog.compress", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf.set("spark.eventLog.rolling.enabled", "false"),
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        _add_up(
            map(json.loads, (Path(log_dir) / "events").read_bytes().splitlines()),
            metrics,
        )


def _add_up(events, totals):
    scan_locations = {}
    for event in events:
        nodes = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        for node in nodes:
            nodes += node["children"]
            for metric in node["metrics"]:
                if (
                    metric["name"] == "number of output rows"
                    and "Location" in node["metadata"]
                ):
                    scan_locations[metric["accumulatorId"]] = node["metadata"][
                        "Location"
                    ]
        if metrics := event.get("Task Metrics"):
            totals.read += metrics["Input Metrics"]["Records Read"]
            totals.shuffled += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals.shuffled_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            totals.written += metrics["Output Metrics"]["Records Written"]
            totals.task_input = max(
                totals.task_input, metrics["Input Metrics"]["Bytes Read"]
            )
            totals.task_memory = max(
                totals.task_memory, metrics["Peak Execution Memory"]
            )
            for update in event["Task Info"]["Accumulables"]:
                if update["ID"] in scan_locations:
                    totals.scanned[scan_locations[update["ID"]]] += int(
                        update["Update"]
                    )


def _to_tuples(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_tuples, value)) if isinstance(value, list | tuple) else value
