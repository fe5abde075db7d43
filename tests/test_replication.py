"""Tests for streaming text files into a target: startup, shutdown, failures and schema evolution."""

import json
import logging
import time
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from rowtide.operators.conform import changes_to_apply, validate_table_lines
from rowtide.operators.merge import DeleteMode
from rowtide.plans.dataset import Dataset
from rowtide.plans.replication.jobs import (
    union_target_rows,
    live_replica,
    outage_drill,
    stream_schema_follow,
    stream_upsert,
)
from rowtide.sinks.quarantine import Quarantine
from rowtide.sinks.store import Store
from rowtide.sinks.target import ParquetTarget
from rowtide.sources.debezium import DebeziumFeed
from rowtide.sources.feeds import ParquetFeed, TextFeed, kafka_records_to_lines
from rowtide.sources.registry import Source
from rowtide.streaming.drills import CrashPoint, inject_crashes
from rowtide.streaming.job import SPARK_ERRORS, StreamJob
from rowtide.streaming.replicate import replicate_lines, replicate_tables
from rowtide.streaming.service import Service
from rowtide.tables import CHARGEBACK
from tests.support import (
    NOTES,
    to_multiset,
    make_change,
    write_feed_file,
    make_line_rows,
    payload,
    write_dataset,
)

SHOP_SOURCES = [Source(2, "shop")]


def note(seq, key, text="a", **extra_fields):
    return payload(seq, after={"id": key, "text": text, **extra_fields})


def wait_for_rows(target):
    deadline = time.monotonic() + 120
    while target.read().isEmpty():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def launch(spark, tmp_path, inbox):
    """Return a factory that rebuilds the job and target from disk, simulating a process restart."""

    def create_job(spec=NOTES, sources=SHOP_SOURCES, **options):
        target = ParquetTarget(spark, tmp_path / "target", spec)
        feed = TextFeed(str(inbox), files_per_batch=1)
        job = replicate_lines(
            spark, feed, target, f"{tmp_path}/progress", sources, **options
        )
        return job, target

    return create_job


@pytest.mark.parametrize("crash", CrashPoint)
def test_restart_after_crash_processes_records_exactly_once(
    spark, tmp_path, inbox, launch, crash
):
    # The non-JSON lines are synthetic test data.
    write_feed_file(inbox, [note(1, 1), "junk 1"])
    write_feed_file(inbox, [note(2, 1, "b"), "junk 2"])
    job, _ = launch()
    with pytest.raises(StreamingQueryException, match=crash.name):
        inject_crashes(job, [None, crash]).drain()

    job, target = launch()
    job.drain()
    assert to_multiset(target.read_with_counts()) == to_multiset([(1, "b", 2, 2)])
    quarantined_df = Quarantine(spark, f"{tmp_path}/progress/quarantine").read()
    assert to_multiset(quarantined_df.select("payload")) == to_multiset(
        [("junk 1",), ("junk 2",)]
    )


def test_start_position_persists_across_restarts(inbox, launch):
    write_feed_file(inbox, [note(10, 1)])
    launch(from_latest=True)[0].drain()

    write_feed_file(inbox, [note(9, 2), note(11, 3)])
    job, target = launch(sources=[Source(2, "shop", start_seq=99)], from_latest=True)
    job.drain()
    assert to_multiset(target.read()) == to_multiset([(3, "a", 2)])


def test_run_without_new_input_writes_nothing(spark, tmp_path, inbox, launch, caplog):
    write_feed_file(inbox, [payload(1, {"id": 1}, {"id": 1, "text": "private"})])
    with caplog.at_level(logging.INFO, "rowtide"):
        launch()[0].drain()
        version = Store(spark, tmp_path / "target").state.version
        launch()[0].drain()
    assert Store(spark, tmp_path / "target").state.version == version
    assert caplog.messages == ["notes: 2 rows synced in batch 0"]


def test_stream_upsert_respects_batch_size_and_resumes_from_checkpoint(spark, tmp_path):
    changelog = [
        make_change(seq, "-D" if seq == 7 else "+U", transactionID=seq // 2)
        for seq in range(8)
    ]
    data_dir = write_dataset(tmp_path, transaction_changes=changelog)
    paths = {"target": f"{tmp_path}/target", "progress": f"{tmp_path}/progress"}
    for _ in range(2):
        assert stream_upsert(spark, data_dir, batch_size=2, **paths).count() == 4

    assert list(Store(spark, paths["target"]).state.batches.values()) == [3]
    mirrored_df = ParquetTarget.open(
        spark, paths["target"], DeleteMode.MIRROR
    ).read_with_counts()
    assert to_multiset(
        mirrored_df.select("transactionID", "rows_applied")
    ) == to_multiset([(0, 2), (1, 2), (2, 2)])


def test_service_processes_new_files_and_drains_on_shutdown(inbox, launch):
    job, target = launch()
    with Service([job]).running("100 milliseconds"):
        write_feed_file(inbox, [note(1, 1)])
        wait_for_rows(target)
        write_feed_file(inbox, [note(2, 2)])
        write_feed_file(inbox, [note(3, 3)])
    assert to_multiset(target.read_with_counts()) == to_multiset(
        [(key, "a", 2, 1) for key in (1, 2, 3)]
    )


def test_service_recovers_from_repeated_failures_and_logs_each_cause(
    inbox, launch, caplog
):
    write_feed_file(inbox, [note(1, 1, "private")])
    job, target = launch()
    service = Service(
        [inject_crashes(job, [CrashPoint.BEFORE_COMMIT] * 10)], pause_seconds=0.01
    )
    with caplog.at_level(logging.INFO, "rowtide"), service.running("100 milliseconds"):
        wait_for_rows(target)
    assert caplog.messages.count("notes: failed in batch 0 with DrillFailure") == 10
    assert (
        "notes: restarting in 0.12 s" in caplog.messages
        and "private" not in caplog.text
    )


def test_service_retries_job_that_fails_to_start(tmp_path, launch):
    job, _ = launch()
    (tmp_path / "progress/checkpoint").write_text("a file where a folder should be")
    with pytest.raises(SPARK_ERRORS):
        Service([job], max_restarts=2, pause_seconds=0).drain()
    assert job.journal.summary().first().failures == 3


def test_service_raises_when_stopped_during_outage(inbox, launch):
    write_feed_file(inbox, [note(1, 1)])
    failing_job = inject_crashes(launch()[0], [CrashPoint.BEFORE_COMMIT] * 99)
    with pytest.raises(StreamingQueryException), Service([failing_job]).running():
        pass


def test_live_replica_applies_only_changes_after_start_position(spark, tmp_path, inbox):
    def make_chargeback_payload(seq, key):
        return payload(
            seq, after={"chargebackId": key, "status": "OPEN"}, table="chargeback"
        )

    tables = {
        "source_dbs": [{"dbId": 2, "db": "shop", "start_seq": 0}],
        "wh_chargeback": [{"chargebackId": 1, "dbId": 2, "status": "WON"}],
    }
    write_feed_file(inbox, [make_chargeback_payload(10, 1)])
    dataset = Dataset(spark, write_dataset(tmp_path, **tables))
    with live_replica(dataset, TextFeed(str(inbox))) as replica:
        write_feed_file(
            inbox,
            [
                make_chargeback_payload(9, 2),
                make_chargeback_payload(11, 3),
                payload(12, None, {"logId": 4}, "api_logs"),
            ],
        )
    states_df = union_target_rows(replica).select("row_key", "state")
    assert to_multiset(states_df) == to_multiset([(1, "WON"), (3, "OPEN"), (4, None)])


def test_journal_counts_retried_batches_once_and_records_every_failure(spark, tmp_path):
    image = {"chargebackId": 1}
    updates = [
        payload(seq, image, image, "chargeback", "pay_core")
        for seq in (1, 2, 3, 3, 4, 5)
    ]
    log_inserts = [
        payload(seq, None, {"logId": seq}, "api_logs", "pay_core") for seq in (6, 7, 8)
    ]
    # The non-JSON line is synthetic test data.
    feed_rows = make_line_rows([*updates, *log_inserts, "junk"])
    source_config = {"db": "pay_core", "start_seq": 1}
    data_dir = write_dataset(
        tmp_path, change_lines=feed_rows, source_dbs=[{"dbId": 2, **source_config}]
    )

    summary_df = outage_drill(spark, data_dir)
    assert to_multiset(summary_df.drop("batch_count")) == to_multiset(
        [
            ("transaction", 0, 0, 0, 0, None, 0),
            ("api_logs", 3, 3, 3, 0, None, 2),
            ("chargeback", 5, 10, 1, 10, "TargetUnavailable", 2),
            ("refund_requests", 0, 0, 0, 0, None, 0),
        ]
    )


@pytest.mark.parametrize("file_rows", [[900], [10] * 30, [700, *[10] * 20]])
def test_batches_respect_size_limit_regardless_of_file_sizes(
    spark, tmp_path, file_rows
):
    feed = ParquetFeed(f"{tmp_path}/feed", {"id": "bigint"})
    batches = []

    def append_and_drain(*new_files):
        for file_index, row_count in new_files:
            feed.append(
                spark.range(1000 * file_index, 1000 * file_index + row_count, 1, 1)
            )
        stream_df = feed.in_batches(
            spark, f"{tmp_path}/progress", batch_size=160
        ).stream(spark)
        StreamJob(
            "feed",
            stream_df,
            lambda batch_df, _: batches.append(batch_df.collect()),
            tmp_path,
        ).drain()

    append_and_drain(*enumerate(file_rows))
    assert bool(list(tmp_path.glob("progress/pieces/*-c001*"))) == (
        max(file_rows) > 160
    )
    append_and_drain((99, 800))
    assert max(map(len, batches)) <= 160
    assert to_multiset(sum(batches, [])) == to_multiset(feed.read(spark))


def test_tables_fail_and_restart_independently(spark, tmp_path, inbox):
    table_names = ["steady", "flaky", "broken"]
    write_feed_file(
        inbox, [payload(1, after={"id": 1}, table=name) for name in table_names]
    )
    targets = [
        ParquetTarget(spark, tmp_path / name, replace(NOTES, name=name))
        for name in table_names
    ]
    feed = TextFeed(str(inbox))
    routing_job, steady_job, flaky_job, broken_job = replicate_tables(
        spark, feed, targets, f"{tmp_path}/at", SHOP_SOURCES
    )
    failing_jobs = [
        inject_crashes(flaky_job, [CrashPoint.AFTER_COMMIT]),
        inject_crashes(broken_job, [CrashPoint.BEFORE_COMMIT] * 9),
    ]
    service = Service(
        [*failing_jobs, steady_job, routing_job], max_restarts=2, pause_seconds=0
    )

    with pytest.raises(StreamingQueryException, match="broken"):
        service.drain()
    assert service.restarts == {"flaky": 1, "broken": 2}
    assert [target.read().count() for target in targets] == [1, 1, 0]
    assert steady_job.rows_synced == 1


def test_schema_evolution_adds_columns_and_widens_types(spark, tmp_path, inbox, launch):
    declared_spec = NOTES.with_types({"size": "int", "price": "decimal(4,2)"})
    write_feed_file(
        inbox, [note(1, 1, size=1, price="1.50", code=7, TEXT="twin", unused=None)]
    )
    job, target = launch(declared_spec, follow=True)
    job.drain()
    assert target.spec == declared_spec.with_field("TEXT", "string").with_field(
        "code", "bigint"
    )
    evolved_spec = target.spec

    write_feed_file(
        inbox,
        [note(2, 2, size=2**40, price="123.45", code="07"), note(3, 3, size="junk")],
    )
    job, target = launch(declared_spec, follow=True)
    job.drain()
    assert target.spec == evolved_spec.with_types(
        {"size": "bigint", "price": "decimal(18,2)", "code": "string"}
    )
    assert to_multiset(target.read()) == to_multiset(
        [
            (1, "a", 1, Decimal("1.50"), "twin", "7", 2),
            (2, "a", 2**40, Decimal("123.45"), None, "07", 2),
        ]
    )
    quarantined_df = Quarantine(spark, f"{tmp_path}/progress/quarantine").read()
    assert to_multiset(quarantined_df.select("reason", "bad_column")) == to_multiset(
        [("bad_value", "size")]
    )


def test_schema_evolution_reports_changed_columns(spark, tmp_path):
    images = [
        {"chargebackId": 1, "refundMode": 2**31},
        {"chargebackId": 2, "reasonCode": "fraud"},
    ]
    feed_rows = make_line_rows(
        payload(n + 1, None, image, "chargeback") for n, image in enumerate(images)
    )
    registry = [{"dbId": 2, "db": "shop", "start_seq": 0}]
    data_dir = write_dataset(tmp_path, change_lines=feed_rows, source_dbs=registry)

    changed_df = stream_schema_follow(spark, data_dir).where(
        "NOT declared_type <=> stored_type"
    )
    assert to_multiset(changed_df.drop("table_name", "source_field")) == to_multiset(
        [("refundMode", "int", "bigint", 2, 1), ("reasonCode", None, "string", 2, 1)]
    )


def test_kafka_records_convert_to_lines(spark):
    rows = [(note(1, 1, "é").encode(), 3, 40), (None, 3, 41)]
    records_df = spark.createDataFrame(
        rows, "value binary, partition int, offset bigint"
    )
    assert to_multiset(kafka_records_to_lines(records_df)) == to_multiset(
        [(40, 3, note(1, 1, "é"))]
    )


def test_debezium_events_convert_to_ordered_typed_changes(spark, inbox):
    def make_event(op, file, pos, row, before=None, after=None):
        source = {
            "db": "shop",
            "table": "chargeback",
            "file": file,
            "pos": pos,
            "row": row,
        }
        return json.dumps(
            {"before": before, "after": after, "source": source, "op": op}
        )

    old_image = {
        "chargebackId": 1,
        "amount": "1.50",
        "createdDate": 1710037800000,
        "remarks": "123",
    }
    new_image = {
        "chargebackId": 1,
        "amount": None,
        "createdDate": "2024-01-01T20:00:00Z",
    }
    events = [
        make_event("r", "log.000009", 900, 0, after=old_image),
        make_event("u", "log.000009", 900, 0, old_image, new_image),
        make_event("d", "log.000010", 4, 2, before=new_image),
    ]
    write_feed_file(inbox, [*events, "heartbeat"])
    validated_df = validate_table_lines(
        DebeziumFeed(TextFeed(str(inbox)), [CHARGEBACK]).read(spark), CHARGEBACK
    )

    changes_df = changes_to_apply(validated_df, CHARGEBACK, SHOP_SOURCES).orderBy(
        "seq", "sub"
    )
    expected_old = (Decimal("1.50"), datetime(2024, 3, 10, 2, 30), "123")
    expected_new = (None, datetime(2024, 1, 2, 1), None)
    rows = changes_df.select("sub", "amount", "createdDate", "remarks").collect()
    assert rows == [
        (1, *expected_old),
        (0, *expected_old),
        (1, *expected_new),
        (0, *expected_new),
    ]
    assert to_multiset(
        validated_df.where("reason IS NOT NULL").select("payload")
    ) == to_multiset([("heartbeat",)])
