"""Tests that no task loads all its input at once, since feeds are much larger when decompressed."""

import pytest

from rowtide import workspace
from rowtide.files import Location
from rowtide.plans.catalog import discover_all_jobs
from rowtide.session import scan_task_bytes
from rowtide.sinks.quarantine import Quarantine
from rowtide.sinks.store import Batch
from rowtide.sinks.target import ParquetTarget
from rowtide.sources.registry import Source
from rowtide.streaming.replicate import LineWriter
from rowtide.streaming.routing import Router
from rowtide.tables import TableSpec
from rowtide.workspace import staged
from tests.support import (
    to_multiset,
    make_line_rows,
    lines,
    capture_task_metrics,
    payload,
    write_dataset,
)

LINES, TEXT_BYTES = 500, 4000
UNCOMPRESSED_BYTES = LINES * TEXT_BYTES


def make_long_text(key):
    return str(key).rjust(TEXT_BYTES, "x")


@pytest.fixture
def run_on_long_lines(spark, tmp_path):
    """Provide a function that runs a job and returns the selected columns and task metrics."""
    # The payments and the truncated line are synthetic test data.
    images = (
        {"transactionID": key, "merchantUrl": make_long_text(key)}
        for key in range(LINES)
    )
    payloads = [
        payload(n + 1, None, image, "transaction", "pay_core")
        for n, image in enumerate(images)
    ]
    *valid_rows, malformed_row = make_line_rows([*payloads, '{"db":'])
    data_dir = write_dataset(
        tmp_path,
        change_lines=[*valid_rows, {**malformed_row, "batch_id": 1}],
        source_dbs=[{"dbId": 2, "db": "pay_core", "start_seq": 0}],
    )

    def run_job(job_name, *columns):
        with capture_task_metrics(spark) as metrics:
            rows = to_multiset(
                discover_all_jobs()[job_name](spark, data_dir).select(*columns)
            )
        return rows, metrics

    return run_job


def test_staged_partition_is_read_by_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(workspace, "PIECE_BYTES", 2**15)
    df = spark.range(0, 20_000, 1, 1).selectExpr("sha2(string(id), 256) AS text")
    with staged(df) as staged_df:
        rows_per_task = to_multiset(staged_df.selectExpr("spark_partition_id()"))
        assert to_multiset(staged_df) == to_multiset(df)
    assert max(rows_per_task.values()) < 2000


def test_staging_deletes_files_and_restores_config_on_error(spark):
    original_task_bytes = scan_task_bytes(spark)
    with pytest.raises(OSError, match="refused"), staged(spark.range(3)) as staged_df:
        files = staged_df.inputFiles()
        raise OSError("refused")
    assert files and not any(Location(spark, file).exists() for file in files)
    assert scan_task_bytes(spark) == original_task_bytes


@pytest.mark.parametrize("follow", [False, True])
def test_staging_handles_empty_batch_and_string_only_table(spark, tmp_path, follow):
    target = ParquetTarget(spark, tmp_path, TableSpec("notes", "id", {"id": "string"}))
    writer = LineWriter(target, Quarantine(spark), [Source(2, "shop")], follow)
    assert writer.write(lines(spark, [])) == 0
    assert (
        writer.write(
            lines(spark, [payload(1, after={"id": "a"}), payload(2, after={})])
        )
        == 1
    )
    assert to_multiset(target.read()) == to_multiset([("a", 2)])
    assert to_multiset(
        writer.quarantine.read().select("reason", "bad_column")
    ) == to_multiset([("null_key", None)])


def test_lines_are_routed_to_tables_without_buffering_in_memory(spark, tmp_path):
    router = Router(str(tmp_path), ["even", "odd"])
    payloads = [
        payload(n, None, {"text": make_long_text(n)}, router.tables[n % 2])
        for n in range(LINES)
    ]
    with capture_task_metrics(spark) as metrics:
        router.write(lines(spark, payloads).coalesce(1), Batch("stream", 0))
    for table_index, table in enumerate(router.tables):
        assert to_multiset(
            router.feed(table).read(spark).select("payload")
        ) == to_multiset([*zip(payloads[table_index::2])])
    assert metrics.task_memory < UNCOMPRESSED_BYTES / 4
