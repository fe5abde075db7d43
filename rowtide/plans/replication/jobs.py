"""Replication of the payment service's tables from the change feed to the target tables.

Each job processes all available data and returns the target. When rerun with the same ``target``
and ``progress`` directories, it resumes from its last checkpoint.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline, lit, xxhash64

from rowtide.functions.clock import wall_clock
from rowtide.functions.payments import status_text
from rowtide.functions.sql import string_literal, quote_identifier
from rowtide.operators.merge import DeleteMode
from rowtide.plans.dataset import Dataset
from rowtide.sinks.target import ParquetTarget, Target
from rowtide.sources.feeds import Feed, ParquetFeed, TextFeed
from rowtide.streaming.drills import CrashPoint, FlakyTarget, inject_crashes
from rowtide.streaming.journal import Journal
from rowtide.streaming.replicate import (
    replicate_changes,
    replicate_lines,
    replicate_tables,
)
from rowtide.streaming.service import Service
from rowtide.streaming.views.tallies import compute_feed_stats
from rowtide.tables import (
    API_LOGS,
    CHANGE_ID,
    CHARGEBACK,
    DB_ID,
    REFUND_REQUESTS,
    TABLES,
    TRANSACTION,
    TableSpec,
)
from rowtide.workspace import create_scratch_dir

_DRILL_PAUSE_SECONDS = 0.01


def replicate_transaction(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    progress: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Replicate payments from the main database's CDC log to the warehouse.

    The target is seeded from the warehouse table. Every row image after the database's start
    position is cast, tagged with its source and upserted, so deleted rows are retained with their
    last values. Invalid lines are quarantined.
    """
    return _replicate_main(
        Dataset(spark, data_dir), TRANSACTION, target, progress, batch_size
    )


def replicate_api_logs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    progress: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Replicate API call logs from the main database's CDC log to the warehouse."""
    return _replicate_main(
        Dataset(spark, data_dir), API_LOGS, target, progress, batch_size
    )


def replicate_chargeback(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    progress: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Replicate chargebacks from the main database's CDC log to the warehouse."""
    return _replicate_main(
        Dataset(spark, data_dir), CHARGEBACK, target, progress, batch_size
    )


def replicate_refund_requests(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    progress: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Replicate refund requests from the main database's CDC log to the warehouse."""
    return _replicate_main(
        Dataset(spark, data_dir), REFUND_REQUESTS, target, progress, batch_size
    )


def stream_mirror(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Mirror the payments of all registered databases from the CDC log, including deletes.

    A deleted key leaves a tombstone with its log position, so an older, late-arriving change cannot
    reinsert the row.
    """
    data = Dataset(spark, data_dir)
    progress = progress or create_scratch_dir(spark, "progress")
    table = data.replica(TRANSACTION, target, DeleteMode.MIRROR)
    feed = data.line_feed().in_batches(spark, progress)
    replicate_lines(spark, feed, table, progress, data.sources()).drain()
    return table.read()


def stream_upsert(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    progress: str | None = None,
    spec: TableSpec = TRANSACTION,
    batch_size: int | None = None,
) -> DataFrame:
    """Upsert a stream of typed change rows into a warehouse table in micro-batches.

    ``spec`` defines the table, its columns and its key. Rows are upserted regardless of operation
    type, and the highest log position takes precedence across batches.
    """
    data = Dataset(spark, data_dir)
    progress = progress or create_scratch_dir(spark, "progress")
    table = data.replica(spec, target)
    feed = data.change_feed(spec).in_batches(spark, progress, batch_size)
    replicate_changes(spark, feed, table, progress).drain()
    return table.read()


def stream_schema_follow(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    progress: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Replicate all tables with schema evolution, adding and widening columns to match the feed.

    Returns one row per column of the final targets, with its source field, its declared and stored
    types, and its non-null row count.
    """
    data = Dataset(spark, data_dir)
    progress = progress or create_scratch_dir(spark, "progress")
    feed = data.line_feed()
    tables = _create_seeded_targets(data, target)
    jobs = replicate_tables(
        spark,
        feed,
        tables,
        progress,
        data.sources(),
        follow=True,
        batch_size=batch_size,
    )
    Service(jobs).drain()
    return reduce(DataFrame.union, map(_build_column_report, tables))


def changelog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the CDC log as text files, read them as a stream, and compute feed statistics.

    Returns the count and log position range of well-formed lines per database, table and
    operation. Use this to inspect a feed before declaring schemas for it.
    """
    parallelism = spark.sparkContext.defaultParallelism
    feed = TextFeed(create_scratch_dir(spark, "captured"), files_per_batch=parallelism)
    feed.append(Dataset(spark, data_dir).line_feed().read(spark), files=2 * parallelism)
    return compute_feed_stats(feed.stream(spark), create_scratch_dir(spark, "stock"))


def multi_table_replicate(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    progress: str | None = None,
    batch_size: int | None = None,
    pause_seconds: float = 5,
    crashes: Sequence[CrashPoint] = (),
) -> DataFrame:
    """Replicate all four tables concurrently, restarting failed jobs without stopping the others.

    The feed is read once for all tables. For drills, ``crashes`` are injected into the last job.
    """
    data = Dataset(spark, data_dir)
    feed = data.line_feed()
    tables = _create_seeded_targets(data, target)
    sources = data.main_source()
    progress = progress or create_scratch_dir(spark, "progress")
    jobs = replicate_tables(
        spark, feed, tables, progress, sources, batch_size=batch_size
    )
    jobs[-1] = inject_crashes(jobs[-1], crashes)
    Service(jobs, pause_seconds=pause_seconds).drain()
    return union_target_rows(tables)


def restart_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill: replicate all four tables while one job fails once and is restarted."""
    return multi_table_replicate(
        spark,
        data_dir,
        pause_seconds=_DRILL_PAUSE_SECONDS,
        crashes=[CrashPoint.BEFORE_COMMIT],
    )


def outage_drill(
    spark: SparkSession, data_dir: str, num_batches: int = 5, num_failures: int = 10
) -> DataFrame:
    """Drill: run the service in bounded batches while writes to the chargeback target fail.

    The batch size is capped at the feed size divided by ``num_batches``, rounded up. Returns each
    table's journal summary and target row count.
    """
    data = Dataset(spark, data_dir)
    progress = create_scratch_dir(spark, "progress")
    feed = data.line_feed()
    tables = _create_seeded_targets(data, None)
    targets = [
        FlakyTarget(table, num_failures) if table.spec == CHARGEBACK else table
        for table in tables
    ]
    batch_size = max(ceil(feed.read(spark).count() / num_batches), 1)
    jobs = replicate_tables(
        spark, feed, targets, progress, data.main_source(), batch_size=batch_size
    )
    Service(jobs, pause_seconds=_DRILL_PAUSE_SECONDS).drain()
    journals = {job.name: job.journal for job in jobs}
    return reduce(
        DataFrame.union,
        (_build_run_report(table, journals[table.spec.name]) for table in tables),
    )


def resume_exactly_once(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Drill: crash refund replication before and after a commit, resuming each time.

    ``rows_applied`` counts the feed rows applied to each key, exposing lost or duplicated rows.
    """
    data = Dataset(spark, data_dir)
    progress = progress or create_scratch_dir(spark, "progress")
    table = data.replica(REFUND_REQUESTS, target)
    feed = data.change_feed(REFUND_REQUESTS).in_batches(spark, progress)
    job = replicate_changes(spark, feed, table, progress)
    crashing_job = inject_crashes(
        job, [CrashPoint.BEFORE_COMMIT, CrashPoint.AFTER_COMMIT]
    )
    Service([crashing_job], pause_seconds=_DRILL_PAUSE_SECONDS).drain()
    return table.read_with_counts()


def drain_on_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill: deliver the API log changes in two chunks, draining the feed after each.

    Each run stops automatically once nothing is pending, and the second resumes from the first
    run's checkpoint. The target starts empty.
    """
    changes = Dataset(spark, data_dir).changes(API_LOGS)
    feed = ParquetFeed(create_scratch_dir(spark, "inbox"), API_LOGS.change_schema)
    target = create_scratch_dir(spark, API_LOGS.name)
    progress = create_scratch_dir(spark, "progress")
    in_first_chunk = xxhash64(*CHANGE_ID) < 0
    for chunk in (changes.where(in_first_chunk), changes.where(~in_first_chunk)):
        feed.append(chunk)
        replicate_changes(
            spark, feed, ParquetTarget(spark, target, API_LOGS), progress
        ).drain()
    return ParquetTarget(spark, target, API_LOGS).read()


def start_latest_offset(
    spark: SparkSession, data_dir: str, first_start: datetime = datetime(2024, 5, 1)
) -> DataFrame:
    """Drill: start replicating chargebacks from each log's latest offset, stop, and restart.

    Lines received before ``first_start`` form the backlog that determines the start positions. The
    rest arrive while the job is down and must not be skipped on restart.
    """
    data = Dataset(spark, data_dir)
    lines = data.line_feed().read(spark)
    sources = data.sources()
    feed = ParquetFeed(create_scratch_dir(spark, "inbox"))
    progress = create_scratch_dir(spark, "progress")
    table = data.replica(CHARGEBACK)
    is_backlog = col("received_at") < wall_clock(first_start)
    for chunk in (lines.where(is_backlog), lines.where(~is_backlog)):
        feed.append(chunk)
        replicate_lines(spark, feed, table, progress, sources, from_latest=True).drain()
    return table.read()


@contextmanager
def live_replica(
    data: Dataset, feed: Feed, target: str | None = None, progress: str | None = None
) -> Iterator[list[ParquetTarget]]:
    """Replicate all tables from a live feed, such as a message broker, while the context is open.

    On first startup, every registered database starts from its latest log position.
    """
    tables = _create_seeded_targets(data, target)
    progress = progress or create_scratch_dir(data.spark, "progress")
    jobs = replicate_tables(
        data.spark, feed, tables, progress, data.sources(), from_latest=True
    )
    with Service(jobs).running():
        yield tables


def union_target_rows(tables: list[Target]) -> DataFrame:
    """Union the key, date, amount and state columns of ``tables``, using null for missing ones."""

    def select_summary_columns(table: Target) -> DataFrame:
        spec = table.spec
        return table.read().select(
            lit(spec.name).alias("table_name"),
            col(spec.key).alias("row_key"),
            DB_ID,
            *(
                name if name in spec.types else lit(None).alias(name)
                for name in ("createdDate", "updatedDate", "amount")
            ),
            status_text(spec).alias("state"),
        )

    return reduce(DataFrame.union, map(select_summary_columns, tables))


def _replicate_main(
    data: Dataset,
    spec: TableSpec,
    target: str | None,
    progress: str | None,
    batch_size: int | None,
) -> DataFrame:
    """Replicate one table from the main database and return the target's rows.

    Runs with and without a ``batch_size`` cannot share a ``progress`` directory.
    """
    feed = data.line_feed()
    table = data.replica(spec, target)
    progress = progress or create_scratch_dir(data.spark, "progress")
    if batch_size is not None:
        feed = feed.in_batches(data.spark, progress, batch_size)
    replicate_lines(data.spark, feed, table, progress, data.main_source()).drain()
    return table.read()


def _create_seeded_targets(data: Dataset, root: str | None) -> list[ParquetTarget]:
    root = root or create_scratch_dir(data.spark, "warehouse")
    return [data.replica(spec, f"{root}/{spec.name}") for spec in TABLES]


def _build_run_report(table: Target, journal: Journal) -> DataFrame:
    return journal.summary().select(
        lit(table.spec.name).alias("table_name"),
        "line_count",
        "rows_synced",
        table.read().agg(count("*")).scalar().alias("target_rows"),
        "failures",
        "last_error",
        "batch_count",
        "largest_batch",
    )


def _build_column_report(table: Target) -> DataFrame:
    declared_types = {
        name: string_literal(dtype) for name, dtype in table.declared.types.items()
    }
    column_structs = ", ".join(
        f"""struct(
            {string_literal(table.spec.name)} AS table_name,
            {string_literal(name)} AS column_name,
            {string_literal(table.spec.followed.get(name, name))} AS source_field,
            {declared_types.get(name, "NULL")} AS declared_type,
            {string_literal(dtype)} AS stored_type,
            count(*) AS row_count,
            count({quote_identifier(name)}) AS filled_rows)"""
        for name, dtype in table.spec.types.items()
    )
    return (
        table.read()
        .selectExpr(f"array({column_structs}) AS columns")
        .select(inline("columns"))
    )
