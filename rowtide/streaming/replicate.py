"""Continuous replication from a CDC feed to a target table."""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from rowtide.files import Location
from rowtide.operators.conform import changes_to_apply, validate_table_lines
from rowtide.operators.evolve import evolve_schema, prevalidate_lines
from rowtide.operators.skew import spread
from rowtide.sinks.quarantine import Quarantine
from rowtide.sinks.store import Batch
from rowtide.sinks.target import Target
from rowtide.sources.feeds import Feed
from rowtide.sources.registry import (
    Source,
    after_start,
    at_end_of_log,
    is_from,
    source_id,
)
from rowtide.streaming.job import StreamJob
from rowtide.streaming.journal import Journal
from rowtide.streaming.routing import LINE_COLUMNS, Router
from rowtide.tables import DB_ID, SERVER_ZONE
from rowtide.workspace import staged

log = logging.getLogger(__name__)

ROUTING_NAME = "_routing"
"""Name of the routing job and of its progress directory, alongside the per-table directories."""


def replicate_changes(
    spark: SparkSession, feed: Feed, target: Target, progress: str
) -> StreamJob:
    """Build a job that upserts a feed of typed change rows into ``target``."""
    return StreamJob(target.spec.name, feed.stream(spark), target.write, progress)


def replicate_lines(
    spark: SparkSession,
    feed: Feed,
    target: Target,
    progress: str,
    sources: Sequence[Source],
    *,
    from_latest: bool = False,
    follow: bool = False,
    zone: str = SERVER_ZONE,
) -> StreamJob:
    """Build a job that decodes raw CDC lines and upserts one table's changes into ``target``.

    Each source starts after its ``start_seq`` or, with ``from_latest``, after its latest position
    in the feed when the source is first seen. Malformed lines and this table's invalid lines go to
    the :class:`Quarantine` at ``<progress>/quarantine``. Batches and failures are recorded in
    the :class:`Journal` at ``<progress>/journal``.

    ``follow`` enables schema evolution: new fields are added and numeric types are widened as
    needed. Otherwise new fields are dropped and lines that need a wider type are rejected.
    """
    sources = pin_start_positions(
        spark, progress, sources, feed if from_latest else None
    )
    quarantine = Quarantine(spark, f"{progress}/quarantine")
    journal = Journal(spark, f"{progress}/journal")
    writer = LineWriter(target, quarantine, sources, follow, zone, journal)
    lines_df = feed.stream(spark).select(*LINE_COLUMNS)
    return StreamJob(
        target.spec.name, lines_df, writer.write, progress, journal=journal
    )


def replicate_tables(
    spark: SparkSession,
    feed: Feed,
    targets: Sequence[Target],
    progress: str,
    sources: Sequence[Source],
    *,
    from_latest: bool = False,
    follow: bool = False,
    zone: str = SERVER_ZONE,
    batch_size: int | None = None,
) -> list[StreamJob]:
    """Build the jobs for a :class:`~rowtide.streaming.service.Service` to replicate ``targets``.

    The first job reads the feed once and routes its lines by table under ``progress``. Each target
    gets a downstream :func:`replicate_lines` job that applies at most ``batch_size`` lines per
    batch. All start at the same positions, and each checkpoints under ``<progress>/<table>``. A
    table added later receives only the lines routed from then on.
    """
    sources = pin_start_positions(
        spark, progress, sources, feed if from_latest else None
    )
    table_names = [target.spec.name for target in targets]
    router = Router(f"{progress}/routed-lines", table_names, batch_size)
    jobs = [
        StreamJob(
            ROUTING_NAME, feed.stream(spark), router.write, f"{progress}/{ROUTING_NAME}"
        )
    ]
    for name, target in zip(table_names, targets):
        table_args = router.feed(name), target, f"{progress}/{name}"
        job = replicate_lines(spark, *table_args, sources, follow=follow, zone=zone)
        jobs.append(replace(job, after=ROUTING_NAME))
    return jobs


def pin_start_positions(
    spark: SparkSession,
    progress: str,
    sources: Sequence[Source],
    feed: Feed | None = None,
) -> list[Source]:
    """Return ``sources`` with the start positions persisted when each was first seen.

    If ``feed`` is given, new sources start after their latest position in it. Recomputing positions
    on every start would skip changes that arrived while the job was down.
    """
    positions_dir = Location(spark, progress) / "_start"
    position_files = {
        source.db_id: positions_dir / f"{source.db_id}.json" for source in sources
    }
    new_sources = [
        source for source in sources if not position_files[source.db_id].exists()
    ]
    if new_sources and feed is not None:
        new_sources = at_end_of_log(new_sources, spread(feed.read(spark), by="line_id"))
    for source in new_sources:
        position_files[source.db_id].create_json({"start_seq": source.start_seq})
    return [
        replace(source, **position_files[source.db_id].read_json())
        for source in sources
    ]


@dataclass(frozen=True)
class LineWriter:
    """Applies a batch of raw CDC lines to one target and quarantines invalid lines."""

    target: Target
    quarantine: Quarantine
    sources: Sequence[Source]
    follow: bool = False
    zone: str = SERVER_ZONE
    journal: Journal | None = None

    def write(self, lines_df: DataFrame, batch: Batch | None = None) -> int:
        """Apply ``lines_df``, parsing each line once, and return the number of rows synced."""
        start_time = time.monotonic()
        with self._checked(spread(lines_df, by="line_id")) as validated_df:
            should_apply = col("reason").isNull() & after_start(self.sources)
            rejected_count, applied_count, update_count = validated_df.select(
                count("reason"),
                count_if(should_apply),
                count_if(should_apply & (col("op") == "u")),
            ).first()
            spec = self.target.spec
            if rejected_count:
                self.quarantine.set_aside(validated_df, batch)
                log.warning("%s: %d lines set aside", spec.name, rejected_count)
            if not applied_count:
                return 0
            changes_df = changes_to_apply(validated_df, spec, self.sources, self.zone)
            rows_synced = self.target.write(changes_df, batch)
        if self.journal and batch:
            elapsed_seconds = time.monotonic() - start_time
            self.journal.committed(
                batch, applied_count, applied_count + update_count, elapsed_seconds
            )
        return rows_synced

    @contextmanager
    def _checked(self, lines_df: DataFrame) -> Iterator[DataFrame]:
        """Yield validated lines that may belong to this table, evolving its schema if enabled."""
        spec = self.target.spec
        decoded_df = (prevalidate_lines if self.follow else validate_table_lines)(
            lines_df, spec
        )
        table_df = decoded_df.where(
            coalesce(is_from(self.sources, spec.name), lit(True))
        )
        table_df = table_df.withColumn(DB_ID, source_id(self.sources))
        if not self.follow:
            table_df = table_df.withColumn(
                "payload", expr("if(reason IS NULL, NULL, payload)")
            )
        with staged(table_df) as validated_df:
            if self.follow:
                evolved_spec, validated_df = evolve_schema(
                    validated_df, spec, after_start(self.sources)
                )
                self.target.evolve(evolved_spec)
            yield validated_df
