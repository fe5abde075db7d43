"""Checkpointed streaming jobs that write to a sink and resume after a stop or a crash."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from threading import Event, Lock

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtide.files import Location
from rowtide.sinks.store import Batch
from rowtide.streaming.journal import Journal

log = logging.getLogger(__name__)

SPARK_ERRORS = (PySparkException, Py4JJavaError)
"""Exception types raised when a job fails, at startup or while running."""

_POLL_SECONDS = 0.2
_settings_lock = Lock()


@dataclass
class StreamJob:
    """Passes each micro-batch of ``stream`` to ``write``, and checkpoints under ``progress``.

    After a failure Spark replays the last batch with the same number. For exactly-once semantics,
    ``write`` must commit each batch atomically and skip batches it has already committed. An error
    in ``write`` stops the job and propagates to the caller. If ``write`` returns a row count, it is
    logged per batch and added to ``rows_synced``. On failure only the error class is logged and
    recorded in ``journal``, since messages may contain row data. ``after`` names the upstream job
    whose output this one reads.
    """

    name: str
    stream: DataFrame
    write: Callable[[DataFrame, Batch], int | None]
    progress: str
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)
    journal: Journal | None = None
    after: str | None = None
    rows_synced: int = field(default=0, init=False)

    def drain(self) -> None:
        """Process all available data, including a final partial batch, and return."""
        with self._started(availableNow=True) as query:
            query.awaitTermination()

    def follow(self, stop_event: Event, interval: str = "1 second") -> None:
        """Process data as it arrives until ``stop_event`` is set, then drain and return."""
        with self._started(processingTime=interval) as query:
            while not query.awaitTermination(_POLL_SECONDS) and not stop_event.is_set():
                continue
        self.drain()

    def _write(self, df: DataFrame, batch: Batch) -> None:
        if (rows_synced := self.write(df, batch)) is not None:
            self.rows_synced += rows_synced
            log.info(
                "%s: %d rows synced in batch %d", self.name, rows_synced, batch.number
            )

    def _report(self, error: Exception, batch_number: int | None) -> None:
        context = (
            "between batches" if batch_number is None else f"in batch {batch_number}"
        )
        log.error("%s: failed %s with %s", self.name, context, _error_class(error))
        if self.journal:
            self.journal.failed(batch_number, _error_class(error))

    @contextmanager
    def _started(self, **trigger: object) -> Iterator[StreamingQuery]:
        checkpoint = Location(self.stream.sparkSession, self.progress) / "checkpoint"
        just_written, error_reported = Event(), Event()

        def write_batch(df: DataFrame, batch_number: int) -> None:
            try:
                self._write(
                    df, Batch((checkpoint / "metadata").read_json()["id"], batch_number)
                )
            except Exception as error:
                error_reported.set()
                self._report(error, batch_number)
                raise
            just_written.set()

        writer = self.stream.writeStream.outputMode(self.output_mode).trigger(**trigger)
        try:
            with _override_settings(self.stream.sparkSession, self.settings):
                query = writer.foreachBatch(write_batch).start(
                    checkpointLocation=checkpoint.path
                )
            with _graceful_stop(query, just_written):
                yield query
        except SPARK_ERRORS as error:
            if not error_reported.is_set():
                self._report(error, None)
            raise


@contextmanager
def _graceful_stop(query: StreamingQuery, just_written: Event) -> Iterator[None]:
    """Stop ``query`` when idle or right after a write; interrupting one is safe but wasteful."""
    try:
        yield
        just_written.clear()
        while query.status["isTriggerActive"] and not just_written.wait(_POLL_SECONDS):
            continue
    finally:
        query.stop()


def _error_class(error: BaseException) -> str:
    if isinstance(error, Py4JJavaError):
        root_cause = error.java_exception
        while (cause := root_cause.getCause()) is not None:
            root_cause = cause
        return root_cause.getClass().getName()
    condition = error.getCondition() if isinstance(error, PySparkException) else None
    return condition or type(error).__name__


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the session config.

    A query copies the session config at startup, so this is the only way to configure it per query.
    """
    with _settings_lock, ExitStack() as stack:
        for name, value in settings.items():
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)
        yield
