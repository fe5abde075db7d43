"""Fault injection for testing recovery from job and target failures."""

from collections.abc import Sequence
from dataclasses import replace
from enum import Enum, auto

from pyspark.sql import DataFrame

from rowtide.sinks.store import Batch
from rowtide.sinks.target import Target
from rowtide.streaming.job import StreamJob


class CrashPoint(Enum):
    BEFORE_COMMIT = auto()
    """The batch is planned but not committed to the sink, so a restart must write it."""
    AFTER_COMMIT = auto()
    """The batch is in the sink but not checkpointed, so a restart must not write it again."""


class InjectedFailure(RuntimeError):
    """A failure raised deliberately by fault injection."""


class TargetUnavailable(InjectedFailure):
    """An injected write failure that simulates a target outage."""


class FlakyTarget:
    """Wraps ``target`` and fails its first ``num_failures`` writes."""

    def __init__(self, target: Target, num_failures: int):
        self._target = target
        self._refusals = num_failures

    def write(self, changes_df: DataFrame, batch: Batch | None = None) -> int:
        if self._refusals > 0:
            self._refusals -= 1
            raise TargetUnavailable(self._target.spec.name)
        return self._target.write(changes_df, batch)

    def __getattr__(self, name: str) -> object:
        return getattr(self._target, name)


def inject_crashes(
    job: StreamJob, crash_points: Sequence[CrashPoint | None]
) -> StreamJob:
    """Return a copy of ``job`` whose nth write attempt fails at the nth crash point, if any."""
    remaining_crashes = iter(crash_points)

    def write(df: DataFrame, batch: Batch) -> int | None:
        crash_point = next(remaining_crashes, None)
        if crash_point is None:
            return job.write(df, batch)
        if crash_point is CrashPoint.AFTER_COMMIT:
            job.write(df, batch)
        raise InjectedFailure(f"{job.name}: {crash_point.name} in batch {batch.number}")

    return replace(job, write=write)
