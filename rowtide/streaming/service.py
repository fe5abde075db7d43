"""Supervision of concurrent streaming jobs in one application, with independent restarts."""

import logging
import math
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from threading import Event

from rowtide.session import is_stopped
from rowtide.streaming.job import SPARK_ERRORS, StreamJob

log = logging.getLogger(__name__)

HEALTHY_SECONDS = 600
"""A job's consecutive failure count resets if it ran for longer than this before failing."""

MAX_BACKOFF = 12
"""Maximum backoff multiplier. The restart delay doubles with each consecutive failure."""


class Service:
    """Runs ``jobs`` concurrently and restarts failed jobs from their checkpoints.

    Restarts are unlimited by default, with exponential backoff starting at ``pause_seconds``. A
    failure is final only if the job or Spark has been asked to stop, or after ``max_restarts``
    consecutive restarts, if set. The other jobs continue, and the error is raised once they finish.
    """

    def __init__(
        self,
        jobs: Sequence[StreamJob],
        max_restarts: int | None = None,
        pause_seconds: float = 5,
    ):
        self._jobs = sorted(jobs, key=lambda job: job.after is not None)
        self._max_restarts = math.inf if max_restarts is None else max_restarts
        self._pause_seconds = pause_seconds
        self._stop = {job.name: Event() for job in jobs}
        self._runs: dict[str, Future] = {}
        self.restarts: Counter[str] = Counter()

    def drain(self) -> None:
        """Run every job until it has processed all available data, and return."""
        self._launch(self._drain)
        self.wait()

    @contextmanager
    def running(self, interval: str = "1 second") -> Iterator[None]:
        """Run all jobs continuously in the background for the duration of the ``with`` block.

        On exit the jobs are stopped in order, each after writing its pending data.
        """
        self._launch(lambda job: job.follow(self._stop[job.name], interval))
        try:
            yield
        finally:
            for name, future in self._runs.items():
                self._stop[name].set()
                wait([future])
        self.wait()

    def wait(self, seconds: float | None = None) -> bool:
        """Return whether all jobs finish within ``seconds``.

        If they do and any failed, raise the error of the first failed job in launch order.
        """
        if wait(self._runs.values(), seconds).not_done:
            return False
        for future in self._runs.values():
            future.result()
        return True

    def _drain(self, job: StreamJob) -> None:
        if job.after is not None:
            wait([self._runs[job.after]])
        job.drain()

    def _launch(self, run_job: Callable[[StreamJob], None]) -> None:
        pool = ThreadPoolExecutor(len(self._jobs), thread_name_prefix="rowtide")
        for job in self._jobs:
            self._stop[job.name].clear()
            self._runs[job.name] = pool.submit(self._keep_running, job, run_job)
        pool.shutdown(wait=False)

    def _keep_running(
        self, job: StreamJob, run_job: Callable[[StreamJob], None]
    ) -> None:
        failures = 0
        while True:
            start_time = time.monotonic()
            is_last_attempt = self._stop[job.name].is_set()
            try:
                run_job(job)
                log.info("%s: stopped with %d rows synced", job.name, job.rows_synced)
                return
            except SPARK_ERRORS:
                failures = (
                    1
                    if time.monotonic() - start_time > HEALTHY_SECONDS
                    else failures + 1
                )
                if (
                    is_last_attempt
                    or failures > self._max_restarts
                    or is_stopped(job.stream.sparkSession)
                ):
                    log.error(
                        "%s: given up after %d failures in a row", job.name, failures
                    )
                    raise
            backoff_seconds = self._pause_seconds * min(
                2 ** (failures - 1), MAX_BACKOFF
            )
            log.warning("%s: restarting in %g s", job.name, backoff_seconds)
            self.restarts[job.name] += 1
            self._stop[job.name].wait(backoff_seconds)
