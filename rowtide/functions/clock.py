"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` first convert to an instant, which shifts any
wall-clock time that falls in a daylight-saving gap of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

HOUR = timedelta(hours=1)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def wall_clock(dt: datetime) -> Column:
    """Return a naive datetime as a ``timestamp_ntz`` literal; ``lit`` would create an instant."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def seconds_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` as an exact decimal number of seconds."""
    return expr(_seconds_between_sql(start, end))


def micros_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return expr(_micros_between_sql(start, end))


def epoch_micros(timestamp: str) -> Column:
    """Return the microseconds since 1970-01-01, measured in wall-clock time."""
    return micros_between(_EPOCH, timestamp)


def period_index(timestamp: str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counting from 1970."""
    micros = _micros_between_sql(_EPOCH, timestamp)
    period_micros = duration // timedelta(microseconds=1)
    return expr(f"({micros} - pmod({micros}, {period_micros})) div {period_micros}")


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start time of a period, given its :func:`period_index`."""
    return expr(_EPOCH) + lit(duration) * index


def _seconds_between_sql(start: str, end: str) -> str:
    return f"cast({end} - {start} AS decimal(18,6))"


def _micros_between_sql(start: str, end: str) -> str:
    return f"cast({_seconds_between_sql(start, end)} * 1000000 AS bigint)"
