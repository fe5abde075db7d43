"""Sessionization: group consecutive events that are at most a given gap apart into intervals.

An interval (spell) is ``(keys, first_at, last_at, counters)``. Intervals can be merged in any
order, so late-arriving events can be merged into stored ones.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from rowtide.functions.clock import period_index


def merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    max_gap: timedelta,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals that overlap or are within ``max_gap``, summing ``sum_columns``.

    A single event is a zero-length interval. Intervals that start in the same time bucket of length
    ``max_gap`` always merge and are pre-aggregated before the shuffle, so a key's window partition
    is bounded by its time span rather than its event count.
    """
    aggregations = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *(F.sum(name).alias(name) for name in sum_columns),
    ]
    periods_df = intervals_df.groupBy(
        *keys, period_index("first_at", max_gap).alias("period")
    ).agg(*aggregations)
    window = Window.partitionBy(*keys).orderBy("period")
    session_cutoff = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(max_gap)
    return (
        periods_df.withColumn("begins", col("first_at") > session_cutoff)
        .withColumn("spell", count_if("begins").over(window))
        .groupBy(*keys, "spell")
        .agg(*aggregations)
        .drop("spell")
    )
