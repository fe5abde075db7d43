"""Optimizer size estimates for choosing an execution strategy. No Spark job is triggered."""

from pyspark.sql import DataFrame

MIB = 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df``: close for file scans, a large but safe overestimate for joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()
