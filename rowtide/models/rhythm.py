"""Forecast hourly volume from its daily and weekly seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, least, lit, pmod, try_divide

HOURS_PER_WEEK = 168
HALF_LIFE_HOURS = 4 * HOURS_PER_WEEK
"""Half-life of the observation weights. Exponential decay lets the forecast track growth."""

POOLING_WEEKS = 4
"""Weight of the pooled daily profile, in equivalent weeks of a slot's own observations."""


def weekly_profile(history: DataFrame, last_hour: int) -> DataFrame:
    """Return the expected volume per ``slot``, the hour index modulo one week.

    ``history`` has one ``(hour, volume)`` row for every hour up to ``last_hour``. Each slot has few
    observations, so its mean is shrunk towards the hour-of-day mean scaled by a day-of-week factor.
    The window functions run over the 168 slots only.
    """
    weight = F.pow(0.5, least((last_hour - col("hour")) / HALF_LIFE_HOURS, lit(64)))
    slots = history.groupBy(pmod("hour", lit(HOURS_PER_WEEK)).alias("slot")).agg(
        F.sum(weight * col("volume")).alias("volume"), F.sum(weight).alias("weight")
    )
    hour_window = Window.partitionBy(expr("slot - 24 * (slot div 24)"))
    day_window = Window.partitionBy(expr("slot div 24"))
    day_factor = try_divide(
        F.sum("volume").over(day_window), F.sum(expr("usual * weight")).over(day_window)
    )
    return (
        slots.withColumn(
            "usual",
            F.sum("volume").over(hour_window) / F.sum("weight").over(hour_window),
        )
        .withColumn("pooled", col("usual") * coalesce(day_factor, lit(1.0)))
        .selectExpr(
            "slot",
            f"(volume + {POOLING_WEEKS} * pooled) / (weight + {POOLING_WEEKS}) AS expected",
        )
    )


def forecast(history: DataFrame, last_hour: int, hours: DataFrame) -> DataFrame:
    """Add a ``forecast`` to ``hours`` based on ``history``, using its mean for unseen slots."""
    mean_volume = history.agg(coalesce(avg("volume"), lit(0.0))).first()[0]
    return (
        hours.withColumn("slot", pmod("hour", lit(HOURS_PER_WEEK)))
        .join(weekly_profile(history, last_hour), "slot", "left")
        .select(
            *hours.columns, coalesce("expected", lit(mean_volume)).alias("forecast")
        )
    )
