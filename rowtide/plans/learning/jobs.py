"""Risk scoring, volume forecasting and anomaly detection.

The predictive jobs use a time-based train/test split. Evaluation metrics for the holdout period are
logged and written to ``report``.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from rowtide.functions.clock import HOUR, period_index, period_start, wall_clock
from rowtide.functions.payments import FAILED, PAID, is_paid
from rowtide.models import outcome, rhythm, surprise
from rowtide.plans.dataset import Dataset
from rowtide.sinks.parquet import publish
from rowtide.tables import CHARGEBACK, DB_ID, TRANSACTION
from rowtide.workspace import materialize, create_scratch_dir

log = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2024, 3, 1)


def chargeback_risk_model(
    spark: SparkSession,
    data_dir: str,
    report: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a chargeback risk model on paid payments before ``cutoff`` and score later ones."""
    dataset = Dataset(spark, data_dir)
    disputed = dataset.warehouse(CHARGEBACK).selectExpr(
        "transactionId AS transactionID", DB_ID, "1 AS label"
    )
    paid = dataset.warehouse(TRANSACTION).where(is_paid())
    labelled = paid.join(disputed.distinct(), TRANSACTION.row_id, "left").fillna(
        {"label": 0}
    )
    return _train_and_score(labelled, cutoff, report).withColumnRenamed(
        "probability", "score"
    )


def payment_failure_model(
    spark: SparkSession,
    data_dir: str,
    report: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict payment failure probability, for comparing actual with expected failures."""
    payments = Dataset(spark, data_dir).warehouse(TRANSACTION)
    labelled = payments.selectExpr("*", f"int(status = {FAILED}) AS label")
    return _train_and_score(
        labelled.where(col("status").isin(PAID, FAILED)), cutoff, report
    )


def change_volume_forecast(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Forecast hourly volume for the feed's last week from the preceding weeks.

    Returns one row per holdout hour, with the ``actual`` line count and the ``forecast``, for
    capacity planning.
    """
    lines = Dataset(spark, data_dir).line_feed().read(spark)
    hour = period_index("committed_at", HOUR).alias("hour")
    hourly_counts = materialize(lines.groupBy(hour).agg(count("*").alias("volume")))
    first, last = hourly_counts.agg(F.min("hour"), F.max("hour")).first()
    first, split, end = (
        (0, 0, 0)
        if last is None
        else (first, last + 1 - rhythm.HOURS_PER_WEEK, last + 1)
    )

    def get_volumes(start: int, stop: int) -> DataFrame:
        hours = spark.range(start, stop).toDF("hour")
        return hours.join(hourly_counts, "hour", "left").fillna({"volume": 0})

    predictions = materialize(
        rhythm.forecast(
            get_volumes(first, split), split - 1, get_volumes(split, end)
        ).select(
            period_start(col("hour"), HOUR).alias("hour_start"),
            col("volume").alias("actual"),
            "forecast",
        )
    )
    _report(
        predictions.selectExpr(
            "avg(actual) AS mean_actual", "avg(abs(forecast - actual)) AS mean_error"
        ),
        report,
    )
    return predictions


def unusual_change_detection(
    spark: SparkSession, data_dir: str, rare: float = 0.1
) -> DataFrame:
    """Flag payment updates whose changes are anomalous for their status transition.

    This detects manual edits, such as an amount or merchant change on a payment that remains paid.
    """
    changes = Dataset(spark, data_dir).changes(TRANSACTION)
    scored = surprise.score_updates(changes, TRANSACTION, "status", rare)
    return scored.withColumn("is_unusual", size("rare_traits") > 0)


def _train_and_score(
    labelled: DataFrame, cutoff: datetime, report: str | None
) -> DataFrame:
    output_cols = [*TRANSACTION.row_id, "label"]
    payments = materialize(labelled.select(*output_cols, *outcome.INPUT_COLUMNS))
    is_train = col("createdDate") < wall_clock(cutoff)
    model_path = f"{create_scratch_dir(labelled.sparkSession, 'model')}/weights"
    predictions = outcome.train_and_predict(
        payments.where(is_train), payments.where(~is_train), model_path
    )
    scored = materialize(predictions.select(*output_cols, "probability"))
    _report(outcome.quality(scored), report)
    return scored


def _report(metrics: DataFrame, report: str | None) -> None:
    log.info("quality on held-out rows: %s", publish(metrics, report).first().asDict())
