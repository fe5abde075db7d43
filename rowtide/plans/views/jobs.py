"""Materialized views of the payment service, maintained incrementally from its change feeds.

Each job processes all available data and returns the view. Rerunning a job with the same
``work_dir`` resumes from its checkpoint.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rowtide.plans.dataset import Dataset
from rowtide.streaming.views.activity import CallBursts, FeedStalls
from rowtide.streaming.views.alerts import StuckPayments
from rowtide.streaming.views.archive import ChangeArchive
from rowtide.streaming.views.periods import PeriodHistory
from rowtide.streaming.views.refunds import RefundsWithPayments
from rowtide.streaming.views.tallies import compute_hourly_rates
from rowtide.streaming.views.totals import MerchantTotals
from rowtide.tables import API_LOGS, CHARGEBACK, REFUND_REQUESTS, TRANSACTION
from rowtide.workspace import create_scratch_dir


def stream_dedup_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive each API log change exactly once, regardless of late or duplicate delivery.

    Feeds deliver at least once, so audits and replays rely on this deduplicated archive.
    """
    work_dir = work_dir or create_scratch_dir(spark, "archive")
    feed = Dataset(spark, data_dir).change_feed(API_LOGS)
    return ChangeArchive(spark, work_dir, API_LOGS).catch_up(
        feed.replay(spark, work_dir)
    )


def stream_change_rates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count inserts, updates and deletes per database, table and commit hour.

    Late records count toward the hour they were committed in. Redeliveries are not deduplicated.
    """
    work_dir = work_dir or create_scratch_dir(spark, "rates")
    feed = Dataset(spark, data_dir).line_feed().select("committed_at", "payload")
    return compute_hourly_rates(feed.replay(spark, work_dir), work_dir)


def stream_merchant_totals(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain each merchant's paid total as payments are updated, reassigned and deleted."""
    dataset = Dataset(spark, data_dir)
    work_dir = work_dir or create_scratch_dir(spark, "totals")
    view = MerchantTotals(spark, work_dir, seed=dataset.warehouse_path(TRANSACTION))
    return view.catch_up(
        dataset.change_feed(TRANSACTION).select(*view.columns).replay(spark, work_dir)
    )


def stream_refund_payment_join(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain the join of refunds to payments as both tables change."""
    dataset = Dataset(spark, data_dir)
    work_dir = work_dir or create_scratch_dir(spark, "refunds")
    view = RefundsWithPayments(
        spark,
        work_dir,
        dataset.warehouse_path(REFUND_REQUESTS),
        dataset.warehouse_path(TRANSACTION),
    )
    refunds = dataset.change_feed(REFUND_REQUESTS).select(*view.refund_columns)
    payments = dataset.change_feed(TRANSACTION).select(*view.payment_columns)
    return view.catch_up(
        view.interleave(
            refunds.replay(spark, f"{work_dir}/refunds"),
            payments.replay(spark, f"{work_dir}/payments"),
        )
    )


def stream_chargeback_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the SCD Type 2 history of chargeback status and amount, handling late changes."""
    work_dir = work_dir or create_scratch_dir(spark, "periods")
    view = PeriodHistory(spark, work_dir, CHARGEBACK, tracked=["status", "amount"])
    feed = Dataset(spark, data_dir).change_feed(CHARGEBACK).select(*view.columns)
    return view.catch_up(feed.replay(spark, work_dir))


def stream_api_call_bursts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    session_gap: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Sessionize each payment's API calls into bursts to reveal retry storms.

    Consecutive calls at most ``session_gap`` apart belong to the same burst. A late call is added
    to its burst and may merge two existing bursts.
    """
    work_dir = work_dir or create_scratch_dir(spark, "bursts")
    view = CallBursts(spark, work_dir, session_gap)
    feed = Dataset(spark, data_dir).change_feed(API_LOGS).select(*view.columns)
    return view.catch_up(feed.replay(spark, work_dir))


def stream_stuck_payments(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    timeout: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Emit an alert for each new payment that is neither paid nor failed within ``timeout``.

    The timeout is measured with the feed's timestamps, so a replay emits the same alerts.
    ``finished_at`` is set if the payment finished after the timeout.
    """
    work_dir = work_dir or create_scratch_dir(spark, "alerts")
    view = StuckPayments(spark, work_dir, timeout)
    feed = Dataset(spark, data_dir).change_feed(TRANSACTION).select(*view.columns)
    return view.catch_up(feed.replay(spark, work_dir))


def stream_feed_stalls(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    timeout: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Detect periods in which a registered database delivered no records.

    A gap longer than ``timeout`` between two arrivals suggests a connector or network failure.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = work_dir or create_scratch_dir(spark, "stalls")
    view = FeedStalls(spark, work_dir, dataset.sources(), timeout)
    return view.catch_up(
        dataset.line_feed().select(*view.columns).replay(spark, work_dir)
    )
