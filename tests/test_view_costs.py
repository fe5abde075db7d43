"""Tests that the cost of applying a small batch to a view is independent of its state size."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import xxhash64

from rowtide.streaming.views.activity import CallBursts
from rowtide.streaming.views.alerts import StuckPayments
from rowtide.streaming.views.archive import ChangeArchive
from rowtide.streaming.views.periods import PeriodHistory
from rowtide.streaming.views.refunds import RefundsWithPayments
from rowtide.streaming.views.totals import MerchantTotals
from rowtide.tables import API_LOGS, REFUND_REQUESTS, TRANSACTION
from tests.support import NOTES, capture_task_metrics

STORED_ROW_COUNT = 200_000
MINUTE = timedelta(minutes=1)


def changes(ids_df, spec, **overrides):
    """Build an insert per ID ``n``, committed at minute ``2 * n``; ``overrides`` are SQL expressions."""
    metadata_exprs = {"seq": "n", "sub": "1", "row_kind": "'+I'", "dbId": "1"}
    column_exprs = {
        **metadata_exprs,
        "committed_at": "timestamp_seconds(120 * n)",
        **overrides,
    }
    columns = (
        f"cast({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in spec.change_schema.items()
    )
    return ids_df.toDF("n").selectExpr(*columns)


@pytest.mark.parametrize(
    ("view", "arguments", "spec", "values"),
    [
        (PeriodHistory, (NOTES, ["text"]), NOTES, {"id": "1", "text": "'same'"}),
        (PeriodHistory, (NOTES, ["text"]), NOTES, {"id": "1", "text": "n"}),
        (StuckPayments, (MINUTE,), TRANSACTION, {"transactionID": "1", "status": "2"}),
        (CallBursts, (MINUTE,), API_LOGS, {"transaction_transactionID": "1"}),
    ],
)
def test_new_change_for_hot_key_avoids_history_scan(
    spark, tmp_path, view, arguments, spec, values
):
    view = view(spark, tmp_path, *arguments)
    view.write(changes(spark.range(STORED_ROW_COUNT), spec, **values))
    with capture_task_metrics(spark) as metrics:
        view.write(
            changes(spark.range(STORED_ROW_COUNT, STORED_ROW_COUNT + 1), spec, **values)
        )
    assert metrics.read < 1000 and metrics.shuffled < 100 and metrics.written < 10


@pytest.fixture
def scattered(spark):
    """Return 100 IDs evenly spaced across the stored range."""
    return spark.range(17, STORED_ROW_COUNT, STORED_ROW_COUNT // 100)


def seed(spark, directory, spec, **overrides):
    df = changes(spark.range(STORED_ROW_COUNT), spec, **overrides).select(
        *spec.target_schema
    )
    df.orderBy(xxhash64(spec.key)).write.parquet(f"{directory}/{spec.name}")
    return f"{directory}/{spec.name}"


def test_archive_deduplicates_late_changes_without_full_scan(
    spark, tmp_path, scattered
):
    archive = ChangeArchive(spark, tmp_path, NOTES)
    archive.write(changes(spark.range(STORED_ROW_COUNT), NOTES))
    with capture_task_metrics(spark) as metrics:
        archive.write(
            changes(scattered, NOTES).union(changes(scattered, NOTES, dbId="2"))
        )
    assert (
        metrics.read < STORED_ROW_COUNT / 10
        and archive.read().count() == STORED_ROW_COUNT + 100
    )


def test_scattered_payments_update_totals_without_full_scan(spark, tmp_path, scattered):
    payments_path = seed(spark, tmp_path, TRANSACTION, transactionID="n", status="2")
    view = MerchantTotals(spark, tmp_path, payments_path)
    with capture_task_metrics(spark) as metrics:
        view.write(changes(scattered, TRANSACTION, transactionID="n", status="3"))
    assert (
        metrics.read < STORED_ROW_COUNT / 10
        and view.read().first().paid_count == STORED_ROW_COUNT - 100
    )


def test_scattered_payments_join_refunds_without_full_scan(spark, tmp_path, scattered):
    refunds_path = seed(
        spark,
        tmp_path,
        REFUND_REQUESTS,
        id="n",
        transactionId=f"n * 7919 % {STORED_ROW_COUNT}",
    )
    payments_path = seed(spark, tmp_path, TRANSACTION, transactionID="n")
    view = RefundsWithPayments(spark, tmp_path, refunds_path, payments_path)
    payment_changes_df = changes(scattered, TRANSACTION, transactionID="n", status="2")
    with capture_task_metrics(spark) as metrics:
        view.write(
            view.interleave(
                changes(spark.range(0), REFUND_REQUESTS), payment_changes_df
            )
        )
    assert (
        metrics.read < 3 * STORED_ROW_COUNT / 10
        and view.read().where("payment_status = 2").count() == 100
    )
