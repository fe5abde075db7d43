"""Tests for incremental views across runs: late-arriving rows and idempotent batch replay."""

from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rowtide.sinks.store import Batch
from rowtide.sources.feeds import TextFeed
from rowtide.streaming.drills import CrashPoint, inject_crashes
from rowtide.streaming.views.activity import CallBursts
from rowtide.streaming.views.alerts import StuckPayments
from rowtide.streaming.views.periods import PeriodHistory
from rowtide.streaming.views.refunds import RefundsWithPayments
from rowtide.streaming.views.tallies import AggregateView, compute_feed_stats
from rowtide.streaming.views.totals import MerchantTotals
from rowtide.tables import API_LOGS, REFUND_REQUESTS, TRANSACTION
from tests.support import (
    NOON,
    NOTES,
    make_arrow_table,
    to_multiset,
    make_change,
    write_feed_file,
    make_df,
    payload,
)


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def seed(directory, spec, *rows):
    path = directory / f"{spec.name}.parquet"
    pq.write_table(
        make_arrow_table([{"dbId": 1, **row} for row in rows], spec.target_schema), path
    )
    return str(path)


def test_totals_ignore_replayed_batch_and_incorrect_before_image(spark, tmp_path):
    payment = {"transactionID": 1, "status": 2, "amount": Decimal(5)}
    seed_path = seed(tmp_path, TRANSACTION, {**payment, "merchantID": 10})
    merchant_changes = [
        make_change(1, "-U", **payment, merchantID=99),
        make_change(1, "+U", **payment, merchantID=None),
    ]
    for _ in range(2):
        view = MerchantTotals(spark, tmp_path, seed_path)
        view.write(
            make_df(spark, merchant_changes, TRANSACTION.change_schema),
            Batch("stream", 0),
        )
    assert to_multiset(view.read()) == to_multiset([(None, None, 1, 5, 0)])


def test_refund_view_reflects_payment_insert_and_delete(spark, tmp_path):
    refunds_path = seed(tmp_path, REFUND_REQUESTS, {"id": 1, "transactionId": 7})
    view = RefundsWithPayments(
        spark, tmp_path, refunds_path, seed(tmp_path, TRANSACTION)
    )

    def apply_and_read(payment_change):
        empty_refunds_df = make_df(spark, [], REFUND_REQUESTS.change_schema)
        view.write(
            view.interleave(
                empty_refunds_df,
                make_df(spark, [payment_change], TRANSACTION.change_schema),
            )
        )
        return to_multiset(view.read().select("payment_found", "payment_status"))

    assert apply_and_read(
        make_change(1, "+I", transactionID=7, status=2)
    ) == to_multiset([(True, 2)])
    assert apply_and_read(
        make_change(2, "-D", transactionID=7, status=2)
    ) == to_multiset([(False, None)])


def test_late_changes_split_and_merge_stored_periods(spark, tmp_path):
    def apply_and_read(*changes):
        view = PeriodHistory(spark, tmp_path, NOTES, ["text"])
        rows = [
            make_change(seq, row_kind, id=1, text=text)
            for seq, row_kind, text in changes
        ]
        view.write(make_df(spark, rows, NOTES.change_schema))
        return sorted(
            map(tuple, view.read().select("from_seq", "to_seq", "text").collect())
        )

    assert apply_and_read((10, "+I", "a"), (30, "+U", "a")) == [(10, None, "a")]
    assert apply_and_read((20, "-U", "a")) == [(10, 20, "a"), (30, None, "a")]
    assert apply_and_read((20, "+U", "a"), (5, "+I", "a")) == [(5, None, "a")]


def test_late_call_merges_bursts_and_duplicate_is_ignored(spark, tmp_path):
    def apply_and_read(*minutes):
        view = CallBursts(spark, tmp_path, timedelta(minutes=5))
        calls = [
            make_change(n, "+I", 1, minutes_after_noon(n), transaction_transactionID=7)
            for n in minutes
        ]
        view.write(make_df(spark, calls, API_LOGS.change_schema))
        return to_multiset(view.read().select("first_at", "last_at", "call_count"))

    assert apply_and_read(0, 10) == to_multiset(
        [
            (minutes_after_noon(0), minutes_after_noon(0), 1),
            (minutes_after_noon(10), minutes_after_noon(10), 1),
        ]
    )
    assert apply_and_read(5, 10) == to_multiset(
        [(minutes_after_noon(0), minutes_after_noon(10), 3)]
    )


def test_alert_fires_at_deadline_and_is_retracted_by_on_time_completion(
    spark, tmp_path
):
    def apply_and_read(change):
        view = StuckPayments(spark, tmp_path, timedelta(minutes=30))
        view.write(make_df(spark, [change], TRANSACTION.change_schema))
        return [alert.transactionID for alert in view.read().collect()]

    assert (
        apply_and_read(
            make_change(1, "+I", 1, minutes_after_noon(0), transactionID=7, status=0)
        )
        == []
    )
    assert apply_and_read(
        make_change(3, "-D", 1, minutes_after_noon(30), transactionID=8)
    ) == [7]
    assert (
        apply_and_read(
            make_change(2, "+U", 1, minutes_after_noon(30), transactionID=7, status=2)
        )
        == []
    )


def test_feed_stats_read_each_file_once_across_runs(spark, tmp_path):
    inbox = tmp_path / "inbox"
    for seq in (1, 2):
        write_feed_file(inbox, [payload(seq, after={})])
        stats_df = compute_feed_stats(
            TextFeed(str(inbox)).stream(spark), str(tmp_path / "stock")
        )
    assert to_multiset(stats_df) == to_multiset([("shop", "notes", "c", 2, 1, 2)])


def test_aggregate_view_recovers_from_crash_after_commit(spark, tmp_path):
    inbox = tmp_path / "inbox"
    write_feed_file(inbox, ["a", "a"])
    counts_df = TextFeed(str(inbox)).stream(spark).groupBy("payload").count()
    view = AggregateView(spark, tmp_path / "tally", dict(counts_df.dtypes), ["payload"])
    with pytest.raises(StreamingQueryException):
        inject_crashes(view.job(counts_df), [CrashPoint.AFTER_COMMIT]).drain()
    write_feed_file(inbox, ["a"])
    assert to_multiset(view.catch_up(counts_df)) == to_multiset([("a", 3)])
