"""Tests for model accuracy on holdout data and for leakage of that data into predictions."""

from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd
import pytest

from rowtide.plans.learning.jobs import (
    change_volume_forecast,
    chargeback_risk_model,
    payment_failure_model,
    unusual_change_detection,
)
from rowtide.sinks.parquet import read_published
from tests.support import make_change, query, write_dataset

EARLIER = datetime(2024, 2, 29, 23, 59, 59)
LATER = datetime(2024, 3, 1)


def roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def predict_failure_probabilities(spark, dataset_path, payments):
    dataset_path.mkdir(exist_ok=True)
    rows = [
        {"transactionID": key, "dbId": 1, **row} for key, row in enumerate(payments)
    ]
    scored_df = payment_failure_model(
        spark, write_dataset(dataset_path, wh_transaction=rows)
    )
    return [row.probability for row in scored_df.orderBy("transactionID").collect()]


def run_forecast(spark, dataset_path, volumes):
    """Run the forecast on a feed whose consecutive hourly line counts are ``volumes``."""
    dataset_path.mkdir(exist_ok=True)
    timestamps = [
        LATER + timedelta(hours=hour)
        for hour, n in enumerate(volumes)
        for _ in range(n)
    ]
    data_dir = write_dataset(
        dataset_path, change_lines=[{"committed_at": ts} for ts in timestamps]
    )
    return change_volume_forecast(spark, data_dir).orderBy("hour_start").collect()


@pytest.mark.parametrize("model", [chargeback_risk_model, payment_failure_model])
def test_models_meet_and_report_holdout_auc(spark, data_root, tmp_path, model):
    scored_pdf = (
        model(spark, str(data_root / "sf0.1"), report=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    labels = scored_pdf["label"]
    scores = scored_pdf.iloc[:, -1]

    assert scores.between(0, 1).all()
    assert roc_auc(labels, scores) >= 0.70
    assert scores.mean() == pytest.approx(
        labels.mean(), abs=0.04 if "score" in scored_pdf else 0.02
    )
    metrics = read_published(spark, tmp_path).first()
    assert metrics.roc_auc == pytest.approx(roc_auc(labels, scores), abs=0.001)


def test_holdout_labels_do_not_leak_and_edge_cases_are_scored(spark, tmp_path):
    training_rows = [
        {
            "createdDate": EARLIER,
            "operatorID": n % 2,
            "status": 2 + n % 2,
            "amount": Decimal(50),
        }
        for n in range(200)
    ]
    holdout_rows = [
        {"operatorID": 0},
        {"operatorID": 1},
        {"operatorID": 77, "amount": Decimal(-1)},
        {},
    ]
    paid_scores, failed_scores = (
        predict_failure_probabilities(
            spark,
            tmp_path / str(status),
            training_rows
            + [{"createdDate": LATER, "status": status, **row} for row in holdout_rows],
        )
        for status in (2, 3)
    )
    assert paid_scores == pytest.approx(failed_scores)
    assert (
        0
        < paid_scores[0]
        < min(paid_scores[2:])
        <= max(paid_scores[2:])
        < paid_scores[1]
        < 1
    )


def test_single_class_training_gives_equal_scores(spark, tmp_path):
    holdout_rows = [
        {"createdDate": LATER, "status": 2 + n, "operatorID": n} for n in (0, 1)
    ]
    scores = predict_failure_probabilities(
        spark, tmp_path, [{"createdDate": EARLIER, "status": 2}, *holdout_rows]
    )
    assert len(scores) == 2 and scores[0] == scores[1]


def test_forecast_beats_training_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    forecast_pdf = change_volume_forecast(spark, data_dir).toArrow().to_pandas()
    cutoff = forecast_pdf["hour_start"].min()
    sql = f"SELECT count(*), min(committed_at) FROM change_lines WHERE committed_at < '{cutoff}'"
    line_count, first_ts = query(data_dir, sql).fetchone()
    baseline = line_count / (
        (cutoff - pd.Timestamp(first_ts).floor("h")) / pd.Timedelta(hours=1)
    )

    assert len(forecast_pdf) == 168
    mae = (forecast_pdf["forecast"] - forecast_pdf["actual"]).abs().mean()
    assert mae <= 0.5 * (baseline - forecast_pdf["actual"]).abs().mean()


def test_forecast_learns_zero_volume_hours_and_ignores_holdout_week(spark, tmp_path):
    weekly_pattern = [3, 0, 1] * 56
    for name, holdout_week in {"usual": weekly_pattern, "surge": [9] * 168}.items():
        forecast_rows = run_forecast(
            spark, tmp_path / name, weekly_pattern * 2 + holdout_week
        )
        assert [row.actual for row in forecast_rows] == holdout_week
        assert [row.forecast for row in forecast_rows] == pytest.approx(weekly_pattern)


def test_forecast_is_zero_without_training_data(spark, tmp_path):
    forecast_rows = run_forecast(spark, tmp_path, [2])
    assert [(row.actual, row.forecast) for row in forecast_rows] == [(0, 0)] * 167 + [
        (2, 0)
    ]
    assert forecast_rows[-1].hour_start == LATER


def test_flags_manual_edit_despite_repeated_edits_to_one_key(spark, tmp_path):
    def make_update(seq, key, before, after):
        images = {"-U": before, "+U": after}
        return [
            make_change(seq, kind, transactionID=key, **row)
            for kind, row in images.items()
        ]

    paid = {"status": 2, "amount": Decimal(5)}
    edited = {**paid, "amount": Decimal(6)}
    changes = []
    for key in range(40):
        changes += make_update(key, key, {**paid, "status": 0}, paid)
        changes += make_update(100 + key, key, paid, {**paid, "acknowledge": 1})
        changes += make_update(200 + key, 0, paid, edited)
    changes += make_update(300, 5, paid, edited)

    scored_df = unusual_change_detection(
        spark, write_dataset(tmp_path, transaction_changes=changes)
    )
    flagged = {
        row.seq: row.rare_traits for row in scored_df.where("is_unusual").collect()
    }
    assert flagged == dict.fromkeys([*range(200, 240), 300], ["amount"])
