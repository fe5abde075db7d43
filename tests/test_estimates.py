"""Tests comparing sketch estimates with exact results on sample and edge-case data."""

from math import ceil, floor

import pytest

from rowtide.plans.monitoring.jobs import (
    approx_changed_keys,
    approx_hot_keys,
    approx_lag_percentiles,
)
from rowtide.plans.reporting.jobs import approx_active_payers
from tests.awkward import generate_edge_case_tables
from tests.support import query, write_dataset


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


def index_by_group(rows):
    """Return a dict of the last column's values, keyed by all the other columns."""
    return {tuple(row[:-1]): row[-1] for row in rows}


def test_approx_changed_keys_within_tolerance(spark, data_dir):
    sql = """
        SELECT level, if(level = 'total', NULL, date_trunc(unit, committed_at)::DATE),
            count(*), count(DISTINCT message_key)
        FROM change_lines,
            (VALUES ('day', 'day'), ('month', 'month'), ('total', 'day')) t(level, unit)
        WHERE message_key IS NOT NULL GROUP BY ALL"""
    exact = index_by_group(query(data_dir, sql).fetchall())
    estimated = index_by_group(approx_changed_keys(spark, data_dir).collect())
    assert estimated == pytest.approx(exact, rel=0.04, abs=1)


def test_approx_active_payers_within_tolerance(spark, data_dir):
    sql = """
        WITH paid AS (
            SELECT merchantID, createdDate::DATE AS day, mobileNo FROM wh_transaction
            WHERE status = 2 AND mobileNo NOT IN ('', '00000000000')
        )
        SELECT d.*, count(DISTINCT mobileNo)
        FROM (SELECT merchantID, day, count(*) FROM paid GROUP BY ALL) d
        JOIN paid p ON p.merchantID = d.merchantID AND p.day BETWEEN d.day - 29 AND d.day
        GROUP BY ALL"""
    exact = index_by_group(query(data_dir, sql).fetchall())
    estimated = index_by_group(approx_active_payers(spark, data_dir).collect())
    assert estimated == pytest.approx(exact, rel=0.04, abs=0.5)


def test_approx_lag_percentiles_within_rank_error(spark, data_dir):
    sql = """
        SELECT committed_at::DATE, list_sort(list(epoch_us(received_at) - epoch_us(committed_at)))
        FROM change_lines GROUP BY ALL"""
    exact = dict(query(data_dir, sql).fetchall())
    estimated = approx_lag_percentiles(spark, data_dir).collect()
    assert sorted(row.committed_day for row in estimated) == sorted(exact)
    for row in estimated:
        lags = exact[row.committed_day]
        assert (row.line_count, row.max_us) == (len(lags), lags[-1])
        for percentile in (50, 90, 99):
            min_rank = max(floor((percentile - 0.5) / 100 * len(lags)), 1)
            max_rank = ceil((percentile + 0.5) / 100 * len(lags))
            assert lags[min_rank - 1] <= row[f"p{percentile}_us"] <= lags[max_rank - 1]


def test_approx_hot_keys_reports_all_hot_keys_and_no_cold_keys(spark, data_dir):
    sql = """
        SELECT dimension, item, count(*) FROM (
            SELECT dbId || ':' || transactionID AS payment, merchantID::VARCHAR AS merchant,
                productID::VARCHAR AS product
            FROM transaction_changes
        ) UNPIVOT (item FOR dimension IN (payment, merchant, product)) GROUP BY ALL"""
    exact = index_by_group(query(data_dir, sql).fetchall())
    total = sum(
        count for (dimension, _), count in exact.items() if dimension == "payment"
    )
    estimated = approx_hot_keys(spark, data_dir).collect()

    hot_keys = {key for key, count in exact.items() if count >= total / 100}
    assert hot_keys <= {row[:2] for row in estimated}
    for row in estimated:
        assert exact[row[:2]] >= total / 200
        assert row.row_estimate == pytest.approx(exact[row[:2]], abs=total / 400)
        assert row.total_rows == total
