"""Tests for column profiling: boundary values of each data type, and execution cost."""

from datetime import datetime
from decimal import Decimal

import pytest

from rowtide.operators.profiling import profile_columns
from rowtide.plans.dataset import Dataset
from rowtide.tables import TRANSACTION, TableSpec
from tests.support import (
    NOTES,
    ONE_MICROSECOND,
    to_multiset,
    make_df,
    capture_task_metrics,
    get_executed_plan,
)


def profile_values(spark, dtype, values):
    """Return the distinct count, min and max of ``values``, using keys at both bigint limits."""
    spec = TableSpec("sample", "id", {"id": "bigint", "number": dtype})
    keys = (-(2**63), 2**63 - 1)
    rows = [
        {"id": key, "dbId": 1, "number": value}
        for value in [*values, None]
        for key in keys
    ]
    profile = profile_columns(make_df(spark, rows, spec.target_schema), spec).collect()
    (stats,) = (row for row in profile if row.column_name == "number")
    assert (stats.row_count, stats.null_count) == (len(rows), 2)
    assert (stats.empty_count, stats.max_length) == (None, None)
    return stats.distinct_count, stats.min_value, stats.max_value


@pytest.mark.parametrize(
    ("kind", "ascending"),
    [
        ("decimal(11,2)", ["-0.01", "0.00", "9.00", "999999999.98", "999999999.99"]),
        ("decimal(18,0)", ["-" + "9" * 18, "9" * 17 + "8", "9" * 18]),
        (
            "decimal(18,17)",
            ["0." + "0" * 16 + "1", "0." + "0" * 16 + "2", "9." + "9" * 17],
        ),
        ("decimal(19,0)", ["9", "10", "9" * 19]),
        (
            "decimal(38,18)",
            ["9." + "0" * 18, "9." + "0" * 17 + "1", "1" * 20 + "." + "9" * 18],
        ),
    ],
)
def test_decimals_keep_full_precision(spark, kind, ascending):
    actual = profile_values(spark, kind, map(Decimal, ascending))
    assert actual == (len(ascending), ascending[0], ascending[-1])


def test_timestamps_are_compared_in_microseconds_and_formatted_in_seconds(spark):
    epoch = datetime(1970, 1, 1)
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    timestamps = [epoch - ONE_MICROSECOND, epoch, epoch + ONE_MICROSECOND, dst_gap_time]
    expected_bounds = "1969-12-31 23:59:59", "2024-03-10 02:30:00"
    assert profile_values(spark, "timestamp_ntz", timestamps) == (4, *expected_bounds)

    timestamps += [dst_gap_time.replace(hour=3), datetime.min, datetime.max]
    expected_bounds = "0001-01-01 00:00:00", "9999-12-31 23:59:59"
    assert profile_values(spark, "timestamp_ntz", timestamps) == (7, *expected_bounds)


@pytest.mark.parametrize(
    "kind", ["int", "timestamp_ntz", "decimal(11,2)", "decimal(30,2)"]
)
def test_all_null_column_has_no_min_or_max(spark, kind):
    assert profile_values(spark, kind, []) == (0, None, None)


def test_null_keys_and_duplicate_rows_are_counted(spark):
    values = [
        (1, 7, "a"),
        (1, 7, "a"),
        (1, 7, "A "),
        (1, None, ""),
        (1, 0, ""),
        (None, None, None),
    ]
    rows = [{"dbId": db_id, "id": key, "text": text} for db_id, key, text in values]
    assert to_multiset(
        profile_columns(make_df(spark, rows, NOTES.target_schema), NOTES)
    ) == to_multiset(
        [
            (1, "id", 5, 1, 2, "0", "7", None, None),
            (1, "text", 5, 0, 3, None, None, 2, 2),
            (None, "id", 1, 1, 0, None, None, None, None),
            (None, "text", 1, 1, 0, None, None, 0, None),
        ]
    )
    assert (
        profile_columns(make_df(spark, [], NOTES.target_schema), NOTES).collect() == []
    )


def test_profile_scans_once_and_shuffles_narrow_rows(spark, data_root):
    payments_df = Dataset(spark, str(data_root / "sf0.1")).warehouse(TRANSACTION)
    profile_df = profile_columns(payments_df, TRANSACTION)
    with capture_task_metrics(spark) as metrics:
        profile_df.collect()
    assert metrics.read == payments_df.count()
    assert metrics.shuffled_bytes < 21 * metrics.shuffled
    assert "Sort" not in get_executed_plan(profile_df)
