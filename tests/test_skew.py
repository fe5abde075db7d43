"""Tests that skew-aware operators match native Spark results and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from rowtide.operators import skew, timeline
from rowtide.operators.skew import lookup_join, profile_skew
from rowtide.operators.timeline import SkewAwareWindow
from tests.support import to_multiset, make_df, get_executed_plan

ROW_COUNT = 6000
SCHEMA = {"key": "bigint", "major": "bigint", "minor": "bigint", "value": "bigint"}


def make_skewed_df(spark, hot_key, generate_major):
    """Generate rows, about a third with ``hot_key``; ``minor`` is a unique tiebreaker for ``major``."""
    rng = random.Random(1)
    rows = [
        {
            "key": hot_key if rng.random() < 1 / 3 else rng.randrange(1000),
            "major": generate_major(rng),
            "minor": minor,
            "value": rng.choice([None, None, rng.randrange(-50, 50)]),
        }
        for minor in rng.sample(range(10**6), ROW_COUNT)
    ]
    return make_df(spark, rows, SCHEMA)


def get_max_rows_per_task(df):
    partition_ids = df.select(spark_partition_id().alias("task"), "*").toArrow()["task"]
    return max(entry["counts"] for entry in partition_ids.value_counts().to_pylist())


@pytest.fixture
def unmerged(spark):
    """Return a session without auto-broadcast or AQE coalescing, so rows per task can be measured."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


ORDER_VALUE_GENERATORS = {
    "spread": lambda rng: rng.randrange(10**12),
    "all tied": lambda rng: 5,
    "extreme": lambda rng: rng.choice(
        [None, -(2**63), 2**63 - 1, 2**63 - 2, 2**53 + 1, 2**53]
    ),
}


@pytest.mark.parametrize("order", ORDER_VALUE_GENERATORS)
@pytest.mark.parametrize("hot_key", [7, None])
def test_skew_aware_window_matches_native_window(spark, hot_key, order):
    df = make_skewed_df(spark, hot_key, ORDER_VALUE_GENERATORS[order])
    value = col("value")
    actual_df = SkewAwareWindow(df, ["key"], ["major", "minor"]).annotate(
        df,
        nth=timeline.row_number(),
        so_far=timeline.running_sum(value),
        total=timeline.key_sum(value),
        highest=timeline.max_before(value),
        seen=timeline.last_before(value),
        previous=timeline.previous_row("minor", "value"),
        following=timeline.next_row("minor", "value"),
    )
    window = Window.partitionBy("key").orderBy("major", "minor")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        row_number().over(window),
        coalesce(F.sum(value).over(window), lit(0)),
        F.sum(value).over(Window.partitionBy("key")),
        F.max(value).over(preceding_window),
        last(value, ignorenulls=True).over(preceding_window),
        lag(struct("minor", "value")).over(window),
        lead(struct("minor", "value")).over(window),
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


@pytest.mark.parametrize("order", ["spread", "all tied"])
def test_skew_aware_window_distributes_hot_key_across_tasks(unmerged, order):
    df = make_skewed_df(unmerged, 7, ORDER_VALUE_GENERATORS[order])
    numbered_df = SkewAwareWindow(df, ["key"], ["major", "minor"]).annotate(
        df, n=timeline.row_number()
    )
    assert get_max_rows_per_task(numbered_df) < ROW_COUNT / 10


def test_skew_aware_window_uses_shuffle_join_above_broadcast_limit(
    unmerged, monkeypatch
):
    monkeypatch.setattr(timeline, "MAX_BROADCAST_SLICES", 0)
    df = make_skewed_df(unmerged, 7, ORDER_VALUE_GENERATORS["spread"])
    numbered_df = SkewAwareWindow(df, ["key"], ["minor"]).annotate(
        df, n=timeline.row_number()
    )
    expected_df = df.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("minor"))
    )
    assert to_multiset(numbered_df) == to_multiset(expected_df)
    assert "Broadcast" not in get_executed_plan(numbered_df)


def test_skew_aware_window_shuffles_once_without_hot_keys(spark):
    df = spark.range(5000).selectExpr("id div 2 AS key", "id")
    plan = get_executed_plan(
        SkewAwareWindow(df, ["key"], ["id"]).annotate(df, n=timeline.row_number())
    )
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize("hot_key", [8, None])
def test_lookup_join_matches_native_join_and_distributes_hot_key(
    unmerged, hot_key, how
):
    skewed_df = make_skewed_df(unmerged, hot_key, ORDER_VALUE_GENERATORS["spread"])
    lookup_df = unmerged.range(0, 1000, 2).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert to_multiset(joined_df) == to_multiset(skewed_df.join(lookup_df, "key", how))
    assert get_max_rows_per_task(joined_df) < ROW_COUNT / 10


def test_large_table_is_profiled_from_sample(spark, monkeypatch):
    monkeypatch.setattr(skew, "_FULL_PROFILE_BYTES", 0)
    df = spark.range(600_000).selectExpr("if(id < 200000, -1, id) AS key")
    assert df.where(profile_skew(df, ["key"]).is_hot).count() == 200_000
