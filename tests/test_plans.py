"""Tests for the physical plan and scratch space properties that jobs need in order to scale."""

from types import SimpleNamespace

import pytest

from rowtide.files import Location
from rowtide.plans.decoding.jobs import bind_by_position, row_kind_expand
from rowtide.plans.reporting.jobs import fee_reconcile
from rowtide.workspace import materialize, create_scratch_dir, scratch_scope
from tests.support import get_executed_plan


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_json_is_parsed_once_per_scan(spark, data_dir):
    assert get_executed_plan(row_kind_expand(spark, data_dir)).count("from_json(") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_executed_plan(fee_reconcile(spark, data_dir))
    assert plan.count("EqualTo(status,2)") == 2
    assert "mobileNo" not in plan


def test_bind_by_position_rejects_more_names_than_columns(spark, data_dir):
    with pytest.raises(ValueError, match="16 names"):
        bind_by_position(spark, data_dir, [f"name{n}" for n in range(16)])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_scope_removes_only_dirs_created_in_scope(spark):
    outer_dir = create_scratch_dir(spark, "kept")
    with scratch_scope():
        scoped_dir = create_scratch_dir(spark, "passing")
    assert (
        Location(spark, outer_dir).exists() and not Location(spark, scoped_dir).exists()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session, "anything")
