import pytest

from rowtide.operators import pruning
from rowtide.operators.pruning import semi_join_changed, near, anti_join_changed
from rowtide.plans.statements import load_statement
from tests.support import to_multiset, make_df, get_executed_plan, query

KEY_STEP = 2 ** pruning.BLOCK_BITS[-1]
KEYS = [-(2**63), *range(0, 2000 * KEY_STEP, KEY_STEP), 2**63 - 1]
SCHEMA = {"id": "bigint", "dbId": "bigint"}


@pytest.fixture
def table(spark_at_scale, tmp_path, monkeypatch):
    monkeypatch.setattr(pruning, "MIN_TABLE_BYTES", 0)
    rows = [{"id": key, "dbId": db_id} for key in KEYS for db_id in (1, 2)]
    make_df(spark_at_scale, rows, SCHEMA).write.parquet(f"{tmp_path}/table")
    return spark_at_scale.read.parquet(f"{tmp_path}/table")


def make_changes_df(table, keys):
    return make_df(table.sparkSession, [{"id": key, "dbId": 1} for key in keys], SCHEMA)


@pytest.mark.parametrize("keys", [[], [KEYS[0], 5, *KEYS[-60:]], KEYS[::7]])
@pytest.mark.parametrize("max_blocks", [10, pruning.MAX_BLOCKS])
def test_pruned_joins_match_unpruned_joins(table, monkeypatch, keys, max_blocks):
    monkeypatch.setattr(pruning, "MAX_BLOCKS", max_blocks)
    changes_df = make_changes_df(table, keys)
    join_keys = list(SCHEMA)
    assert to_multiset(anti_join_changed(table, changes_df, join_keys)) == to_multiset(
        table.join(changes_df, join_keys, "anti")
    )
    assert to_multiset(semi_join_changed(table, changes_df, join_keys)) == to_multiset(
        table.join(changes_df, join_keys, "semi")
    )


def test_prunes_most_rows_for_recent_keys_with_few_old_keys(table):
    pruned_df = near(
        table, make_changes_df(table, [None, KEYS[3], KEYS[900], *KEYS[-60:]]), "id"
    )
    assert pruned_df.count() == 62
    assert "EqualTo(dbId,1), Or(" in get_executed_plan(pruned_df)
