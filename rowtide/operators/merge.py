"""Merge CDC changes into keyed tables. Log position alone determines the latest change."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by

from rowtide.functions.sql import quote_identifier, struct_of
from rowtide.operators.pruning import semi_join_changed, anti_join_changed
from rowtide.tables import LOG_ORDER, NEW, TableSpec
from rowtide.workspace import materialize


class DeleteMode(StrEnum):
    """How a target handles a deleted key, i.e. one whose latest change is a before image."""

    KEEP = "keep"
    """Retain or insert the row with its last known values."""
    MIRROR = "mirror"
    """Delete the row so that the target matches the source."""


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = LOG_ORDER,
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Return each key's latest row by ``order_by``, with ``sum_columns`` summed over all its rows.

    This is an aggregation, so each task shuffles at most one row per key, even for hot keys. The
    latest row is selected as a whole: its nulls are never filled from earlier rows.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *sum_columns)]
    latest_row = max_by(struct_of(value_columns), struct_of(order_by)).alias("_winner")
    aggregated_df = df.groupBy(*keys).agg(
        latest_row, *(F.sum(name).alias(name) for name in sum_columns)
    )
    return aggregated_df.selectExpr(
        *(
            (
                f"_winner.{quote_identifier(name)}"
                if name in value_columns
                else quote_identifier(name)
            )
            for name in df.columns
        )
    )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, replacing rows that match on ``keys``.

    Columns missing from either side are filled with nulls. Using an anti join and a union instead
    of a full outer join avoids shuffling most or all of a large table.
    """
    return anti_join_changed(target_df, updates_df, keys).unionByName(
        updates_df, allowMissingColumns=True
    )


def merge_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str] = LOG_ORDER,
) -> DataFrame:
    """Upsert the latest change per key. Rows without a change get a null ``seq`` and ``sub``."""
    return upsert(
        target_df, latest_per_key(changes_df, spec.row_id, order_by), spec.row_id
    )


def is_present() -> Column:
    """Return a predicate for the rows of :func:`merge_changes` that still exist at the source."""
    return expr(f"sub IS NULL OR sub = {NEW}")


def visible(merged_df: DataFrame, delete_mode: DeleteMode) -> DataFrame:
    """Return the rows of :func:`merge_changes` that a target exposes under ``delete_mode``."""
    return (
        merged_df.where(is_present())
        if DeleteMode(delete_mode) is DeleteMode.MIRROR
        else merged_df
    )


def apply_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    spec: TableSpec,
    delete_mode: DeleteMode = DeleteMode.KEEP,
    order_by: Sequence[str] = LOG_ORDER,
) -> DataFrame:
    """Apply ``changes_df`` to ``target_df``, returning only the target's columns."""
    return visible(
        merge_changes(target_df, changes_df, spec, order_by), delete_mode
    ).select(*target_df.columns)


def upsert_with_outcome(
    target_df: DataFrame, changes_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Upsert ``changes_df``, retaining deleted rows, and label each row with its ``outcome``."""
    latest_df = materialize(
        latest_per_key(changes_df, spec.row_id).select(*target_df.columns)
    )
    outcome_sql = """
        CASE WHEN old IS NULL THEN 'inserted' WHEN old = new THEN 'unchanged' ELSE 'updated' END"""
    touched_df = join_snapshots(
        semi_join_changed(target_df, latest_df, spec.row_id), latest_df, spec
    )
    untouched_df = anti_join_changed(target_df, latest_df, spec.row_id).withColumn(
        "outcome", lit("untouched")
    )
    return untouched_df.union(touched_df.selectExpr("new.*", outcome_sql))


def join_snapshots(old_df: DataFrame, new_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Full outer join two snapshots by key into ``old`` and ``new`` structs, null where absent."""
    left_df = old_df.select(*spec.row_id, struct_of(old_df.columns).alias("old"))
    right_df = new_df.select(*spec.row_id, struct_of(new_df.columns).alias("new"))
    return left_df.join(right_df, spec.row_id, "full")
