"""Anomaly scoring for updates, based on their state transitions and changed columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    expr,
    log2,
    sort_array,
    struct,
    when,
)

from rowtide.functions.rows import differing_columns
from rowtide.operators.changelog import updates
from rowtide.operators.skew import lookup_join
from rowtide.tables import DB_ID, TableSpec
from rowtide.workspace import materialize


def score_updates(
    changes: DataFrame, spec: TableSpec, state_col: str, rare_threshold: float
) -> DataFrame:
    """Return one row per complete update, with its ``surprise`` in bits and its ``rare_traits``.

    An update's features (traits) are its new state, conditioned on its old state, and each other
    changed column, conditioned on that transition. A feature's probability is the fraction of
    distinct keys in its context that have ever had it. Counting keys instead of updates prevents
    one heavily polled row from skewing the baseline. ``rare_traits`` lists the features with a
    probability below ``rare_threshold``.
    """
    features = materialize(_extract_update_features(changes, spec, state_col))
    row_key = struct(*spec.row_id)
    feature_counts = features.groupBy("context", "trait").agg(
        count_distinct(row_key).alias("showing")
    )
    context_counts = features.groupBy("context").agg(
        count_distinct(row_key).alias("seen")
    )
    probabilities = materialize(
        lookup_join(feature_counts, context_counts, ["context"], "inner").selectExpr(
            "context", "trait", "showing / seen AS probability"
        )
    )
    # An update has at most one feature per column, so the collected list is bounded.
    rare_feature = when(col("probability") < rare_threshold, col("trait"))
    return (
        lookup_join(features, probabilities, ["context", "trait"], "inner")
        .groupBy(DB_ID, "seq", spec.key, "committed_at", "step")
        .agg(
            F.round(F.sum(log2(1 / col("probability"))), 3).alias("surprise"),
            sort_array(collect_list(rare_feature)).alias("rare_traits"),
        )
    )


def _extract_update_features(
    changes: DataFrame, spec: TableSpec, state_col: str
) -> DataFrame:
    other_cols = [name for name in spec.columns if name != state_col]
    old_state, new_state = (
        f"coalesce(string({image}.{state_col}), 'null')" for image in ("old", "new")
    )
    transitions = updates(changes, [*spec.columns, "committed_at"]).select(
        DB_ID,
        "seq",
        f"new.{spec.key}",
        "new.committed_at",
        expr(f"concat({old_state}, ' -> ', {new_state}) AS step"),
        expr(
            f"struct({old_state} AS context, concat('{state_col} ', {new_state}) AS trait) AS move"
        ),
        differing_columns("old", "new", other_cols).alias("edited"),
    )
    column_features_sql = (
        "transform(edited, name -> struct(step AS context, name AS trait))"
    )
    return transitions.selectExpr(
        "*", f"inline(array_append({column_features_sql}, move))"
    ).drop("move", "edited")
