"""Transformations for a typed change log, in which rows may be duplicated, late or missing."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    expr,
    first,
    inline,
    max_by,
    min_by,
    struct,
    when,
)

from rowtide.functions.clock import wall_clock
from rowtide.functions.sql import struct_of
from rowtide.operators.merge import latest_per_key
from rowtide.operators.timeline import (
    SkewAwareWindow,
    next_row,
    row_number,
    running_sum,
)
from rowtide.tables import CHANGE_ID, DB_ID, LOG_ORDER, NEW, OLD, TableSpec


def pair_images(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per change, with ``columns`` of its images in ``old`` and ``new`` structs.

    A missing image is null. The aggregation also removes duplicate rows.
    """
    image = struct_of(columns)
    return changes.groupBy(DB_ID, "seq").agg(
        first(when(col("sub") == OLD, image), ignorenulls=True).alias("old"),
        first(when(col("sub") == NEW, image), ignorenulls=True).alias("new"),
    )


def updates(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the changes from :func:`pair_images` that have both an old and a new image."""
    return pair_images(changes, columns).where("old IS NOT NULL AND new IS NOT NULL")


def project_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project a change log onto ``columns``, dropping updates that change none of them."""
    with_projection = changes.withColumn("visible", struct_of(columns))
    return (
        pair_images(with_projection, ["sub", "row_kind", "visible"])
        .where("NOT old.visible <=> new.visible")
        .select(DB_ID, "seq", inline(array("old", "new")))
        .where("sub IS NOT NULL")
        .select(*CHANGE_ID, "row_kind", "visible.*")
    )


def rename_by_position(
    changes: DataFrame, spec: TableSpec, names: Sequence[str]
) -> DataFrame:
    """Rename the declared columns to ``names`` by position, dropping any remaining columns."""
    if len(names) > len(spec.columns):
        raise ValueError(
            f"{len(names)} names for the {len(spec.columns)} columns of {spec.name}"
        )
    renamed_cols = (
        col(column).alias(name) for column, name in zip(spec.columns, names)
    )
    return changes.select(*CHANGE_ID, "row_kind", *renamed_cols)


def assign_batch_numbers(changes: DataFrame, batch_size: int) -> DataFrame:
    """Deduplicate each database's log and split it into fixed-size batches, as ``batch_no``."""
    if batch_size < 1:
        raise ValueError("a batch holds at least one row")
    window = SkewAwareWindow(changes, [DB_ID], LOG_ORDER)
    numbered = window.annotate(changes, copies=True, nth=row_number())
    return numbered.withColumn("batch_no", expr(f"(nth - 1) div {batch_size}")).drop(
        "nth"
    )


def compact(changes: DataFrame, spec: TableSpec, cutoff: datetime) -> DataFrame:
    """Keep all changes from ``cutoff`` onwards, and only the latest row per key before it.

    Deletes are retained as tombstones, so a late-arriving update cannot resurrect the key.
    """
    is_recent = col("committed_at") >= wall_clock(cutoff)
    keyed_changes = changes.withColumn("_slot", when(is_recent, struct_of(LOG_ORDER)))
    return latest_per_key(keyed_changes, [*spec.row_id, "_slot"]).drop("_slot")


def net(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Reduce each key's changes to a single net insert, update or delete, dropping no-ops."""
    change = struct("seq", "sub", struct_of(spec.columns).alias("image"))
    log_position = struct_of(LOG_ORDER)
    first_and_last = changes.groupBy(*spec.row_id).agg(
        min_by(change, log_position).alias("first"),
        max_by(change, log_position).alias("last"),
    )
    counts = changes.groupBy(*spec.row_id).agg(
        count_distinct("seq").alias("change_count")
    )
    op_sql = f"""
        CASE WHEN first.sub = {NEW} AND last.sub = {NEW} THEN 'c'
             WHEN first.sub = {OLD} AND last.sub = {OLD} THEN 'd'
             WHEN first.sub = {OLD} AND first.image != last.image THEN 'u'
        END"""
    return (
        first_and_last.withColumn("op", expr(op_sql))
        .where("op IS NOT NULL")
        .join(counts, spec.row_id)
        .withColumn("image", expr("if(op = 'd', first.image, last.image)"))
        .selectExpr(
            "image.*",
            DB_ID,
            "op",
            "first.seq AS first_seq",
            "last.seq AS last_seq",
            "change_count",
        )
    )


def build_version_history(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Build SCD Type 2 history: one numbered version per new image, closed by the key's next row."""
    is_new = col("sub") == NEW
    versioned = SkewAwareWindow(changes, spec.row_id, LOG_ORDER).annotate(
        changes,
        copies=True,
        version_no=running_sum(is_new.cast("int")),
        successor=next_row("seq", "committed_at"),
    )
    return versioned.where(is_new).select(
        *spec.target_schema,
        "version_no",
        col("seq").alias("from_seq"),
        col("successor.seq").alias("to_seq"),
        col("committed_at").alias("valid_from"),
        col("successor.committed_at").alias("valid_to"),
        col("successor").isNull().alias("is_current"),
    )


def invert_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Build the undo log for ``changes``, inverting row kinds and numbering rows newest first."""
    with_reverse_keys = changes.selectExpr("*", "~seq AS seq_back", "~sub AS sub_back")
    window = SkewAwareWindow(with_reverse_keys, [DB_ID], ["seq_back", "sub_back"])
    inverse_kind = expr(
        "decode(row_kind, '+I', '-D', '-D', '+I', '+U', '-U', '-U', '+U')"
    )
    return window.annotate(with_reverse_keys, copies=True, undo_no=row_number()).select(
        DB_ID, "undo_no", inverse_kind.alias("undo_kind"), *LOG_ORDER, *spec.columns
    )
