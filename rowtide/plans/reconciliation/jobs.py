"""Reconciliation checks: replica vs. source, change log continuity and referential integrity."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    min_by,
    to_date,
    when,
)

from rowtide.functions.clock import micros_between
from rowtide.functions.payments import money_sum
from rowtide.functions.rows import differing_columns, fingerprint
from rowtide.functions.sql import string_literal, quote_identifier
from rowtide.operators.conform import image_key, case_by_table, get_valid_lines
from rowtide.operators.merge import is_present, merge_changes, join_snapshots
from rowtide.operators.skew import lookup_join
from rowtide.operators.timeline import SkewAwareWindow, previous_row
from rowtide.plans.dataset import Dataset
from rowtide.sources.envelope import explode_images, field
from rowtide.sources.registry import after_start, dump_position, tag_source
from rowtide.tables import (
    CHANGE_ID,
    DB_ID,
    FOREIGN_KEYS,
    LOG_ORDER,
    NEW,
    OLD,
    TABLES,
    TRANSACTION,
)
from rowtide.workspace import materialize


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inserts, updates and deletes that sync stale payments with a full export.

    Use this to repair a replica whose change log is lost. Returns one row per differing key in the
    exported databases, with the values to write and, for updates, the ``changed_columns``.
    """
    data = Dataset(spark, data_dir)
    is_exported = dump_position(data.sources()).isNotNull()
    joined = join_snapshots(
        data.warehouse(TRANSACTION).where(is_exported),
        data.payment_export().where(is_exported),
        TRANSACTION,
    )
    return (
        joined.where("NOT old <=> new")
        .withColumn("image", coalesce("new", "old"))
        .select(
            "image.*",
            expr(
                "CASE WHEN old IS NULL THEN 'c' WHEN new IS NULL THEN 'd' ELSE 'u' END AS op"
            ),
            _changed_columns().alias("changed_columns"),
        )
    )


def replica_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the replica row by row with a source export at the same log position.

    Returns one row per mismatch: ``missing`` from the replica, ``differs`` in the listed columns,
    ``kept_delete`` (deliberately retained by the default delete mode), or an unexplained ``extra``.
    """
    replica, export = _load_replica_and_export(
        Dataset(spark, data_dir), TRANSACTION.columns
    )
    finding_sql = f"""
        CASE WHEN old IS NULL THEN 'missing'
             WHEN new IS NULL THEN if(old.sub = {OLD}, 'kept_delete', 'extra')
             WHEN size(differing_columns) > 0 THEN 'differs'
        END AS finding"""
    return (
        join_snapshots(replica, export, TRANSACTION)
        .withColumn("differing_columns", _changed_columns())
        .selectExpr(
            *TRANSACTION.row_id,
            finding_sql,
            "differing_columns",
            "old.amount AS replica_amount",
            "new.amount AS source_amount",
        )
        .where("finding IS NOT NULL")
    )


def control_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily counts and sums of the mirrored replica and the source to find mismatched days.

    Both sides are read at the export's log position and grouped by database, day and currency.
    Reads only four columns, whereas :func:`replica_reconcile` reads all of them.
    """
    columns = [TRANSACTION.key, "createdDate", "currency", "amount"]
    replica, export = _load_replica_and_export(Dataset(spark, data_dir), columns)
    replica = replica.where(is_present()).select(*export.columns)
    in_source = col("in_source")
    is_balanced = expr("source_rows = replica_rows AND source_amount = replica_amount")
    return (
        export.withColumn("in_source", lit(True))
        .union(replica.withColumn("in_source", lit(False)))
        .groupBy(DB_ID, to_date("createdDate").alias("created_day"), "currency")
        .agg(
            count_if(in_source).alias("source_rows"),
            count_if(~in_source).alias("replica_rows"),
            money_sum(when(in_source, col("amount"))).alias("source_amount"),
            money_sum(when(~in_source, col("amount"))).alias("replica_amount"),
        )
        .withColumn("balanced", is_balanced)
    )


def kept_deleted_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much retaining deleted rows overstates each merchant's payments.

    The ``ghost_*`` columns cover rows that were deleted or re-keyed in the source. Returns one row
    per affected merchant and currency, with the count and amount of those rows and the totals.
    """
    data = Dataset(spark, data_dir)
    columns = [*TRANSACTION.row_id, "merchantID", "currency", "amount"]
    merged = merge_changes(
        data.warehouse(TRANSACTION).select(*columns),
        data.changes(TRANSACTION).select(*columns, *LOG_ORDER),
        TRANSACTION,
    )
    is_deleted = ~is_present()
    return (
        merged.groupBy("merchantID", "currency")
        .agg(
            count("*").alias("row_count"),
            money_sum("amount").alias("amount_total"),
            count_if(is_deleted).alias("ghost_count"),
            money_sum(when(is_deleted, col("amount"))).alias("ghost_amount"),
        )
        .where("ghost_count > 0")
    )


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost changes by checking each row image of a payment against the previous one.

    An intact chain starts at the warehouse row and alternates between an after image and an
    identical before image. Returns one row per image that breaks the chain, with the ``problem``.
    """
    data = Dataset(spark, data_dir)
    snapshot = data.warehouse(TRANSACTION).withColumn("sub", lit(NEW))
    images = snapshot.unionByName(
        data.changes(TRANSACTION), allowMissingColumns=True
    ).select(
        *TRANSACTION.row_id,
        *LOG_ORDER,
        fingerprint(TRANSACTION.columns).alias("content"),
    )
    with_previous = SkewAwareWindow(images, TRANSACTION.row_id, LOG_ORDER).annotate(
        images.distinct(), previous=previous_row(*LOG_ORDER, "content")
    )
    problem_sql = f"""
        CASE WHEN sub = {NEW} THEN if(previous.sub = {NEW}, 'missing_old', NULL)
             WHEN previous IS NULL THEN 'unknown_row'
             WHEN previous.sub = {OLD} THEN 'missing_new'
             WHEN previous.content != content THEN 'stale_image'
        END AS problem"""
    return with_previous.selectExpr(
        *CHANGE_ID, TRANSACTION.key, problem_sql, "previous.seq AS previous_seq"
    ).where("problem IS NOT NULL")


def latest_offset_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows with changes skipped by the start position, and whether a later change fixes them.

    Images contain the full row, so any later change supersedes the skipped ones. Rows that are not
    ``healed`` need a backfill.
    """
    data = Dataset(spark, data_dir)
    sources = data.sources()
    images = explode_images(tag_source(get_valid_lines(data.lines(), TABLES), sources))
    skipped_seq = when(~after_start(sources), col("seq"))
    return (
        images.withColumns(
            {"row_key": image_key("image", TABLES), "skipped_seq": skipped_seq}
        )
        .groupBy(DB_ID, "table_name", "row_key")
        .agg(
            count_distinct("skipped_seq").alias("skipped_changes"),
            F.max("skipped_seq").alias("last_skipped_seq"),
            expr("any(skipped_seq IS NULL) AS healed"),
        )
        .where("skipped_changes > 0")
    )


def child_before_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find API calls, chargebacks and refunds that arrived before their parent payment's insert.

    Tables replicate independently, so such a row is orphaned in the warehouse for ``wait_us``
    microseconds. Child rows whose payment never arrives are excluded.
    """
    fk_columns = {
        fk.child.name: fk.column for fk in FOREIGN_KEYS if fk.parent is TRANSACTION
    }
    payment_id_sql = case_by_table(
        TABLES, lambda spec: field("after", fk_columns.get(spec.name, spec.key))
    )
    inserts = materialize(
        get_valid_lines(Dataset(spark, data_dir).lines(), TABLES)
        .where("op = 'c'")
        .select(
            "line_id",
            "db",
            "table_name",
            "received_at",
            image_key("after", TABLES).alias("row_key"),
            expr(f"try_cast({payment_id_sql} AS bigint) AS transactionID"),
        )
        .where("transactionID IS NOT NULL")
    )
    is_payment = col("table_name") == TRANSACTION.name
    parents = (
        inserts.where(is_payment)
        .groupBy("db", "transactionID")
        .agg(
            F.min("line_id").alias("parent_line_id"),
            min_by("received_at", "line_id").alias("parent_received_at"),
        )
    )
    return (
        lookup_join(
            inserts.where(~is_payment), parents, ["db", "transactionID"], "inner"
        )
        .where("line_id < parent_line_id")
        .select(
            "line_id",
            "db",
            "table_name",
            "row_key",
            "transactionID",
            "parent_line_id",
            micros_between("received_at", "parent_received_at").alias("wait_us"),
        )
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse rows that reference a payment or chargeback missing from their database.

    Returns one row per orphaned foreign key. ``in_other_db`` flags keys that exist in another
    database, where a join that omits ``dbId`` would produce a false match.
    """
    data = Dataset(spark, data_dir)
    child_dfs = (
        data.warehouse(fk.child).selectExpr(
            f"{string_literal(fk.child.name)} AS child_table",
            f"{quote_identifier(fk.child.key)} AS child_key",
            DB_ID,
            f"{string_literal(fk.parent.name)} AS parent_table",
            f"{quote_identifier(fk.column)} AS parent_key",
        )
        for fk in FOREIGN_KEYS
    )
    parent_dfs = (
        data.warehouse(spec).selectExpr(
            f"{string_literal(spec.name)} AS parent_table",
            f"{quote_identifier(spec.key)} AS parent_key",
            DB_ID,
        )
        for spec in {fk.parent.name: fk.parent for fk in FOREIGN_KEYS}.values()
    )
    children = reduce(DataFrame.union, child_dfs).where("parent_key IS NOT NULL")
    parents = reduce(DataFrame.union, parent_dfs)
    join_keys = ["parent_table", "parent_key"]
    orphans = materialize(lookup_join(children, parents, [*join_keys, DB_ID], "anti"))
    known_keys = parents.select(*join_keys).distinct().withColumn("known", lit(True))
    return lookup_join(orphans, known_keys, join_keys).selectExpr(
        *children.columns, "known IS NOT NULL AS in_other_db"
    )


def _load_replica_and_export(
    data: Dataset, columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Load ``columns`` from the merged payments and the export, as of the export's log position."""
    export_position = dump_position(data.sources())
    snapshot = data.warehouse(TRANSACTION).where(export_position.isNotNull())
    changes = data.changes(TRANSACTION).where(col("seq") <= export_position)
    replica = merge_changes(
        snapshot.select(*columns, DB_ID),
        changes.select(*columns, *CHANGE_ID),
        TRANSACTION,
    )
    return replica, data.payment_export().where(export_position.isNotNull()).select(
        *columns, DB_ID
    )


def _changed_columns() -> Column:
    """Return the columns that differ between ``old`` and ``new``; empty if either side is null."""
    differences = differing_columns("old", "new", TRANSACTION.columns)
    return when(expr("old IS NULL OR new IS NULL"), array()).otherwise(differences)
