"""Point-in-time snapshots, version history and audit trails built from the typed changelogs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    sequence,
    struct,
    to_date,
)

from rowtide.functions.clock import seconds_between, wall_clock
from rowtide.functions.payments import (
    OPEN_DISPUTE_STATUSES,
    cast_to_total_type,
    normalise_code,
)
from rowtide.functions.sql import string_literal, quote_identifier
from rowtide.operators import changelog
from rowtide.operators.graph import resolve_chains
from rowtide.operators.merge import is_present, merge_changes
from rowtide.operators.skew import lookup_join
from rowtide.operators.timeline import SkewAwareWindow, last_before, previous_row
from rowtide.plans.dataset import Dataset
from rowtide.sinks.parquet import publish
from rowtide.tables import (
    CHARGEBACK,
    DB_ID,
    LOG_ORDER,
    NEW,
    OLD,
    REFUND_REQUESTS,
    TRANSACTION,
)
from rowtide.workspace import materialize

MID_MAY = datetime(2024, 5, 15)
"""Default timestamp for point-in-time jobs, in UTC like ``committed_at``."""

SECRET_COLUMNS = ("codeOTP", "paymentToken", "cnic")


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the refund changes to one net insert, update or delete per key.

    A downstream load then applies each key once. Keys with no net change, including those inserted
    and then deleted within the log, are omitted.
    """
    return changelog.net(
        Dataset(spark, data_dir).changes(REFUND_REQUESTS), REFUND_REQUESTS
    )


def transaction_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every version of each payment with its validity interval (SCD Type 2).

    Each after image is valid until the key's next change. A deleted payment has no current
    version.
    """
    changes = Dataset(spark, data_dir).changes(TRANSACTION)
    return publish(changelog.build_version_history(changes, TRANSACTION), target)


def transaction_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = MID_MAY
) -> DataFrame:
    """Rebuild a point-in-time snapshot of the payments table.

    All changes committed at or before ``moment``, including deletes, are applied to the warehouse
    table. ``as_of_seq`` is the log position of the change that produced the row, if any.
    """
    dataset = Dataset(spark, data_dir)
    changes_as_of = dataset.changes(TRANSACTION).where(
        col("committed_at") <= wall_clock(moment)
    )
    merged = merge_changes(dataset.warehouse(TRANSACTION), changes_as_of, TRANSACTION)
    as_of_seq = col("seq").alias("as_of_seq")
    return merged.where(is_present()).select(*TRANSACTION.target_schema, as_of_seq)


def changelog_compact(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = MID_MAY,
) -> DataFrame:
    """Write a compacted payment log: the latest row per key before ``cutoff`` and all rows after.

    Compaction bounds the log's size, and replaying it still produces the same table.
    """
    changes = Dataset(spark, data_dir).changes(TRANSACTION)
    return publish(changelog.compact(changes, TRANSACTION, cutoff), target)


def undo_changes(
    spark: SparkSession, data_dir: str, moment: datetime = MID_MAY
) -> DataFrame:
    """Build the compensating feed that rolls the refunds back to a point in time.

    Each row committed after ``moment`` is emitted with its row kind inverted. Apply the rows per
    database in ``undo_no`` order.
    """
    changes = Dataset(spark, data_dir).changes(REFUND_REQUESTS)
    changes_to_undo = changes.where(col("committed_at") > wall_clock(moment))
    return changelog.invert_changes(changes_to_undo, REFUND_REQUESTS)


def refund_payment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each new refund to its payment's state at the refund's log position.

    Refunds are unioned with payment states in log order and take the preceding state. The work is
    linear, whereas a range join would pair every refund with every change. Payments without a
    refund are filtered out first.
    """
    dataset = Dataset(spark, data_dir)
    states = dataset.warehouse(TRANSACTION).unionByName(
        dataset.changes(TRANSACTION), allowMissingColumns=True
    )
    states = states.selectExpr(
        DB_ID,
        "transactionID AS payment",
        *LOG_ORDER,
        "struct(seq, sub, status, amount) AS state",
    )
    refunds = dataset.changes(REFUND_REQUESTS).where("row_kind = '+I'")
    refunds = refunds.selectExpr(
        DB_ID, "transactionId AS payment", "seq", f"{OLD - 1} AS sub", "id", "amount"
    )
    join_keys = [DB_ID, "payment"]
    refunded_keys = materialize(refunds.select(*join_keys).distinct())
    refunded_states = lookup_join(states, refunded_keys, join_keys, "semi")
    events = materialize(refunded_states.unionByName(refunds, allowMissingColumns=True))
    with_prior_state = SkewAwareWindow(events, join_keys, LOG_ORDER).annotate(
        events, copies=True, found=last_before(col("state"))
    )
    found_in_expr = f"""
        CASE WHEN found IS NULL THEN 'none'
             WHEN found.sub IS NULL THEN 'warehouse'
             WHEN found.sub = {OLD} THEN 'deleted'
             ELSE 'log'
        END AS found_in"""
    return with_prior_state.where("state IS NULL").selectExpr(
        DB_ID,
        "seq",
        "id",
        "payment AS transactionId",
        "amount",
        found_in_expr,
        "found.seq AS payment_seq",
        f"if(found.sub = {OLD}, NULL, found.status) AS payment_status",
        f"if(found.sub = {OLD}, NULL, found.amount) AS payment_amount",
    )


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level audit trail of payment updates, with secrets masked.

    Returns one row per changed column, with the old and new values as strings. Secrets are compared
    before masking. Updates missing a before or after image are skipped.
    """

    def format_value(image: str, name: str) -> str:
        value = f"{image}.{quote_identifier(name)}"
        if name in SECRET_COLUMNS:
            return f"nvl2({value}, '***', NULL)"
        if TRANSACTION.types[name] == "timestamp_ntz":
            return f"substring_index(string({value}), '.', 1)"
        return f"string({value})"

    diff_exprs = ", ".join(
        f"""if(old.{quote_identifier(name)} <=> new.{quote_identifier(name)}, NULL, struct(
            {string_literal(name)} AS column_name,
            {format_value("old", name)} AS old_value,
            {format_value("new", name)} AS new_value))"""
        for name in TRANSACTION.columns
    )
    changes = Dataset(spark, data_dir).changes(TRANSACTION)
    updates = changelog.updates(changes, [*TRANSACTION.columns, "committed_at"])
    metadata_cols = [
        DB_ID,
        "seq",
        "column_name",
        "new.transactionID",
        "new.committed_at",
    ]
    column_diffs = updates.selectExpr(
        "*", f"inline(array_compact(array({diff_exprs})))"
    )
    return column_diffs.select(*metadata_cols, "old_value", "new_value")


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment status transitions and measure the time spent in each status.

    Returns one row per database and status pair. Duration runs from the commit that set a status to
    the commit that changed it. Null is treated as a distinct status.
    """
    changes = Dataset(spark, data_dir).changes(TRANSACTION).where(f"sub = {NEW}")
    images = changes.select(*TRANSACTION.row_id, "seq", "status", "committed_at")
    window = SkewAwareWindow(images, TRANSACTION.row_id, ["seq"])
    status_changes = materialize(
        window.annotate(images, copies=True, previous=previous_row("status"))
        .where("previous IS NULL OR NOT status <=> previous.status")
        .drop("previous")
    )
    transitions = window.annotate(
        status_changes, origin=previous_row("status", "committed_at")
    )
    duration_seconds = seconds_between("origin.committed_at", "committed_at")
    return (
        transitions.where("origin IS NOT NULL")
        .groupBy(
            DB_ID, expr("origin.status AS from_status"), expr("status AS to_status")
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("transactionID").alias("payments"),
            (F.sum(duration_seconds).cast("double") / count("*")).alias("mean_seconds"),
            F.max(duration_seconds).cast("double").alias("max_seconds"),
        )
    )


def chargeback_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log to compute the end-of-day backlog of open and overdue chargebacks.

    Each open interval emits three deltas: when the chargeback opens, becomes overdue and closes.
    The backlog is the running sum of the daily deltas, which avoids exploding each chargeback per
    day and bounds every window partition by the number of days.
    """
    daily_deltas = (
        _get_open_intervals(Dataset(spark, data_dir))
        .selectExpr(
            DB_ID,
            """stack(3,
                opens, 1, amount, 0,
                least(closes, greatest(opens, coalesce(date_add(expires, 1), closes))), 0, NULL, 1,
                closes, -1, -amount, -1) AS (day, opened, amount, overdue)""",
        )
        .groupBy(DB_ID, "day")
        .agg(*(F.sum(name).alias(name) for name in ("opened", "amount", "overdue")))
    )
    window = Window.partitionBy(DB_ID).orderBy("day")
    backlog = daily_deltas.select(
        sequence("day", date_sub(lead("day").over(window), 1)).alias("day"),
        DB_ID,
        F.sum("opened").over(window).alias("open_count"),
        cast_to_total_type(F.sum("amount").over(window)).alias("open_amount"),
        F.sum("overdue").over(window).alias("overdue_count"),
    )
    return backlog.where("open_count > 0").withColumn("day", explode("day"))


def key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each payment primary key change through any later changes to the final key.

    The warehouse keeps a stale row under every replaced key, which child rows may still reference.
    Returns one row per key change, with the final key and the number of ``hops`` to reach it.
    """
    changes = Dataset(spark, data_dir).changes(TRANSACTION)
    key_changes = materialize(
        changelog.updates(changes, ["transactionID"])
        .selectExpr(
            DB_ID, "seq", "old.transactionID AS old_key", "new.transactionID AS new_key"
        )
        .where("old_key != new_key")
    )
    # Scan in reverse log order to link each change to the next one that replaces its new key.
    key_events = key_changes.selectExpr(
        DB_ID,
        "seq",
        "~seq AS seq_back",
        "stack(2, old_key, seq, new_key, NULL) AS (key, departure)",
    )
    edges = (
        SkewAwareWindow(key_events, [DB_ID, "key"], ["seq_back"])
        .annotate(key_events, next=last_before(col("departure")))
        .where("departure IS NULL")
        .selectExpr(DB_ID, "seq AS node", "next", "struct(key, seq) AS value")
    )
    final_keys = resolve_chains(edges, scope=[DB_ID]).selectExpr(
        DB_ID,
        "node AS seq",
        "value.key AS final_key",
        "value.seq AS final_seq",
        "length AS hops",
    )
    return key_changes.join(final_keys, [DB_ID, "seq"])


def _get_open_intervals(dataset: Dataset) -> DataFrame:
    """Return the date interval ``[opens, closes)`` for each open state of a chargeback."""
    changes = dataset.changes(CHARGEBACK).withColumn("day", to_date("committed_at"))
    date_range = changes.agg(F.min("day"), F.max("day")).first()
    first_day, last_day = (lit(day).cast("date") for day in date_range)
    snapshot = (
        dataset.warehouse(CHARGEBACK)
        .withColumn("day", first_day)
        .where("day IS NOT NULL")
    )
    state = struct(
        *LOG_ORDER,
        (is_present() & normalise_code("status").isin(*OPEN_DISPUTE_STATUSES)).alias(
            "is_open"
        ),
        "amount",
        to_date("approvalExpiry").alias("expires"),
    )
    daily_states = (
        snapshot.unionByName(changes, allowMissingColumns=True)
        .groupBy(*CHARGEBACK.row_id, "day")
        .agg(F.max(state).alias("state"))
    )
    window = Window.partitionBy(*CHARGEBACK.row_id).orderBy("day")
    return (
        daily_states.select(
            DB_ID,
            col("day").alias("opens"),
            coalesce(lead("day").over(window), date_add(last_day, 1)).alias("closes"),
            F.max("state").over(window).alias("state"),
        )
        .where("state.is_open")
        .select(DB_ID, "opens", "closes", "state.amount", "state.expires")
    )
