"""Publishing, personal data erasure and profiling across all warehouse tables."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from rowtide.functions.payments import status_text
from rowtide.operators.erasure import (
    PERSONAL_COLUMNS,
    erase_personal_data,
    find_inactive_payers,
)
from rowtide.operators.profiling import profile_columns
from rowtide.operators.skew import lookup_join
from rowtide.plans.dataset import Dataset
from rowtide.sinks.aligned import AlignedTableSet
from rowtide.sinks.parquet import Table
from rowtide.sinks.store import Store
from rowtide.tables import (
    DB_ID,
    FOREIGN_KEYS,
    LOG_ORDER,
    REFUND_REQUESTS,
    TABLES,
    TRANSACTION,
    TableSpec,
)
from rowtide.workspace import materialize, create_scratch_dir

log = logging.getLogger(__name__)


def consistent_publish(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the four tables atomically at a common log position per database.

    The tables replicate independently, so a report could otherwise see a refund before its payment.
    Returns every published row with its last applied change, its database's cutoff position, and
    the number of its changes deferred to the next run.
    """
    data = Dataset(spark, data_dir)
    warehouse = AlignedTableSet(
        spark, target or create_scratch_dir(spark, "published"), TABLES
    )
    warehouse.publish(
        changes={spec.name: data.changes(spec) for spec in TABLES},
        seeds={spec.name: data.warehouse_path(spec) for spec in TABLES},
    )
    with warehouse.store.pinned():
        published = reduce(
            DataFrame.union, (_read_published_rows(warehouse, spec) for spec in TABLES)
        )
        output_columns = [*published.columns[:-1], "cut_seq", "held_changes"]
        return lookup_join(published, warehouse.cuts(), [DB_ID]).select(*output_columns)


def payer_data_erasure(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Erase the identifiers and secrets of payers whose last activity was before ``cutoff``.

    Redacted copies of the warehouse tables, the export and the change logs are committed atomically
    to ``target``; financial records are retained. Returns each stored row's personal columns and
    amount.
    """
    data = Dataset(spark, data_dir)
    tables = {
        "wh_transaction": (TRANSACTION, data.warehouse(TRANSACTION)),
        "wh_refund_requests": (REFUND_REQUESTS, data.warehouse(REFUND_REQUESTS)),
        "transaction_dump": (TRANSACTION, data.payment_export()),
        "transaction_changes": (TRANSACTION, data.changes(TRANSACTION)),
        "refund_changes": (REFUND_REQUESTS, data.changes(REFUND_REQUESTS)),
    }
    inactive_payers = materialize(
        find_inactive_payers((df for _, df in tables.values()), cutoff)
    )
    store = Store(spark, target or create_scratch_dir(spark, "cleaned"))
    redacted_dfs = []
    with store.commit():
        for name, (spec, df) in tables.items():
            redacted = erase_personal_data(
                df.distinct() if "seq" in df.columns else df, inactive_payers
            )
            stored = Table(store, name, dict(redacted.dtypes)).replace(redacted)
            log.info("%s: %d rows erased", name, stored.where("erased").count())
            id_columns = {"source_table": lit(name), "row_key": col(spec.key)}
            redacted_dfs.append(stored.withColumns(id_columns))
    output_columns = [
        "source_table",
        DB_ID,
        "row_key",
        *LOG_ORDER,
        *PERSONAL_COLUMNS,
        "amount",
        "erased",
    ]
    return reduce(
        DataFrame.union,
        (_fill_missing_columns(df, output_columns) for df in redacted_dfs),
    )


def warehouse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each replicated column per database to find empty columns and values near a limit."""
    data = Dataset(spark, data_dir)

    def profile_table(spec: TableSpec) -> DataFrame:
        column_stats = profile_columns(data.warehouse(spec), spec)
        return column_stats.select(lit(spec.name).alias("table_name"), "*")

    return reduce(DataFrame.union, map(profile_table, TABLES))


def _read_published_rows(warehouse: AlignedTableSet, spec: TableSpec) -> DataFrame:
    fk_columns = (
        fk.column for fk in FOREIGN_KEYS if (fk.child, fk.parent) == (spec, TRANSACTION)
    )
    deferred_counts = (
        warehouse.held(spec)
        .groupBy(*spec.row_id)
        .agg(count_distinct("seq").alias("held"))
    )
    published = warehouse.read(spec).join(deferred_counts, spec.row_id, "left")
    return published.select(
        lit(spec.name).alias("table_name"),
        col(spec.key).alias("row_key"),
        DB_ID,
        col(next(fk_columns, spec.key)).alias("payment_key"),
        "amount" if "amount" in spec.types else lit(None).alias("amount"),
        status_text(spec).alias("state"),
        col("seq").alias("applied_seq"),
        coalesce("held", lit(0)).alias("held_changes"),
    )


def _fill_missing_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(
        *(name if name in df.columns else lit(None).alias(name) for name in columns)
    )
