"""Exact metrics and low-cost approximations for monitoring a change feed."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    hll_sketch_agg,
    lit,
    map_keys,
    min_by,
    percentile_approx,
    struct,
    to_date,
    xxhash64,
)

from rowtide.functions.clock import micros_between
from rowtide.functions.payments import ascii_upper
from rowtide.functions.sql import string_array_literal
from rowtide.operators.changelog import assign_batch_numbers
from rowtide.operators.conform import image_key, case_by_table, get_valid_lines
from rowtide.operators.timeline import SkewAwareWindow, key_sum, max_before, running_sum
from rowtide.plans.dataset import Dataset
from rowtide.sources.envelope import ALL_FIELDS, explode_images, decode_well_formed
from rowtide.sources.registry import after_start, tag_source
from rowtide.tables import CHANGE_ID, DB_ID, TABLES, TRANSACTION
from rowtide.workspace import materialize

KEY_SKETCH_BITS = 14
"""2^14 HyperLogLog registers give a standard error of 0.8%."""

LAG_SKETCH_ACCURACY = 2000
"""Approximate percentiles have a relative rank error of at most 1/2000."""

SKETCHES_PER_MERGE = 1000
"""Partitions per sketch merge. Counts are summed afterwards, so no task receives every sketch."""


def micro_batch(spark: SparkSession, data_dir: str, batch_size: int = 100) -> DataFrame:
    """Split each database's payment changes into fixed-size write batches and return their stats.

    Deduplicated rows are batched in log order, and the last batch may be partial. ``key_count`` is
    the number of rows that upserting the batch would write.
    """
    changes = (
        Dataset(spark, data_dir)
        .changes(TRANSACTION)
        .select(*CHANGE_ID, TRANSACTION.key)
    )
    return (
        assign_batch_numbers(changes, batch_size)
        .groupBy(DB_ID, "batch_no")
        .agg(
            count("*").alias("row_count"),
            count_distinct(TRANSACTION.key).alias("key_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def sync_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes, rows and keys synced from the main database in each delivery batch.

    Returns one row per table and batch, covering valid lines after the start position. An update
    counts as two rows, and redelivered lines are not deduplicated.
    """
    dataset = Dataset(spark, data_dir)
    sources = dataset.main_source()
    valid_lines = get_valid_lines(dataset.lines(), TABLES)
    return (
        explode_images(tag_source(valid_lines, sources).where(after_start(sources)))
        .groupBy("table_name", "batch_id")
        .agg(
            F.expr("count_if(row_kind = '+I') AS inserts"),
            F.expr("count_if(row_kind = '+U') AS updates"),
            F.expr("count_if(row_kind = '-D') AS deletes"),
            count("*").alias("rows_synced"),
            count_distinct(image_key("image", TABLES)).alias("keys_synced"),
        )
    )


def delivery_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered and out-of-order lines per database and arrival date.

    A line is late if its database has already delivered a higher log position. Any late line means
    that applying changes in arrival order would be incorrect.
    """
    lines = materialize(
        decode_well_formed(Dataset(spark, data_dir).lines()).select(
            "db", "seq", "line_id", to_date("received_at").alias("received_day")
        )
    )
    # Redeliveries never advance the high-water mark, so only first deliveries determine lateness.
    first_deliveries = lines.groupBy("db", "seq").agg(
        F.min("line_id").alias("line_id"),
        min_by("received_day", "line_id").alias("received_day"),
    )
    classified_deliveries = (
        SkewAwareWindow(lines, ["db"], ["line_id"])
        .annotate(first_deliveries, highest=max_before(col("seq")))
        .selectExpr(
            "db", "received_day", "if(highest > seq, 'late', 'in_order') AS verdict"
        )
    )
    return (
        lines.select("db", "received_day")
        .unionByName(classified_deliveries, allowMissingColumns=True)
        .groupBy("db", "received_day")
        .agg(
            F.expr("count_if(verdict IS NULL) AS line_count"),
            F.expr("count_if(verdict IS NULL) - count(verdict) AS redelivered"),
            F.expr("count_if(verdict = 'late') AS late"),
            F.expr("count_if(verdict = 'in_order') AS in_order"),
        )
    )


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of commit-to-first-arrival lag, per database, table and day.

    A cumulative histogram avoids collecting all of a group's lag values in a single task.
    """
    group_cols = ["db", "table_name", "committed_day"]
    delivery = struct(
        "table_name",
        to_date("committed_at").alias("committed_day"),
        micros_between("committed_at", "received_at").alias("lag"),
    )
    histogram = materialize(
        decode_well_formed(Dataset(spark, data_dir).lines())
        .groupBy("db", "seq")
        .agg(min_by(delivery, "line_id").alias("first"))
        .select("db", "first.*")
        .groupBy(*group_cols, "lag")
        .agg(count("*").alias("changes"))
    )
    ranked = SkewAwareWindow(histogram, group_cols, ["lag"]).annotate(
        histogram, rank=running_sum(col("changes")), total=key_sum(col("changes"))
    )

    def percentile(percent: int) -> Column:
        return F.expr(
            f"min(if(100 * rank >= {percent} * total, lag, NULL)) AS p{percent}_us"
        )

    return ranked.groupBy(*group_cols).agg(
        F.expr("sum(changes) AS change_count"),
        F.expr("sum(if(lag < 1000000, changes, 0)) AS sub_second_count"),
        *map(percentile, (50, 95, 99)),
        F.expr("max(lag) AS max_us"),
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source fields that are not in the declared schemas and would be silently dropped.

    Returns one row per database, table and field, with its first and last log positions.
    ``declared_twin`` is the declared column that matches the field case-insensitively, if any.
    """
    declared_cols = F.expr(
        case_by_table(TABLES, lambda spec: string_array_literal(spec.columns))
    )
    source_fields = flatten(array_compact(array(map_keys("before"), map_keys("after"))))
    case_variants = F.filter(
        declared_cols, lambda name: ascii_upper(name) == ascii_upper("field_name")
    )
    return (
        decode_well_formed(Dataset(spark, data_dir).lines(), ALL_FIELDS)
        .withColumn("field_name", explode(array_except(source_fields, declared_cols)))
        .groupBy("db", "table_name", "field_name")
        .agg(
            count("*").alias("line_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .withColumn("declared_twin", get(case_variants, 0))
    )


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct changed keys per day, per month and overall, without decoding lines.

    Builds one HyperLogLog sketch per day and unions them for the monthly and overall estimates.
    """
    lines = (
        Dataset(spark, data_dir)
        .line_feed()
        .read(spark)
        .where("message_key IS NOT NULL")
    )
    daily_sketches = lines.groupBy(to_date("committed_at").alias("day")).agg(
        count("*").alias("lines"),
        hll_sketch_agg(xxhash64("message_key"), KEY_SKETCH_BITS).alias("sketch"),
    )
    agg_exprs = (
        F.expr("coalesce(sum(lines), 0) AS line_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS changed_keys"),
    )
    period_sketches = daily_sketches.selectExpr(
        "*",
        "stack(2, 'day', day, 'month', trunc(day, 'month')) AS (level, period_start)",
    )
    total = daily_sketches.agg(*agg_exprs).withColumn("level", lit("total"))
    by_period = period_sketches.groupBy("level", "period_start").agg(*agg_exprs)
    return by_period.unionByName(total, allowMissingColumns=True)


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily delivery lag percentiles using a mergeable sketch.

    Lines are not decoded, making this a cheaper alternative to :func:`replication_lag` for
    dashboards. The count and maximum are exact.
    """
    lag = micros_between("committed_at", "received_at")
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        lag, [p / 100 for p in percentiles], LAG_SKETCH_ACCURACY
    )
    lines = Dataset(spark, data_dir).line_feed().read(spark)
    return lines.groupBy(to_date("committed_at").alias("committed_day")).agg(
        count("*").alias("line_count"),
        *(estimates[index].alias(f"p{p}_us") for index, p in enumerate(percentiles)),
        F.max(lag).alias("max_us"),
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find payments, merchants and products that appear in at least ``share`` of the change rows.

    Builds a frequent-items sketch per dimension in one pass, sized to keep the frequency error below
    ``share / 4``. All items at or above ``share`` are reported, and none below ``share / 2``.
    """
    dimension_exprs = {
        "payment": f"concat({DB_ID}, ':', transactionID)",
        "merchant": "string(merchantID)",
        "product": "string(productID)",
    }
    top_k_exprs = ", ".join(
        f"'{dimension}', approx_top_k({expr}, {ceil(16 / share)}, {ceil(32 / share)})"
        for dimension, expr in dimension_exprs.items()
    )
    changes = Dataset(spark, data_dir).changes(TRANSACTION)
    return (
        changes.groupBy(F.expr(f"spark_partition_id() div {SKETCHES_PER_MERGE}"))
        .agg(F.expr(f"map({top_k_exprs}) AS tops"))
        .selectExpr("explode(tops) AS (dimension, top)")
        .selectExpr("dimension", "inline(top)")
        .groupBy("dimension", "item")
        .agg(F.sum("count").alias("row_estimate"))
        .withColumn("total_rows", lit(changes.count()).cast("bigint"))
        .where(f"item IS NOT NULL AND row_estimate >= {0.75 * share} * total_rows")
    )
