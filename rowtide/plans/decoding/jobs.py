"""Standalone jobs for each processing step between a raw CDC line and a sink."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from rowtide.functions.sql import string_literal
from rowtide.functions.values import cast_value
from rowtide.operators import changelog
from rowtide.operators.conform import (
    validate_lines,
    validate_table_lines,
    conform,
    image_key,
    case_by_table,
    get_valid_lines,
)
from rowtide.plans.dataset import Dataset
from rowtide.sinks.quarantine import Quarantine
from rowtide.sources import envelope, registry
from rowtide.tables import (
    CHARGEBACK,
    DB_ID,
    SERVER_ZONE,
    TABLES,
    TRANSACTION,
    TableSpec,
)

REPORTING_COLUMNS = (
    "transactionID",
    "merchantID",
    "operatorID",
    "status",
    "amount",
    "currency",
    "createdDate",
)
DISPUTE_COLUMNS = (
    "dispute_id",
    "merchant_id",
    "operator_id",
    "payment_id",
    "disputed_amount",
    "opened_at",
    "changed_at",
    "dispute_status",
)


def changelog_decode(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Decode each well-formed line into its operation and row images, without a table schema.

    Each image lists its non-null fields as strings, sorted by name. Malformed lines are quarantined.
    """
    decoded = envelope.decode(Dataset(spark, data_dir).lines(), envelope.ALL_FIELDS)
    well_formed = Quarantine(spark, quarantine).sift(decoded)
    return well_formed.select(
        "line_id",
        "db",
        "table_name",
        "seq",
        "op",
        _sorted_image_fields("before").alias("old_image"),
        _sorted_image_fields("after").alias("new_image"),
    )


def changelog_quarantine(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Validate each line's envelope, key and types, and quarantine failures with their reason.

    The raw text is preserved so that lines can be repaired and replayed. For type errors,
    ``bad_column`` names the first column that fails to cast.
    """
    quarantine_sink = Quarantine(spark, quarantine)
    quarantine_sink.set_aside(validate_lines(Dataset(spark, data_dir).lines(), TABLES))
    return quarantine_sink.read()


def table_filter(
    spark: SparkSession,
    data_dir: str,
    db_pattern: str = "pay_(core|shard_[0-9]+)",
    table_pattern: str = "transaction|refund_[a-z]+",
) -> DataFrame:
    """Filter the shared log to lines whose database and table names fully match the patterns.

    Names come from the envelope and matching is case-sensitive. Payloads pass through unchanged,
    and row images are not validated.
    """
    decoded = envelope.decode_well_formed(Dataset(spark, data_dir).lines())
    matching_lines = envelope.select_tables(decoded, db_pattern, table_pattern)
    return matching_lines.select("line_id", "db", "table_name", "seq", "payload")


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag well-formed lines from the registered databases with their source ID."""
    dataset = Dataset(spark, data_dir)
    tagged = registry.tag_source(
        envelope.decode_well_formed(dataset.lines()), dataset.sources()
    )
    return tagged.select("line_id", "db", "table_name", "seq", "op", DB_ID)


def row_kind_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid lines from the registered databases into one changelog row per image.

    An update emits ``-U`` and ``+U``. If it changes the primary key, both rows are flagged with
    ``key_changed`` and consumers must treat them as a delete and an insert.
    """
    dataset = Dataset(spark, data_dir)
    valid_lines = get_valid_lines(dataset.lines(), TABLES)
    keys_only = registry.tag_source(valid_lines, dataset.sources()).withColumns(
        {image: image_key(image, TABLES) for image in ("before", "after")}
    )
    return envelope.explode_images(keys_only).selectExpr(
        "line_id",
        "sub",
        "row_kind",
        DB_ID,
        "table_name",
        "seq",
        "image AS row_key",
        "coalesce(before != after, false) AS key_changed",
    )


def schema_conform(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Build the typed payment changelog from the registered databases' raw lines.

    Malformed lines and payments with a missing key or a value that fails to cast are quarantined.
    """
    dataset = Dataset(spark, data_dir)
    valid_lines = Quarantine(spark, quarantine).sift(
        validate_table_lines(dataset.lines(), TRANSACTION)
    )
    metadata_cols = ["line_id", "sub", "seq", "op"]
    images = conform(
        registry.tag_source(valid_lines, dataset.sources()),
        TRANSACTION,
        [*metadata_cols, DB_ID],
    )
    return images.select(*metadata_cols, *TRANSACTION.target_schema)


def key_constraint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report primary key violations in the feed, per database and table.

    Validation rejects ``keyless_images`` (missing or null key) and ``unfit_keys`` (images whose key
    is not a 64-bit integer). It does not enforce uniqueness, so keys inserted at more than one log
    position are also counted.
    """
    decoded = envelope.decode_well_formed(
        Dataset(spark, data_dir).lines(), [spec.key for spec in TABLES]
    )
    known_table_lines = decoded.where(
        col("table_name").isin([spec.name for spec in TABLES])
    )
    insert_seq = when(col("op") == "c", col("seq"))
    raw_key = expr(
        case_by_table(TABLES, lambda spec: envelope.field("image", spec.key))
    )
    key_stats = (
        envelope.explode_images(known_table_lines)
        .groupBy("db", "table_name", image_key("image", TABLES).alias("row_key"))
        .agg(
            count("*").alias("images"),
            count(raw_key).alias("keyed_images"),
            (F.min(insert_seq) < F.max(insert_seq)).alias("reinserted"),
        )
    )
    return key_stats.groupBy("db", "table_name").agg(
        expr("sum(images) AS image_count"),
        expr("sum(images - keyed_images) AS keyless_images"),
        expr("sum(if(row_key IS NULL, keyed_images, 0)) AS unfit_keys"),
        expr("count(row_key) AS key_count"),
        expr("count_if(reinserted AND row_key IS NOT NULL) AS reinserted_keys"),
    )


def server_time_zone(
    spark: SparkSession, data_dir: str, zone: str = SERVER_ZONE
) -> DataFrame:
    """List each timestamp in the valid lines with its raw value and its stored local time."""

    def build_timestamp_map(spec: TableSpec) -> str:
        timestamp_cols = (
            name for name, dtype in spec.types.items() if dtype == "timestamp_ntz"
        )
        entries = (
            f"{string_literal(name)}, {envelope.field('image', name)}"
            for name in timestamp_cols
        )
        return f"map({', '.join(entries)})"

    explode_expr = (
        f"explode({case_by_table(TABLES, build_timestamp_map)}) AS (column_name, sent)"
    )
    return (
        envelope.explode_images(
            get_valid_lines(Dataset(spark, data_dir).lines(), TABLES)
        )
        .selectExpr("line_id", "sub", "table_name", explode_expr)
        .where("sent IS NOT NULL")
        .withColumn("is_instant", col("sent").endswith("Z"))
        .withColumn("wall_clock", expr(cast_value("sent", "timestamp_ntz", zone)))
    )


def project_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = REPORTING_COLUMNS
) -> DataFrame:
    """Project payment changes onto a sink's columns, dropping updates that change none of them.

    The default columns exclude payer data and secrets. Rows are deduplicated, and an unpaired
    update image is always kept.
    """
    return changelog.project_changes(
        Dataset(spark, data_dir).changes(TRANSACTION), columns
    )


def bind_by_position(
    spark: SparkSession, data_dir: str, names: Sequence[str] = DISPUTE_COLUMNS
) -> DataFrame:
    """Map the chargeback columns onto a sink's column list by position.

    Types and values are unchanged. Trailing columns without a name are dropped, and passing too
    many names raises an error.
    """
    return changelog.rename_by_position(
        Dataset(spark, data_dir).changes(CHARGEBACK), CHARGEBACK, names
    )


def _sorted_image_fields(image_col: str) -> Column:
    non_null_entries = (
        f"map_entries(map_filter({image_col}, (name, value) -> value IS NOT NULL))"
    )
    return expr(f"sort_array({non_null_entries})").cast(
        "array<struct<name:string,value:string>>"
    )
