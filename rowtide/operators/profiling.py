"""Compute exact statistics for every column of a table in a single scan."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowtide.functions.sql import (
    Schema,
    string_literal,
    quote_identifier,
    string_array_literal,
)
from rowtide.functions.values import decimal_digits
from rowtide.tables import DB_ID, TableSpec

_BIGINT_DIGITS = 18
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


class _TypeEncoding(NamedTuple):
    """Encoding of a declared type as a grouping key that preserves equality and ordering.

    Encoded values are stored in the column ``field`` of type ``kind``. ``grouped`` is the SQL
    template that encodes a value, and ``shown`` is the one that decodes it to a display string.
    """

    field: str
    kind: str
    grouped: str = "{}"
    shown: str = "string({})"


def profile_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute row, null and distinct counts and min/max values per database and column.

    Numeric and timestamp columns report their min and max. String columns report their empty count
    and maximum length instead, to avoid exposing sensitive data. Equal values are pre-aggregated
    before the first shuffle, which distributes them across all tasks. Every distinct value is
    shuffled, so column names and display strings are only added to the few result rows.
    """
    encodings = {
        data_type: _get_type_encoding(data_type) for data_type in spec.types.values()
    }
    fields = {"number": "bigint", "text": "string"} | {
        encoding.field: encoding.kind for encoding in encodings.values()
    }
    declared_type = f"{string_array_literal(spec.types.values())}[position]"

    def min_max_sql(agg_func: str) -> str:
        cases = (
            f"WHEN {string_literal(data_type)} THEN "
            + encoding.shown.format(f"{agg_func}({encoding.field})")
            for data_type, encoding in encodings.items()
        )
        return f"CASE {declared_type} {' '.join(cases)} END"

    def string_metric_sql(metric: str) -> str:
        return f"if({declared_type} = 'string', {metric}, NULL)"

    stack_args = ", ".join(
        f"{position}, {_encoded_fields_sql(name, encodings[data_type], fields)}"
        for position, (name, data_type) in enumerate(spec.types.items())
    )
    unpivot_sql = (
        f"stack({len(spec.types)}, {stack_args}) AS (position, {', '.join(fields)})"
    )
    is_numeric_null = " OR ".join(
        f"{field} IS NULL" for field in fields if field != "text"
    )
    is_null = f"if({declared_type} = 'string', text IS NULL, {is_numeric_null})"
    number_field, *other_fields = fields
    return (
        df.selectExpr(DB_ID, unpivot_sql)
        # Shuffle data compresses better when the repetitive grouping keys are adjacent.
        .groupBy(number_field, DB_ID, "position", *other_fields)
        .count()
        .groupBy(DB_ID, "position")
        .agg(
            expr(f"{string_array_literal(spec.columns)}[position] AS column_name"),
            expr("sum(count) AS row_count"),
            expr(f"sum(if({is_null}, count, 0)) AS null_count"),
            expr(f"count_if(NOT ({is_null})) AS distinct_count"),
            expr(min_max_sql("min")).alias("min_value"),
            expr(min_max_sql("max")).alias("max_value"),
            expr(string_metric_sql("sum(if(text = '', count, 0))")).alias(
                "empty_count"
            ),
            expr(string_metric_sql("bigint(max(length(text)))")).alias("max_length"),
        )
        .drop("position")
    )


def _encoded_fields_sql(column: str, encoding: _TypeEncoding, fields: Schema) -> str:
    """Build SQL for all ``fields``, one of which holds the column's encoded value.

    Unused numeric fields are zero, as rows with a null key skip Spark's first-level hash map.
    """
    values = {
        "text": "NULL",
        encoding.field: encoding.grouped.format(quote_identifier(column)),
    }
    return ", ".join(
        f"cast({values.get(field, 0)} AS {data_type})"
        for field, data_type in fields.items()
    )


def _get_type_encoding(data_type: str) -> _TypeEncoding:
    """Return a type's encoding. Timestamps and numbers become unscaled bigints if they fit."""
    if data_type == "string":
        return _TypeEncoding("text", data_type, shown="string(NULL)")
    if data_type == "timestamp_ntz":
        display_template = (
            f"substring_index(string({_EPOCH} + {_MICROSECOND} * {{}}), '.', 1)"
        )
        return _TypeEncoding(
            "number",
            "bigint",
            f"({{}} - {_EPOCH}) div {_MICROSECOND}",
            display_template,
        )
    if (digits := decimal_digits(data_type)) is None:
        return _TypeEncoding("number", "bigint")
    integer_digits, scale = digits
    if integer_digits + scale > _BIGINT_DIGITS:
        return _TypeEncoding(f"decimal_{integer_digits}_{scale}", data_type)
    display_template = f"string(cast({{}} * 1E-{scale}BD AS {data_type}))"
    return _TypeEncoding("number", "bigint", f"{{}} * {10**scale}", display_template)
