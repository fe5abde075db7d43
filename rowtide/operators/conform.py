"""Validate CDC lines against table specs and cast their row images to the declared types."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from rowtide.functions.sql import Schema, string_literal, quote_identifier
from rowtide.functions.values import strict_cast, is_invalid_value, cast_value
from rowtide.sources.envelope import (
    ALL_FIELDS,
    filter_accepted,
    decode,
    entry,
    explode_images,
    field,
    may_belong_to,
    project_fields,
)
from rowtide.sources.registry import Source, after_start, tag_source
from rowtide.tables import DB_ID, LINE_ORDER, SERVER_ZONE, TableSpec


def validate_table_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode and :func:`validate` one table's candidate lines, ready for :func:`conform`."""
    table_lines = lines.where(may_belong_to(spec.name))
    if spec.followed:
        return validate(
            map_fields_to_columns(decode(table_lines, ALL_FIELDS), spec), [spec]
        )
    return validate(decode(table_lines, spec.columns), [spec])


def map_fields_to_columns(decoded_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Project images decoded with ``ALL_FIELDS`` onto the table's columns, as strings.

    If a field maps to two columns, timestamps go to the first and all other values to the second.
    """

    def column_value_sql(image: str, column: str) -> str:
        source_field = spec.followed.get(column, column)
        value_sql = entry(image, source_field)
        target_columns = spec.columns_of(source_field)
        if len(target_columns) < 2:
            return value_sql
        return f"if({is_invalid_value(value_sql, 'timestamp_ntz')} = {column == target_columns[1]}, {value_sql}, NULL)"

    return project_fields(
        decoded_df,
        lambda image: {name: column_value_sql(image, name) for name in spec.types},
    )


def validate_lines(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Decode and :func:`validate` all lines. Non-key strings are always valid and are omitted."""
    columns_to_check = [
        name for spec in specs for name in (spec.key, *_non_string_columns(spec))
    ]
    return validate(decode(lines, columns_to_check), specs)


def get_valid_lines(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return the decoded lines that belong to one of ``specs`` and pass validation."""
    is_declared_table = col("table_name").isin([spec.name for spec in specs])
    return filter_accepted(validate_lines(lines, specs)).where(is_declared_table)


def validate(
    decoded_df: DataFrame,
    specs: Sequence[TableSpec],
    read: Callable[[str, str], str] = field,
) -> DataFrame:
    """Set a rejection ``reason`` on well-formed lines that violate their table's spec.

    The reason is ``null_key`` if a required image has no key, or else ``bad_value`` if a value is
    invalid for its type, in which case ``bad_column`` names the first such column. Lines from other
    tables are not validated. ``read`` returns the SQL that extracts a field from an image.
    """
    image_violation_sql = case_by_table(
        specs, lambda spec: _first_violation(spec, read)
    )
    line_violation_sql = f"""
        explode(array(array_min(transform(array(before, after), image ->
            if(reason IS NULL AND image IS NOT NULL, {image_violation_sql}, NULL)))))"""
    return (
        decoded_df.withColumn("fault", expr(line_violation_sql))
        .withColumn("reason", coalesce("reason", "fault.reason"))
        .withColumn("bad_column", col("fault.column"))
        .drop("fault")
    )


def conform(
    decoded_df: DataFrame,
    spec: TableSpec,
    passthrough_columns: Sequence[str],
    time_zone: str = SERVER_ZONE,
) -> DataFrame:
    """Return a row per image of the table's valid lines: passthrough columns, then typed ones."""
    typed_columns = (
        f"{cast_value(field('image', name), data_type, time_zone)} AS {quote_identifier(name)}"
        for name, data_type in spec.types.items()
    )
    table_lines = filter_accepted(decoded_df).where(col("table_name") == spec.name)
    return explode_images(table_lines).selectExpr(*passthrough_columns, *typed_columns)


def changes_to_apply(
    validated_df: DataFrame,
    spec: TableSpec,
    sources: Sequence[Source],
    time_zone: str = SERVER_ZONE,
) -> DataFrame:
    """Return one table's typed, source-tagged changes after their source's start position."""
    applicable_df = tag_source(validated_df, sources).where(after_start(sources))
    return conform(applicable_df, spec, [DB_ID, *LINE_ORDER], time_zone)


def image_key(image: str, specs: Sequence[TableSpec]) -> Column:
    """Extract the numeric key from a line's ``image``, using the spec of the line's table."""
    return expr(
        strict_cast(case_by_table(specs, lambda spec: field(image, spec.key)), "bigint")
    )


def case_by_table(
    specs: Sequence[TableSpec], build_expr: Callable[[TableSpec], str]
) -> str:
    """Build a SQL CASE with one ``build_expr`` branch per spec; null for other tables."""
    branches = " ".join(
        f"WHEN {string_literal(spec.name)} THEN {build_expr(spec)}" for spec in specs
    )
    return f"CASE table_name {branches} END"


def _first_violation(spec: TableSpec, read: Callable[[str, str], str]) -> str:
    """Build SQL for the first rule ``image`` violates, as a struct that sorts in rule order."""
    rules = [(f"{read('image', spec.key)} IS NULL", "null_key", "NULL")]
    rules += [
        (
            is_invalid_value(read("image", name), data_type),
            "bad_value",
            string_literal(name),
        )
        for name, data_type in _non_string_columns(spec).items()
    ]
    branches = " ".join(
        f"WHEN {condition} THEN named_struct('rank', {rank}, 'reason', '{reason}', 'column', {column})"
        for rank, (condition, reason, column) in enumerate(rules)
    )
    return f"CASE {branches} END"


def _non_string_columns(spec: TableSpec) -> Schema:
    return {
        name: data_type
        for name, data_type in spec.types.items()
        if data_type != "string"
    }
