"""Lossless schema evolution: adding nullable columns and widening types."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, expr, greatest, size, when

from rowtide.functions.sql import Schema, string_literal, string_array_literal
from rowtide.functions.values import decimal_digits, strict_cast
from rowtide.operators.conform import map_fields_to_columns, validate
from rowtide.sources.envelope import (
    ALL_FIELDS,
    filter_accepted,
    decode,
    entry,
    explode_images,
    may_belong_to,
)
from rowtide.tables import TableSpec

MAX_FOLLOWED_FIELDS = 480
"""Maximum fields added per table. At up to two columns each, this nears database column limits."""

_ALLOWED_WIDENINGS = {("int", "bigint"), ("int", "string"), ("bigint", "string")}
_TIMESTAMP_TYPE = "timestamp_ntz"
_INT_DIGITS = 9
_WHOLE_DIGIT_STEPS = (16, 20)
_MAX_PRECISION = 38

# Matches decimals that round-trip from string to decimal and back unchanged.
_PLAIN_DECIMAL_PATTERN = r"\A(?!-0\.0+\z)-?(?:0|[1-9][0-9]{0,19})\.[0-9]{1,18}\z"


class SchemaChangeError(ValueError):
    """Raised when a schema change would lose or reinterpret stored data."""


def diff_schemas(old: TableSpec, new: TableSpec) -> Schema:
    """Return the columns that ``new`` adds or widens, raising on any other difference."""
    errors = [f"{name} is dropped" for name in old.types if name not in new.types]
    if (old.name, old.key, old.types[old.key]) != (
        new.name,
        new.key,
        new.types[new.key],
    ):
        errors.append("its name or key changes")
    changed_columns = {
        name: data_type
        for name, data_type in new.types.items()
        if old.types.get(name) != data_type
    }
    errors += [
        f"{name} goes from {old.types[name]} to {data_type}"
        for name, data_type in changed_columns.items()
        if name in old.types and not _is_widening(old.types[name], data_type)
    ]
    if errors:
        raise SchemaChangeError(f"cannot evolve {old.name}: {'; '.join(errors)}")
    return changed_columns


def is_evolution_of(new: TableSpec, old: TableSpec) -> bool:
    """Return whether ``new`` equals ``old`` or is a compatible evolution of it."""
    try:
        diff_schemas(old, new)
    except SchemaChangeError:
        return False
    return True


def prevalidate_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode a table's candidate lines and reject those that no schema evolution could accept.

    Each line is validated independently of the others.
    """
    widest_types = {
        name: _widest_allowed_type(spec, name) for name in _declared_schema(spec)
    }
    decoded_df = decode(lines.where(may_belong_to(spec.name)), ALL_FIELDS)
    validated_df = validate(
        decoded_df, [TableSpec(spec.name, spec.key, widest_types)], read=entry
    )
    max_fields = len(widest_types) + MAX_FOLLOWED_FIELDS
    return _reject_too_many_fields(
        validated_df, greatest(size("before"), size("after")) > max_fields
    )


def evolve_schema(
    prevalidated_df: DataFrame, spec: TableSpec, is_applicable: Column
) -> tuple[TableSpec, DataFrame]:
    """Return ``spec`` evolved to fit the valid, applicable lines, and the lines projected onto it.

    A declared numeric column is widened when a value no longer fits. A new field's type is inferred
    from its first value in log order: integer, decimal, timestamp or string. If values of another
    type follow, a numeric column becomes a string and a timestamp column gets a companion string
    column, so values read the same regardless of batch boundaries. Once the field limit is reached,
    lines that introduce more fields are rejected as ``too_many_fields``.
    """
    field_stats = _profile_fields(prevalidated_df.where(is_applicable), spec)
    known_fields = {*_declared_schema(spec), *spec.followed.values()}
    new_fields = [field.name for field in field_stats if field.name not in known_fields]
    remaining_slots = max(MAX_FOLLOWED_FIELDS - len({*spec.followed.values()}), 0)
    if len(new_fields) > remaining_slots:
        allowed_fields_sql = string_array_literal(
            [*known_fields, *new_fields[:remaining_slots]]
        )
        has_excess_field = f"""exists(array(before, after), image -> exists(map_entries(image),
            it -> it.value IS NOT NULL AND NOT array_contains({allowed_fields_sql}, it.key)))"""
        prevalidated_df = _reject_too_many_fields(
            prevalidated_df, is_applicable & expr(has_excess_field)
        )
        field_stats = _profile_fields(prevalidated_df.where(is_applicable), spec)
    evolved_spec = reduce(_add_or_widen_column, field_stats, spec)
    return evolved_spec, map_fields_to_columns(prevalidated_df, evolved_spec)


def _reject_too_many_fields(lines: DataFrame, exceeds_limit: Column) -> DataFrame:
    return lines.withColumn(
        "reason", coalesce("reason", when(exceeds_limit, "too_many_fields"))
    )


def _profile_fields(lines: DataFrame, spec: TableSpec) -> list[Row]:
    """Collect stats on fields that are undeclared or may need widening, in first-seen order."""
    declared_schema = _declared_schema(spec)
    predicates = [f"NOT array_contains({string_array_literal(declared_schema)}, name)"]
    for name, data_type in declared_schema.items():
        if digits := (
            (_INT_DIGITS, 0) if data_type == "int" else decimal_digits(data_type)
        ):
            too_long = (
                f"length(text) > {digits[0]} OR text LIKE '%.{'_' * (digits[1] + 1)}%'"
            )
            predicates.append(f"name = {string_literal(name)} AND ({too_long})")
    scale = "if(contains(text, '.'), length(substring_index(text, '.', -1)), 0)"
    data_type = f"""
        CASE WHEN text = string({strict_cast("text", "bigint")}) THEN 'bigint'
             WHEN text RLIKE r'{_PLAIN_DECIMAL_PATTERN}'
                 THEN concat('decimal(', {_WHOLE_DIGIT_STEPS[-1]} + scale, ',', scale, ')')
             WHEN {strict_cast("text", _TIMESTAMP_TYPE)} IS NOT NULL THEN '{_TIMESTAMP_TYPE}'
             ELSE 'string'
        END"""
    return (
        explode_images(filter_accepted(lines))
        .selectExpr("seq", "sub", "explode(image) AS (name, text)")
        .where(f"text IS NOT NULL AND ({' OR '.join(predicates)})")
        .withColumn("scale", expr(scale))
        .withColumn("kind", expr(data_type))
        .groupBy("name")
        .agg(
            expr("min(struct(seq, sub, name, kind)) AS first"),
            expr("min(kind) != max(kind) AS mixed"),
            expr("any(try_cast(text AS int) IS NULL) AS beyond_int"),
            expr(
                "max(length(trim(LEADING '-' FROM substring_index(text, '.', 1)))) AS whole"
            ),
            expr("max(scale) AS scale"),
        )
        .orderBy("first")
        .take(len(declared_schema) + MAX_FOLLOWED_FIELDS + 1)
    )


def _add_or_widen_column(spec: TableSpec, field: Row) -> TableSpec:
    if field.name in _declared_schema(spec):
        return spec.with_types(
            {field.name: _widen_numeric_type(spec.types[field.name], field)}
        )
    if not spec.columns_of(field.name):
        spec = spec.with_field(field.name, field.first.kind)
    column, *companion_columns = spec.columns_of(field.name)
    if companion_columns or not field.mixed and field.first.kind == spec.types[column]:
        return spec
    if spec.types[column] == _TIMESTAMP_TYPE:
        return spec.with_field(field.name, "string", suffix="_text")
    return spec.with_types({column: "string"})


def _widen_numeric_type(kind: str, field: Row) -> str:
    if (digits := decimal_digits(kind)) is None:
        return "bigint" if field.beyond_int else kind
    integer_digits = next(
        step for step in (digits[0], *_WHOLE_DIGIT_STEPS) if step >= field.whole
    )
    scale = max(digits[1], field.scale)
    return f"decimal({min(integer_digits + scale, _MAX_PRECISION)},{scale})"


def _widest_allowed_type(spec: TableSpec, name: str) -> str:
    """Return the widest type a declared column can evolve to. The key column keeps its type."""
    data_type = spec.types[name]
    if name == spec.key:
        return data_type
    if digits := decimal_digits(data_type):
        integer_digits = max(
            digits[0], min(_WHOLE_DIGIT_STEPS[-1], _MAX_PRECISION - digits[1])
        )
        return f"decimal({_MAX_PRECISION},{_MAX_PRECISION - integer_digits})"
    return "bigint" if data_type == "int" else data_type


def _declared_schema(spec: TableSpec) -> Schema:
    return {
        name: data_type
        for name, data_type in spec.types.items()
        if name not in spec.followed
    }


def _is_widening(old_type: str, new_type: str) -> bool:
    old_digits = decimal_digits(old_type)
    new_digits = decimal_digits(new_type)
    if old_digits and new_digits:
        return new_digits[0] >= old_digits[0] and new_digits[1] >= old_digits[1]
    return (
        (old_type, new_type) in _ALLOWED_WIDENINGS
        or bool(old_digits)
        and new_type == "string"
    )
