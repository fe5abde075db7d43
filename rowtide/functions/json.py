"""Strict JSON parsing in a single pass over the text."""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    size,
    transform,
    try_parse_json,
    when,
)

from rowtide.functions.sql import Schema, to_ddl, struct_type

_END_SENTINEL = f"end {token_hex(16)}"
"""Randomly generated per process so that input text cannot forge the sentinel."""

_CORRUPT_RECORD_COLUMN = "trouble"
_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}


def parse_object(column: str, schema: Schema) -> Column:
    """Parse a string column into a struct, or null unless it is exactly one strict JSON object.

    Fields that are missing or have the wrong JSON type are null. Field names are case-sensitive.

    ``from_json`` stops reading after the first value, so it would accept two concatenated
    records. The text is therefore parsed as the first element of an array whose second and last
    element must be a sentinel. ``from_json`` also recovers from some syntax errors as it does from
    type mismatches, so the few records it flags as corrupt are parsed again with a strict parser.

    The result is a one-row generator and must be selected as a top-level column. This prevents the
    optimizer from inlining the parse into every filter that reads one of its fields.
    """
    text = col(column)
    # A failed parse throws a costly Java exception, so skip text that cannot be an object.
    candidate = when(text.endswith("}") | text.rlike(r"\}\s+\z"), text)
    wrapped = concat(
        lit('{"items":['), candidate, lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    item_type = struct_type({**schema, _END_SENTINEL: "boolean"})
    parsed = from_json(
        wrapped,
        to_ddl({"items": f"array<{item_type}>", _CORRUPT_RECORD_COLUMN: "string"}),
        _STRICT_JSON_OPTIONS,
    )

    def extract_object(result: Column) -> Column:
        items = result["items"]
        is_single_object = (size(items) == 2) & get(items, 1)[_END_SENTINEL]
        is_valid_json = (
            result[_CORRUPT_RECORD_COLUMN].isNull() | try_parse_json(text).isNotNull()
        )
        return when(is_single_object & is_valid_json, get(items, 0))

    return explode(transform(array(parsed), extract_object))
