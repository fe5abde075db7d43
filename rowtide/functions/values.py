"""Validate captured string values and cast them to their declared types.

The expression builders take and return Spark SQL strings. Spark's built-in casts are too lenient
for validation: they trim whitespace, round extra decimal places and drop time zone offsets.
"""

import re

from rowtide.functions.sql import string_literal

_INTEGER_PATTERN = r"\A(-?[0-9]+)\z"
_TIMESTAMP_PATTERN = r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?Z?\z"
_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
}


def decimal_digits(dtype: str) -> tuple[int, int] | None:
    """Return a decimal type's integer and fractional digit counts, or None for other types."""
    match = re.fullmatch(r"decimal\((\d+),(\d+)\)", dtype)
    if match is None:
        return None
    precision, scale = map(int, match.groups())
    return precision - scale, scale


def is_supported_type(dtype: str) -> bool:
    """Return whether a column may be declared with this type."""
    digits = decimal_digits(dtype)
    return digits[0] > 0 if digits else dtype == "string" or dtype in _PATTERNS


def strict_cast(expr: str, dtype: str) -> str:
    """Cast ``expr`` to the non-string type ``dtype``, yielding null unless it is strictly valid."""
    return (
        f"try_cast(regexp_extract({expr}, r'{_pattern_for_type(dtype)}', 1) AS {dtype})"
    )


def is_invalid_value(expr: str, dtype: str) -> str:
    """Build a predicate that is true where ``expr`` is non-null but fails :func:`strict_cast`."""
    return f"({expr} IS NOT NULL AND {strict_cast(expr, dtype)} IS NULL)"


def cast_value(expr: str, dtype: str, time_zone: str) -> str:
    """Cast ``expr`` to ``dtype``. The value must already be valid for that type.

    Timestamps are truncated to whole seconds. Those ending in ``Z`` are converted from UTC to
    ``time_zone``; all others are already wall-clock times. The session time zone is not used.
    """
    if dtype != "timestamp_ntz":
        return f"try_cast({expr} AS {dtype})"
    truncated = f"try_cast(left({expr}, 19) AS timestamp_ntz)"
    local_time = f"convert_timezone('UTC', {string_literal(time_zone)}, {truncated})"
    return f"if(endswith({expr}, 'Z'), {local_time}, {truncated})"


def _pattern_for_type(dtype: str) -> str:
    if dtype in _PATTERNS:
        return _PATTERNS[dtype]
    integer_digits, scale = decimal_digits(dtype)
    fraction_pattern = rf"(?:\.[0-9]{{1,{scale}}})?" if scale else ""
    return rf"\A(-?[0-9]{{1,{integer_digits}}}{fraction_pattern})\z"
