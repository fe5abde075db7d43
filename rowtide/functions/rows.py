"""Expressions for comparing two row images, each stored in a struct column."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, sha2, to_json, unhex

from rowtide.functions.sql import string_literal, quote_identifier, struct_of


def differing_columns(old: str, new: str, columns: Iterable[str]) -> Column:
    """Return the names of the ``columns`` that differ between two structs (null-safe), in order."""
    diff_exprs = (
        f"if({old}.{quote_identifier(name)} <=> {new}.{quote_identifier(name)}, NULL, {string_literal(name)})"
        for name in columns
    )
    return expr(f"array_compact(array({', '.join(diff_exprs)}))")


def fingerprint(columns: Iterable[str]) -> Column:
    """Hash the columns with SHA-256, so comparing wide rows shuffles only 32 bytes per row."""
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return unhex(sha2(to_json(struct_of(columns), json_options), 256))
