"""Helpers for building safely escaped Spark SQL fragments.

Expressions that repeat for every column of a wide table are written as SQL: one call parses them
all, whereas the Column API would make thousands of JVM calls per micro-batch.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

Schema = Mapping[str, str]
"""Ordered mapping of column names to SQL types, as returned by ``dict(df.dtypes)``."""


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_ddl(schema: Schema) -> str:
    """Format ``schema`` as a DDL column list."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in schema.items()
    )


def struct_type(schema: Schema) -> str:
    """Format ``schema`` as a SQL struct type."""
    return f"struct<{to_ddl(schema)}>"


def struct_of(columns: Iterable[str]) -> Column:
    """Combine the named columns into a struct."""
    return expr(f"struct({', '.join(map(quote_identifier, columns))})")


def string_array_literal(values: Iterable[str]) -> str:
    """Format ``values`` as a SQL array of string literals."""
    return f"array({', '.join(map(string_literal, values))})"
