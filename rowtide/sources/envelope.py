"""Parsing of change data capture (CDC) envelopes, one JSON object per line::

    {"db": "shop", "table": "chargeback", "seq": 7, "op": "u", "before": {...}, "after": {...}}

``seq`` is the position in the database's log. An insert (``c``) needs ``after``, a delete (``d``)
needs ``before``, and an update (``u``) needs both. Images are full rows; a missing field is null.
"""

import re
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr

from rowtide.functions.json import parse_object
from rowtide.functions.sql import string_literal, quote_identifier, struct_type
from rowtide.tables import NEW, OLD

ALL_FIELDS = None
"""Pass to :func:`decode` to parse images as maps of all fields, including undeclared ones."""

MALFORMED_REASONS = ("not_json", "bad_envelope", "unknown_op", "missing_image")
"""Rejection reasons assigned by :func:`decode`, in order of precedence."""


def decode(lines_df: DataFrame, fields: Collection[str] | None = ()) -> DataFrame:
    """Parse ``payload`` into ``db``, ``table_name``, ``seq``, ``op``, ``before`` and ``after``.

    No lines are dropped. ``reason`` holds the rejection reason, or null for a well-formed line.
    Images that the operation does not need are null. The others contain ``fields`` as strings,
    accessed with :func:`field`; the parser skips all other values.
    """
    if fields is ALL_FIELDS:
        input_type = output_type = "map<string,string>"
    else:
        input_type = struct_type(dict.fromkeys(fields, "string"))
        output_type = struct_type(dict.fromkeys(map(_slot, fields), "string"))
    header_schema = {
        "db": "variant",
        "table": "variant",
        "seq": "bigint",
        "op": "string",
    }
    envelope = parse_object(
        "payload", {**header_schema, "before": input_type, "after": input_type}
    )
    reason_sql = """
        CASE WHEN envelope IS NULL THEN 'not_json'
             WHEN db IS NULL OR table_name IS NULL OR seq IS NULL THEN 'bad_envelope'
             WHEN op IS NULL OR op NOT IN ('c', 'u', 'd') THEN 'unknown_op'
             WHEN op != 'c' AND envelope.before IS NULL THEN 'missing_image'
             WHEN op != 'd' AND envelope.after IS NULL THEN 'missing_image'
        END"""
    return (
        lines_df.withColumn("envelope", envelope)
        .selectExpr(
            "*",
            f"{_string_or_null('envelope.db')} AS db",
            f"{_string_or_null('envelope.table')} AS table_name",
            "envelope.seq",
            "envelope.op",
            f"if(envelope.op != 'c', cast(envelope.before AS {output_type}), NULL) AS before",
            f"if(envelope.op != 'd', cast(envelope.after AS {output_type}), NULL) AS after",
        )
        .withColumn("reason", expr(reason_sql))
        .drop("envelope")
    )


def field(image: str, name: str) -> str:
    """Return SQL that reads a string field from an image decoded with explicit ``fields``."""
    return f"{image}.{quote_identifier(_slot(name))}"


def entry(image: str, name: str) -> str:
    """Return SQL that reads a string field from an image decoded with ``ALL_FIELDS``."""
    return f"{image}[{string_literal(name)}]"


def project_fields(
    decoded_df: DataFrame, field_exprs: Callable[[str], Mapping[str, str]]
) -> DataFrame:
    """Convert ``ALL_FIELDS`` map images to structs for :func:`field`, given each field's SQL."""

    def project_image(image: str) -> Column:
        select_list = ", ".join(
            f"{sql} AS {quote_identifier(_slot(name))}"
            for name, sql in field_exprs("it").items()
        )
        # Without the lambda, codegen puts all lookups in one method that exceeds the JVM size limit.
        return expr(
            f"transform(array({image}), it -> if(it IS NULL, NULL, struct({select_list})))[0]"
        )

    return decoded_df.withColumns(
        {image: project_image(image) for image in ("before", "after")}
    )


def may_belong_to(table: str) -> Column:
    """Return a prefilter that excludes payloads that clearly belong to another table.

    The regex search is much cheaper than parsing. JSON encodes a name either literally or with
    escapes, so there are no false negatives. Malformed lines with no table name also pass, so that
    they reach the quarantine.
    """
    payload = col("payload")
    has_literal_name = payload.rlike(rf'\Q"{table}"\E')
    has_escapes = payload.rlike(
        r"\\u00" if re.fullmatch(r"[A-Za-z0-9_$]+", table) else r"\\"
    )
    has_table_field = payload.rlike(r'"table"\s*:\s*"[^"]*"').eqNullSafe(True)
    return has_literal_name | has_escapes | ~has_table_field


def filter_accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the lines that have no rejection reason."""
    return decoded_df.where("reason IS NULL")


def filter_rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the lines that :func:`filter_accepted` excludes."""
    return decoded_df.where("reason IS NOT NULL")


def decode_well_formed(
    lines_df: DataFrame, fields: Collection[str] | None = ()
) -> DataFrame:
    """Decode lines and keep those with a complete envelope. Image contents are not validated."""
    return filter_accepted(decode(lines_df, fields))


def select_tables(
    decoded_df: DataFrame, db_pattern: str, table_pattern: str
) -> DataFrame:
    """Keep the changes whose database and table names fully match the regular expressions."""
    return decoded_df.where(
        _full_match("db", db_pattern) & _full_match("table_name", table_pattern)
    )


def explode_images(decoded_df: DataFrame) -> DataFrame:
    """Explode changes into one row per image, adding ``sub``, ``row_kind`` and ``image``.

    An insert produces ``+I``, a delete ``-D``, and an update ``-U`` followed by ``+U``.
    """
    images_sql = f"""
        inline(array(
            named_struct('sub', {OLD}, 'row_kind', if(op = 'u', '-U', '-D'), 'image', before),
            named_struct('sub', {NEW}, 'row_kind', if(op = 'u', '+U', '+I'), 'image', after)))"""
    return decoded_df.selectExpr("*", images_sql).where("image IS NOT NULL")


def operation_counts() -> list[Column]:
    """Return aggregate expressions that count ``inserts``, ``updates`` and ``deletes``."""
    aliases = {"c": "inserts", "u": "updates", "d": "deletes"}
    return [count_if(col("op") == op).alias(name) for op, name in aliases.items()]


def _slot(name: str) -> str:
    """Escape uppercase letters so ID and Id stay distinct, as Spark names are case-insensitive."""
    return re.sub("[A-Z]", r"^\g<0>", name)


def _string_or_null(variant: str) -> str:
    return (
        f"if(schema_of_variant({variant}) = 'STRING', cast({variant} AS string), NULL)"
    )


def _full_match(column: str, pattern: str) -> Column:
    return col(column).rlike(rf"\A(?:{pattern})\z")
