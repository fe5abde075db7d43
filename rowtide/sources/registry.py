"""Registry of a warehouse's source databases and their starting log positions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from rowtide.functions.sql import Schema, string_literal
from rowtide.sources.envelope import decode_well_formed
from rowtide.tables import DB_ID

REGISTRY_SCHEMA: Schema = {
    DB_ID: "bigint",
    "db": "string",
    "start_seq": "bigint",
    "dump_seq": "bigint",
}

MAX_SOURCES = 10_000
"""Maximum registry size, as the registry is configuration that is inlined in each query plan."""


@dataclass(frozen=True)
class Source:
    """A source database.

    Changes at or below ``start_seq`` are skipped; None skips nothing. A full snapshot of the
    database, if there is one, reflects the changes up to and including ``dump_seq``.
    """

    db_id: int
    db: str
    start_seq: int | None = None
    dump_seq: int | None = None


def load_sources(registry_df: DataFrame) -> list[Source]:
    """Load sources from a DataFrame with ``REGISTRY_SCHEMA``, sorted by ``db_id``."""
    rows = registry_df.select(*REGISTRY_SCHEMA).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a registry may list at most {MAX_SOURCES} databases")
    return sorted((Source(*row) for row in rows), key=lambda source: source.db_id)


def is_from(sources: Sequence[Source], table: str) -> Column:
    """Check whether a decoded line belongs to ``table`` in one of ``sources``; null if unknown."""
    return col("db").isin([source.db for source in sources]) & (
        col("table_name") == table
    )


def tag_source(decoded_df: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Keep the lines whose ``db`` exactly matches one of ``sources``, and add its ``dbId``."""
    return decoded_df.withColumn(DB_ID, source_id(sources)).where(
        f"{DB_ID} IS NOT NULL"
    )


def source_id(sources: Sequence[Source]) -> Column:
    """Return a decoded line's ``dbId``, or null if ``db`` has no exact match in ``sources``."""
    return _lookup_literal(
        "db", {string_literal(source.db): source.db_id for source in sources}
    )


def after_start(sources: Sequence[Source]) -> Column:
    """Check whether a tagged row is from one of ``sources`` and is past its start position."""
    start_seq = _lookup_literal(
        DB_ID, {f"{source.db_id}L": source.start_seq for source in sources}
    )
    ids_without_start = [source.db_id for source in sources if source.start_seq is None]
    return coalesce(col("seq") > start_seq, col(DB_ID).isin(ids_without_start))


def dump_position(sources: Sequence[Source]) -> Column:
    """Return the ``dump_seq`` of a tagged row's database, or null if it has no snapshot."""
    return _lookup_literal(
        DB_ID, {f"{source.db_id}L": source.dump_seq for source in sources}
    )


def at_end_of_log(sources: Sequence[Source], lines_df: DataFrame) -> list[Source]:
    """Return ``sources`` with each ``start_seq`` set to its highest position in ``lines_df``."""
    max_seq_by_id = dict(
        tag_source(decode_well_formed(lines_df), sources)
        .groupBy(DB_ID)
        .max("seq")
        .collect()
    )
    return [
        replace(source, start_seq=max_seq_by_id.get(source.db_id)) for source in sources
    ]


def _lookup_literal(column: str, mapping: Mapping[str, int | None]) -> Column:
    """Look up ``column`` in a SQL map literal, which avoids join skew on a high-volume source."""
    entries = ", ".join(
        f"{key}, {value}L" for key, value in mapping.items() if value is not None
    )
    return expr(f"map({entries})[{column}]" if entries else "cast(NULL AS bigint)")
