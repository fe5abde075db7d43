"""Key range pruning for joins between a large table and a batch of changes.

The batch's keys are covered by per-database ranges. The range filter is pushed down to the Parquet
scan, which skips row groups and pages outside the ranges. This helps when keys are clustered, as
recent ones are, and for any keys in a sorted table with small pages. The ranges only reduce the
join input and never determine a match, so results stay exact.
"""

from collections.abc import Sequence
from heapq import nlargest
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftright

from rowtide.functions.sql import quote_identifier
from rowtide.operators.sizes import MIB, estimated_bytes, fits_broadcast
from rowtide.tables import DB_ID

MIN_TABLE_BYTES = 256 * MIB
"""Below this size, scanning an unsorted table is faster than computing the ranges."""

BLOCK_BITS = (6, 18)
MAX_BLOCKS = 100_000
"""Maximum blocks of adjacent keys to collect. Small blocks are tried first, then large ones."""

MAX_RANGES = 512
MIN_GAP = 256
"""Ranges at most this many keys apart are merged, as the gap would barely fill a Parquet page."""


class _KeyRange(NamedTuple):
    db_id: int
    low: int
    high: int
    since: int


def near(
    table: DataFrame, changes_df: DataFrame, key: str, since: str | None = None
) -> DataFrame:
    """Prune ``table`` to a superset of the rows whose ``dbId`` and ``key`` are in ``changes_df``.

    If ``since`` names a column in both, rows below the changed key's value may also be pruned.
    """
    return (
        table.where(_build_range_filter(changes_df, key, since))
        if _supports_range_pruning(table, key)
        else table
    )


def semi_join_changed(
    table: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose ``keys`` are in ``changes_df``."""
    candidates_df = (
        near(table, changes_df, keys[0]) if _should_prune(table, keys) else table
    )
    matched_df = candidates_df.join(changes_df.select(*keys), list(keys), "semi")
    return matched_df.select(*map(quote_identifier, table.columns))


def anti_join_changed(
    table: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose ``keys`` are not in ``changes_df``. Keys must be non-null.

    Spark broadcasts a small set of changed keys. Otherwise only rows in their ranges are shuffled.
    """
    changes_df = changes_df.select(*keys)

    def anti_join(df: DataFrame) -> DataFrame:
        return df.join(changes_df, list(keys), "anti").select(
            *map(quote_identifier, table.columns)
        )

    if not _should_prune(table, keys) or fits_broadcast(changes_df):
        return anti_join(table)
    in_ranges = _build_range_filter(changes_df, keys[0])
    return table.where(~in_ranges).union(anti_join(table.where(in_ranges)))


def _supports_range_pruning(table: DataFrame, key: str) -> bool:
    return DB_ID in table.columns and dict(table.dtypes)[key] in ("int", "bigint")


def _should_prune(table: DataFrame, keys: Sequence[str]) -> bool:
    is_large = estimated_bytes(table) >= MIN_TABLE_BYTES
    return is_large and DB_ID in keys and _supports_range_pruning(table, keys[0])


def _build_range_filter(
    changes_df: DataFrame, key: str, since: str | None = None
) -> Column:
    """Build a range filter that covers the changed keys and skips the widest gaps between them."""
    if (blocks := _collect_key_blocks(changes_df, key, since)) is None:
        return lit(True)
    gaps = {
        i: current.low - previous.high if current.db_id == previous.db_id else 2**64
        for i, (previous, current) in enumerate(pairwise(blocks), 1)
    }
    split_indices = [
        i for i in nlargest(MAX_RANGES - 1, gaps, key=gaps.get) if gaps[i] > MIN_GAP
    ]
    block_groups = (
        blocks[start:end]
        for start, end in pairwise([0, *sorted(split_indices), len(blocks)])
    )
    ranges = [
        group[0]._replace(
            high=group[-1].high, since=min(block.since for block in group)
        )
        for group in filter(None, block_groups)
    ]
    db_predicates = (
        f"{DB_ID} = {db_id}L AND ({_range_predicate_sql(list(db_ranges), key, since)})"
        for db_id, db_ranges in groupby(ranges, lambda key_range: key_range.db_id)
    )
    return expr(" OR ".join(db_predicates) or "false")


def _collect_key_blocks(
    changes_df: DataFrame, key: str, since: str | None
) -> list[_KeyRange] | None:
    """Return the changed keys as sorted blocks, or None if too scattered for pruning to help."""
    for bits in BLOCK_BITS:
        blocks = (
            changes_df.dropna(subset=[DB_ID, key])
            .groupBy(DB_ID, shiftright(key, bits))
            .agg(F.min(key), F.max(key), F.min(since or lit(0)))
            .take(MAX_BLOCKS + 1)
        )
        if (
            len(blocks) <= MAX_BLOCKS
            and len({block[0] for block in blocks}) <= MAX_RANGES
        ):
            return sorted(_KeyRange(db_id, *bounds) for db_id, _, *bounds in blocks)
    return None


def _range_predicate_sql(
    ranges: Sequence[_KeyRange], key: str, since: str | None
) -> str:
    """Build SQL matching the sorted ``ranges``, nested as a binary search to limit comparisons."""
    if len(ranges) == 1:
        in_range = f"{quote_identifier(key)} >= {ranges[0].low}L AND {quote_identifier(key)} <= {ranges[0].high}L"
        return (
            f"{in_range} AND {quote_identifier(since)} >= {ranges[0].since}L"
            if since
            else in_range
        )
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    lower_sql, upper_sql = (
        _range_predicate_sql(half, key, since) for half in (lower, upper)
    )
    if len(ranges) <= 8:
        return f"({lower_sql}) OR ({upper_sql})"
    pivot = f"{upper[0].low}L"
    return f"{quote_identifier(key)} < {pivot} AND ({lower_sql}) OR {quote_identifier(key)} >= {pivot} AND ({upper_sql})"
