"""Helpers for keying, splitting and repartitioning the rows of a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, isnull, lit, struct, xxhash64

from rowtide.operators.sizes import MIB, estimated_bytes
from rowtide.operators.skew import spread

_SMALL_CORPUS_BYTES = 24 * MIB


def row_key() -> Column:
    """Build a composite key from the id and text hash, since ids may be null or duplicated.

    The key is never null, so it is safe as a join key. It sorts by id with null ids last.
    """
    key = struct(isnull("doc_id"), "doc_id", xxhash64(coalesce("text", lit(""))))
    return key.cast("struct<anonymous boolean, doc_id long, text_hash long>")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document's id hashes to ``fold`` in a stable split. Null ids never match."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a corpus of about one row group across all cores. Larger ones aren't shuffled."""
    return (
        spread(docs, by="doc_id")
        if estimated_bytes(docs) <= _SMALL_CORPUS_BYTES
        else docs
    )
