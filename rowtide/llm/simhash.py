"""Near-duplicate document detection using SimHash (Charikar, 2002) over word shingles."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    row_number,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from rowtide.functions.sql import quote_identifier
from rowtide.llm.gray_index import GrayIndex
from rowtide.llm.rows import row_key, unique_column_name
from rowtide.llm.tasks import map_texts
from rowtide.operators.graph import connected_components
from rowtide.operators.skew import lookup_join
from rowtide.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_SHINGLES_PER_STEP = 2**15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), "long", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the
    smallest id in the connected component, and is null only if all of its ids are null. Null and
    empty texts are linked like any others.
    """
    hashed = materialize(_fingerprint_documents(docs, shingle_words))
    return lookup_join(
        hashed, _find_group_representatives(hashed, max_distance), ["fingerprint"]
    ).select(
        "document.doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each of the :func:`near_duplicate_groups`.

    Ties are broken by text hash, then by the other columns serialised as JSON. The result is
    deterministic regardless of partitioning and task retries.
    """
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "place")
    groups = _find_group_representatives(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    representatives = groups.where("first = leader").select(
        col("leader").alias(key_col)
    )
    tiebreaker = to_json(struct(*map(quote_identifier, docs.drop("text").columns)))
    # Spark also applies the row number filter before the shuffle, so duplicates are dropped early.
    deduplicated = (
        docs.withColumn(key_col, row_key())
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
        )
        .where(col(rank_col) == 1)
    )
    return deduplicated.join(representatives, key_col, "semi").drop(key_col, rank_col)


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return docs.select(row_key(), simhash("text", shingle_words)).toDF(
        "document", "fingerprint"
    )


def _find_group_representatives(hashed: DataFrame, max_distance: int) -> DataFrame:
    """Return the smallest document key of each fingerprint (``first``) and its group (``leader``).

    Exact duplicates are aggregated before the first shuffle, so they do not cause skew.
    """
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    components = connected_components(GrayIndex(max_distance).links(distinct))
    linked = materialize(
        distinct.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    min_keys = linked.groupBy("component").agg(F.min("first").alias("leader"))
    representatives = lookup_join(linked, min_keys, ["component"]).select(
        "fingerprint", "leader"
    )
    all_fingerprints = distinct.join(representatives, "fingerprint", "left")
    return all_fingerprints.withColumn("leader", coalesce("leader", "first"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    packed = b"".join(_fingerprint(text, shingle_words) for text in encoded)
    return pa.array(np.frombuffer(packed, np.int64))


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()
