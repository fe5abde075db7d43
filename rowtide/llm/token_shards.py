"""ORC storage for token ids, sorted by document and indexed for selective reads.

Each file in ``<folder>/ids`` is a shard covering one ``doc_id`` range. ORC stores it with integer
run-length encoding, in stripes that Spark reads in parallel. Every stripe has a row index and a
Bloom filter on ``doc_id``, so filters on that column prune files, stripes and row groups using
metadata alone. ``<folder>/starts`` is written last and holds each shard's global token offset.
"""

import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from rowtide.llm.tasks import (
    Batches,
    chunk_slices,
    map_batches,
    ship_package,
    sanitise_text,
)
from rowtide.llm.tokenizing import Encoder
from rowtide.operators.sizes import MIB

SCHEMA = "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"

MAX_SHARDS = 2**20
"""Maximum shard count, which bounds the broadcast table of offsets. Beyond it, shards get larger."""

_TEXT_BYTES_PER_SHARD = 128 * MIB
_TEXT_BYTES_PER_STEP = 4 * MIB


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings that control how finely files can be split and pruned."""

    stripe_bytes: int = 16 * MIB
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, str | int | float]:
        return {
            "compression": "zstd",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each text, append ``end_id``, and write to a new ``folder`` sorted by ``doc_id``.

    ``tokenizer_file`` is read only on the driver. The default is one shard per 128 MiB of text,
    and at least one per core. A null or empty text produces only ``end_id``. Null document ids sort
    first, and rows with duplicate ids are all written, ordered by text hash.
    """
    sc = docs.sparkSession.sparkContext
    if shards is None:
        text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        shards = max(text_bytes // _TEXT_BYTES_PER_SHARD + 1, sc.defaultParallelism)
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        docs.select(col("doc_id").cast("long"), sanitise_text("text").alias("text"))
        .repartitionByRange(min(shards, MAX_SHARDS), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    encoded = map_batches(
        sorted_docs, partial(_encode_shard, tokenizer_broadcast, end_id), SCHEMA
    )
    encoded.write.options(**layout.options()).orc(f"{folder}/ids")

    stored = docs.sparkSession.read.schema(SCHEMA).orc(f"{folder}/ids")
    shard_sizes = stored.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{folder}/starts"
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. Filters on ``doc_id`` are pushed down to ORC.
    """
    tokens_df = spark.read.schema(SCHEMA).orc(f"{folder}/ids")
    starts_df = spark.read.schema("shard int, shard_start long").orc(f"{folder}/starts")
    return tokens_df.join(broadcast(starts_df), "shard").selectExpr(
        "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
    )


def ids_checksum(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of a list of ids encoded as little-endian 32-bit integers."""
    ship_package(SparkSession.active())
    return arrow_udf(_compute_checksums, "long")(ids)


def _compute_checksums(ids: pa.Array) -> pa.Array:
    values = ids.values.to_numpy().astype("<i4", copy=False)
    offsets = ids.offsets.to_pylist()
    return pa.array(
        [crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64()
    )


def _encode_shard(definition: Broadcast, end_id: int, batches: Batches) -> Batches:
    # Disable tokenizer parallelism because Spark allocates only one core to this task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(definition.value)
        for chunk in chunk_slices(batch["text"], _TEXT_BYTES_PER_STEP):
            ids, offsets = encoder.encode(batch["text"][chunk])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "shard": np.full(len(offsets) - 1, shard, np.int32),
                    "shard_offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(offsets, ids),
                }
            )
            tokens_written += len(ids)
