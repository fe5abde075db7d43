"""Encode a corpus as blocks of word ids, joining the vocabulary instead of broadcasting it.

A block is a single row holding a few MiB of whole documents. Tokens are dictionary-encoded per
block, so a frequent word is joined to the vocabulary once per block, not once per occurrence.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    posexplode,
    size,
    spark_partition_id,
)

from rowtide.llm.packing import pack_matrix, pack_delta, unpack_matrix, unpack_delta
from rowtide.llm.tasks import Batches, chunk_slices, map_batches, sanitise_text
from rowtide.operators.sizes import MIB
from rowtide.workspace import materialize

END = ""
"""End-of-text token. It cannot collide with a word, since words are never empty."""

BLOCK_BYTES = 8 * MIB

_HASHED_WORDS_PER_TASK = 2**19
_TEXT_SCHEMA = "learn boolean, doc_ids array<long>, lengths array<long>, tokens binary"
_BLOCK_SCHEMA = f"{_TEXT_SCHEMA}, words array<binary>, uses array<long>"
_ENCODED_BLOCK_SCHEMA = f"block long, {_TEXT_SCHEMA}, lexicon binary"

# Rows are megabytes each, so Parquet must check the row group size starting from the first row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * MIB,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}


class Block(NamedTuple):
    """An encoded block: the token count of each text, the tokens, and their lexicon."""

    number: int
    lengths: np.ndarray
    tokens: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def each_in(cls, batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator["Block"]:
        for batch in batches:
            columns = batch.select(["block", "lengths", "tokens", "lexicon"]).columns
            for block_id, lengths, tokens, lexicon in zip(*columns):
                unpacked = *unpack_matrix(tokens.as_py()), *unpack_delta(
                    lexicon.as_py()
                )
                yield cls(block_id.as_py(), lengths.values.to_numpy(), *unpacked)

    def windows(self, length: int, token_map: np.ndarray | None = None) -> np.ndarray:
        """Return sliding windows, one column per token, each starting at the preceding token.

        Tokens are mapped through ``token_map`` if given. The end token also precedes the first
        word of each text and pads its trailing windows.
        """
        values = self.tokens if token_map is None else token_map.take(self.tokens)
        ngrams = np.empty((length, len(values)), values.dtype)
        end_indices = np.cumsum(self.lengths) - 1
        ngrams[0, 0], ngrams[0, 1:], ngrams[1:2] = values[-1], values[:-1], values
        for row in range(2, length):
            ngrams[row, :-1] = ngrams[row - 1, 1:]
            ngrams[row, end_indices] = values[-1]
        return ngrams


def tokenize_into_blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Lowercase A-Z and split texts on ASCII whitespace. Each block has one ``learn`` value."""
    texts = docs.select(
        col("doc_id").cast("long"), sanitise_text("text"), is_training.eqNullSafe(True)
    )
    blocks = map_batches(
        texts.toDF("doc_id", "text", "learn"), _tokenize_batches, _BLOCK_SCHEMA
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def materialise_blocks(blocks: DataFrame, path: str) -> DataFrame:
    blocks.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(path)
    return blocks.sparkSession.read.schema(blocks.schema).parquet(path)


def build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return each ``word`` in the training blocks with its ``count`` and frequency rank ``id``."""
    word_counts = materialize(
        blocks.where("learn")
        .selectExpr("inline(arrays_zip(words, uses)) AS (word, uses)")
        .groupBy("word")
        .agg(F.sum("uses").alias("count"))
    )
    ranked = materialize(
        word_counts.orderBy(desc("count"), "word").withColumns(
            {"part": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    partition_stats = ranked.groupBy("part").agg(
        count("*").alias("size"), F.min("place").alias("first")
    )
    preceding_count = F.sum("size").over(Window.orderBy("part")) - col("size")
    offsets = partition_stats.select(
        "part", (preceding_count - col("first")).alias("shift")
    )
    with_offsets = ranked.join(broadcast(offsets), "part")
    return with_offsets.selectExpr("word", "count", "place + shift AS id")


def encode_blocks(
    blocks: DataFrame, vocabulary: DataFrame, vocab_size: int
) -> DataFrame:
    """Replace each block's words with a ``lexicon`` of their ids and counts in ``vocabulary``.

    The lexicon is sorted by id, so token order matches id order. Its last entry represents
    out-of-vocabulary words and has the id ``vocab_size``.
    """
    block_words = blocks.select("block", posexplode("words").alias("slot", "word"))
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if vocab_size <= num_partitions * _HASHED_WORDS_PER_TASK:
        vocabulary = vocabulary.hint("shuffle_hash")
    matched_words = block_words.join(vocabulary, "word").selectExpr(
        "block AS owner", "slot", "id", "count"
    )

    def encode_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        local_indices, *ids_and_counts = (
            entries[name].to_numpy() for name in ("slot", "id", "count")
        )
        id_order = np.argsort(ids_and_counts[0])
        token_map = np.full(
            block["distinct_words"][0].as_py(), len(id_order), np.uint32
        )
        token_map[local_indices[id_order]] = np.arange(len(id_order))
        tokens = pack_matrix(token_map[unpack_matrix(block["tokens"][0].as_py())])
        lexicon = pack_delta(
            np.column_stack([np.stack(ids_and_counts)[:, id_order], [vocab_size, 0]])
        )
        metadata = block.drop(["distinct_words", "tokens"])
        return metadata.append_column("tokens", [[tokens]]).append_column(
            "lexicon", [[lexicon]]
        )

    texts = blocks.withColumn("distinct_words", size("uses")).drop("words", "uses")
    return (
        texts.groupBy("block")
        .cogroup(matched_words.groupBy("owner"))
        .applyInArrow(encode_block, _ENCODED_BLOCK_SCHEMA)
    )


def _tokenize_batches(batches: Batches) -> Batches:
    for batch in batches:
        for is_training in (True, False):
            docs = batch.filter(pc.equal(batch["learn"], is_training))
            for row_slice in chunk_slices(docs["text"], BLOCK_BYTES):
                tokens, lengths = _tokenize_texts(docs["text"][row_slice])
                local_indices = tokens.indices.to_numpy()
                yield pa.record_batch(
                    {
                        "learn": [is_training],
                        "doc_ids": _as_single_list(docs["doc_id"][row_slice]),
                        "lengths": _as_single_list(lengths),
                        "tokens": [pack_matrix(local_indices[None])],
                        "words": _as_single_list(tokens.dictionary.cast(pa.binary())),
                        "uses": _as_single_list(np.bincount(local_indices)),
                    }
                )


def _tokenize_texts(texts: pa.Array) -> tuple[pa.DictionaryArray, pa.Array]:
    """Return the flattened tokens, with ``END`` after each text, and the token count per text."""
    # Trailing whitespace or an empty text yields one empty string on splitting, which is END.
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), END, " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    return tokens.flatten().dictionary_encode(), tokens.value_lengths().cast(pa.int64())


def _as_single_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
