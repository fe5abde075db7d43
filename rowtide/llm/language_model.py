"""An n-gram language model over a whole corpus, stored as a sharded Elias-Fano trie.

The model keeps every n-gram in its training data and uses interpolated absolute discounting (Ney
et al., 1994), backing off to a unigram model with add-0.5 smoothing. It grows with the corpus, so
it is never broadcast. Each block of documents sends lookup requests for its distinct n-grams to
the shards that store them, and receives a few bytes per n-gram in response.
"""

from dataclasses import asdict, dataclass, replace
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowtide.files import Location
from rowtide.llm.arrays import (
    unique_columns,
    lengths_to_offsets,
    positions_in_sequence,
    run_start_mask,
    splitmix64,
)
from rowtide.llm.packing import BlockCodec
from rowtide.llm.split_contexts import SplitContexts
from rowtide.llm.storage import new_folder
from rowtide.llm.tasks import Batches, chunk_slices, map_batches
from rowtide.llm.trie import CODEBOOK, Trie, write_trie
from rowtide.llm.word_blocks import (
    Block,
    build_vocabulary,
    tokenize_into_blocks,
    encode_blocks,
    materialise_blocks,
)
from rowtide.workspace import create_scratch_dir, scratch_scope, eager_shuffle_cleanup

SHARD_TOKENS = 2**20

_PACKED_BYTES_PER_STEP = 2**17
_MANIFEST = "model.json"
_REQUEST_SCHEMA = "block long, shard long, size long, content binary"
_RESPONSE_SCHEMA = "asker long, shard long, size long, content binary"
_SCORE_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class NgramModel:
    """A model stored in ``folder``, trained on ``tokens`` tokens with vocabulary size ``words``."""

    folder: str
    order: int
    discount: float
    tokens: int
    words: int
    shards: int
    split: SplitContexts

    @classmethod
    def train(
        cls, docs: DataFrame, folder: str, order: int = 3, discount: float = 0.9
    ) -> "NgramModel":
        """Train on all of ``docs``, and save the model to a new ``folder``."""
        with eager_shuffle_cleanup(docs.sparkSession), scratch_scope():
            return _train(docs, lit(True), folder, order, discount)[0]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "NgramModel":
        location = Location(spark, folder)
        manifest = (location / _MANIFEST).read_json()
        split = SplitContexts(**manifest["split"])
        return cls(**manifest | {"folder": location.qualified(), "split": split})

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Text is split on ASCII whitespace, A-Z is lower-cased, and one end token is appended. A null
        or empty text has only the end token. ``score`` is the log10 probability of the text, and
        ``base_score`` is the same under the unigram model. All out-of-vocabulary words map to one
        token. A model trained on no data gives every text a probability of 1.
        """
        spark = docs.sparkSession
        path = f"{create_scratch_dir(spark, 'scores')}/rows"
        with eager_shuffle_cleanup(spark), scratch_scope():
            scratch_dir = create_scratch_dir(spark, "blocks")
            blocks = materialise_blocks(
                tokenize_into_blocks(docs, lit(False)), f"{scratch_dir}/words"
            )
            encoded = encode_blocks(
                blocks, _read_vocabulary(spark, self.folder), self.words
            )
            return self._score(
                materialise_blocks(encoded, f"{scratch_dir}/ids"), path
            ).drop("learned")

    def _build(self, blocks: DataFrame) -> "NgramModel":
        """Write every shard, and then the manifest."""
        spark = blocks.sparkSession
        payloads = map_batches(blocks, partial(self._parcels, True), _REQUEST_SCHEMA)
        successor_counts = (
            spark.range(self.shards)
            .groupBy("id")
            .cogroup(payloads.groupBy("shard"))
            .applyInArrow(
                lambda shard, rows: self._write_shard(shard, rows),
                "number long, n long",
            )
        )
        model = replace(
            self, split=self.split.with_backoffs(successor_counts, self.discount)
        )
        (Location(spark, self.folder) / _MANIFEST).create_json(asdict(model))
        return model

    def _score(self, blocks: DataFrame, path: str) -> DataFrame:
        # Requests are handled independently, so a hot shard can be split across tasks.
        requests = map_batches(blocks, partial(self._parcels, False), _REQUEST_SCHEMA)
        requests_by_shard = requests.hint("rebalance", "shard").sortWithinPartitions(
            "shard"
        )
        responses = map_batches(requests_by_shard, self._answer, _RESPONSE_SCHEMA)
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("asker"))
        scores = cogrouped.applyInArrow(
            lambda block, rows: self._add_up(block, rows), _SCORE_SCHEMA
        )
        scores.write.parquet(path)
        return blocks.sparkSession.read.schema(_SCORE_SCHEMA).parquet(path)

    def _parcels(self, counted: bool, batches: Batches) -> Batches:
        """Pack each block's distinct n-grams by shard, appending a row of counts if ``counted``."""
        for block in Block.each_in(batches):
            ngrams, shard_ids, inverse = self._route(block)
            if counted:
                ngrams = np.vstack([ngrams, np.bincount(inverse).astype(np.uint32)])
            starts = np.flatnonzero(run_start_mask(shard_ids))
            payloads = self._gram_parcels(counted).cut(
                ngrams, np.diff(starts, append=len(shard_ids))
            )
            block_ids = np.full(len(starts), block.number)
            target_shards = shard_ids[starts].astype(np.int64)
            yield pa.record_batch(
                {"block": block_ids, "shard": target_shards, **payloads}
            )

    def _route(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's distinct n-grams, their shard ids and each token's n-gram index.

        The n-grams are sorted by shard, and then within each shard.
        """
        ngrams = block.windows(self.order, block.ids)
        shard_ids, *hashes = block.windows(
            self.order, splitmix64(block.ids).astype(np.uint32)
        )
        for next_word_hashes, context_ids in zip(
            hashes, self.split.numbers(ngrams[:-1])
        ):
            shard_ids += next_word_hashes * (context_ids >= 0)
        shard_ids %= self.shards
        unique_indices, inverse = unique_columns(
            [shard_ids, *block.windows(self.order)]
        )
        return ngrams.take(unique_indices, axis=1), shard_ids[unique_indices], inverse

    def _write_shard(self, shard: pa.Table, payloads: pa.Table) -> pa.Table:
        ngram_counts = self._gram_parcels(counted=True).join(payloads)
        unique_indices, inverse = unique_columns(ngram_counts[:-1])
        ngrams = ngram_counts[:-1].take(unique_indices, axis=1)
        counts = np.bincount(inverse, ngram_counts[-1])
        split_args = self.split.numbers(ngrams[:-1]), np.array(self.split.counts)
        path = self._shard_path(shard["id"][0].as_py())
        successor_counts = write_trie(path, ngrams, counts, self.discount, *split_args)
        return pa.table(
            {
                "number": np.flatnonzero(successor_counts),
                "n": successor_counts[successor_counts > 0],
            }
        )

    def _answer(self, batches: Batches) -> Batches:
        open_trie = lru_cache(maxsize=1)(
            lambda shard_id: Trie(self._shard_path(shard_id))
        )
        for batch in batches:
            starts = np.flatnonzero(run_start_mask(batch["shard"].to_numpy())).tolist()
            starts += [
                chunk.start
                for chunk in chunk_slices(batch["content"], _PACKED_BYTES_PER_STEP)
            ]
            for start, end in pairwise(sorted({*starts, len(batch)})):
                requests = batch[start:end]
                ngrams = self._gram_parcels(counted=False).join(requests)
                codes = open_trie(requests["shard"][0].as_py()).look_up(ngrams)
                payloads = self._code_parcels().cut(codes, requests["size"].to_numpy())
                yield pa.record_batch(
                    {"asker": requests["block"], "shard": requests["shard"], **payloads}
                )

    def _add_up(self, blocks: pa.Table, responses: pa.Table) -> pa.Table:
        (block,) = Block.each_in([blocks])
        ngrams, _, inverse = self._route(block)
        ngram_codes = self._code_parcels().join(responses.sort_by("shard"))
        for backoffs, context_ids in zip(
            ngram_codes[::2], self.split.numbers(ngrams[:-1])
        ):
            backoffs[context_ids >= 0] = np.array(self.split.backoffs)[
                context_ids[context_ids >= 0]
            ]
        token_codes = ngram_codes.take(inverse, axis=1)

        counts = block.counts.take(block.tokens)
        starts = lengths_to_offsets(block.lengths)[:-1]
        prob = unigram_prob = (counts + 0.5) / (self.tokens + 0.5 * (self.words + 1))
        positions = positions_in_sequence(block.lengths)
        for lag, level in enumerate(np.vsplit(token_codes, self.order - 1)):
            # The window containing a token's longer context starts ``lag`` tokens earlier.
            backoff, discounted_prob = CODEBOOK.take(np.roll(level, lag, axis=1))
            prob = np.where(positions >= lag, discounted_prob + backoff * prob, prob)
        return pa.table(
            {
                "doc_id": blocks["doc_ids"][0].values,
                "learned": np.full(len(starts), blocks["learn"][0].as_py()),
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(np.log10(unigram_prob), starts),
                "score": np.add.reduceat(np.log10(prob.clip(max=1)), starts),
            }
        )

    def _gram_parcels(self, counted: bool) -> BlockCodec:
        dtype = np.dtype(np.uint32 if self.words < 2**32 else np.uint64)
        return BlockCodec(self.order + counted, dtype, rising=True)

    def _code_parcels(self) -> BlockCodec:
        return BlockCodec(2 * (self.order - 1), np.dtype(np.uint8))

    def _shard_path(self, shard_id: int) -> str:
        return f"{self.folder}/shards/{shard_id:06d}.arrow"


def train_and_score(
    docs: DataFrame,
    is_train: Column,
    folder: str,
    order: int = 3,
    discount: float = 0.9,
) -> tuple[NgramModel, DataFrame]:
    """Train on the rows where ``is_train`` is true and score all rows, reading the texts only once.

    The scores match :meth:`NgramModel.score`, with an extra ``learned`` column.
    """
    path = f"{create_scratch_dir(docs.sparkSession, 'scores')}/rows"
    with eager_shuffle_cleanup(docs.sparkSession), scratch_scope():
        model, blocks = _train(docs, is_train, folder, order, discount)
        return model, model._score(blocks, path)


def _train(
    docs: DataFrame, is_train: Column, folder: str, order: int, discount: float
) -> tuple[NgramModel, DataFrame]:
    """Train a model, and return it with all documents encoded as blocks of word ids."""
    if order < 2 or not 0 < discount < 1:
        raise ValueError("order must be at least 2, and discount between 0 and 1")
    spark = docs.sparkSession
    folder = new_folder(spark, folder)
    path = f"{create_scratch_dir(spark, 'blocks')}/ids"
    with scratch_scope():
        blocks = materialise_blocks(
            tokenize_into_blocks(docs, is_train),
            f"{create_scratch_dir(spark, 'blocks')}/words",
        )
        build_vocabulary(blocks).write.parquet(
            f"{folder}/vocabulary", compression="zstd"
        )
        vocabulary = _read_vocabulary(spark, folder)
        vocab_size, num_tokens = vocabulary.selectExpr(
            "count(*)", "nvl(sum(count), 0)"
        ).first()
        encoded = materialise_blocks(
            encode_blocks(blocks, vocabulary, vocab_size), path
        )
    num_shards = max(
        num_tokens // SHARD_TOKENS + 1, spark.sparkContext.defaultParallelism
    )
    split = SplitContexts.find(
        encoded.where("learn"), order, num_tokens, vocab_size, num_shards
    )
    model = NgramModel(
        folder, order, discount, num_tokens, vocab_size, num_shards, split
    )
    return model._build(encoded.where("learn")), encoded


def _read_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("word binary, count long, id long").parquet(
        f"{folder}/vocabulary"
    )
