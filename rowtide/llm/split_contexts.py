"""Skew handling for language model contexts that are too frequent to fit in one shard.

N-grams are sharded by their first word. If that word is split, the shard key also includes the
second word; if that pair is split, it also includes the third, and so on. Each shard then sees only
some continuations of a split context, so its count and back-off weight are stored separately and
replicated to every task.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from rowtide.llm.tasks import Batches, map_batches
from rowtide.llm.trie import quantise
from rowtide.llm.word_blocks import Block

MAX_SPLIT_CONTEXTS = 2**20
"""Maximum split contexts per length. Any beyond this cap hold under a millionth of the data each."""

_WORDS_PER_SHARD = 64
_SAMPLES_PER_SHARD = 512
_MIN_SAMPLES_TO_SPLIT = 16


@dataclass(frozen=True)
class SplitContexts:
    """An index of the contexts that are split across shards.

    Word ids below ``words`` are split and serve as their own context ids. The ``longer`` contexts
    take the subsequent ids, each stored as the key ``prefix_context_id * words + last_word_id``.
    """

    words: int
    longer: list[int] = field(default_factory=list)
    counts: list[int] = field(default_factory=list)
    backoffs: list[int] = field(default_factory=list)

    @classmethod
    def find(
        cls, blocks: DataFrame, order: int, tokens: int, words: int, shards: int
    ) -> "SplitContexts":
        """Select frequent contexts from a sample, then count them exactly.

        Sampling affects only load balancing.
        """
        split = cls(min(words, _WORDS_PER_SHARD * shards, MAX_SPLIT_CONTEXTS))
        sample_rate = min(_SAMPLES_PER_SHARD * shards / max(tokens, 1), 1)
        for length in range(2, order):
            sample = map_batches(
                blocks, partial(split._draw, length, sample_rate), "key long"
            )
            frequent = (
                sample.groupBy("key")
                .count()
                .where(col("count") >= _MIN_SAMPLES_TO_SPLIT)
            )
            keys = (
                frequent.orderBy(desc("count"), "key")
                .limit(MAX_SPLIT_CONTEXTS)
                .toArrow()["key"]
            )
            split = replace(split, longer=split.longer + sorted(keys.to_pylist()))
        partial_counts = map_batches(
            blocks, partial(split._count, order - 1), "number long, n long"
        )
        return replace(split, counts=split._totals(partial_counts).tolist())

    def numbers(self, contexts: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the context id of every prefix of each column, or -1 if it is not split."""
        context_ids = [
            np.where(contexts[0] < self.words, contexts[0].astype(np.int64), -1)
        ]
        sorted_keys = np.array([*self.longer, np.iinfo(np.int64).max])
        for ids in contexts[1:]:
            indices, keys = self._extend(context_ids[-1], ids)
            pos = np.searchsorted(sorted_keys, keys)
            context_ids.append(np.full(len(ids), -1))
            context_ids[-1][indices] = np.where(
                sorted_keys[pos] == keys, self.words + pos, -1
            )
        return context_ids

    def with_backoffs(
        self, successor_counts: DataFrame, discount: float
    ) -> "SplitContexts":
        """Return a copy with back-off weights computed from per-shard successor counts.

        ``n`` counts the distinct words that follow a context without forming a longer split one.
        """
        parents = np.array(self.longer, np.int64) // max(self.words, 1)
        distinct = self._totals(successor_counts) + np.bincount(
            parents, minlength=len(self.counts)
        )
        return replace(
            self, backoffs=quantise(discount * distinct / self.counts).tolist()
        )

    def _extend(
        self, context_ids: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices where a split word follows a split context, and each pair's key."""
        indices = np.flatnonzero((context_ids >= 0) & (ids < self.words))
        return indices, context_ids[indices] * self.words + ids[indices].astype(
            np.int64
        )

    def _draw(self, length: int, sample_rate: float, batches: Batches) -> Batches:
        for block in Block.each_in(batches):
            rng = np.random.default_rng(block.number)
            size = len(block.tokens)
            sample_indices = rng.choice(
                size, rng.binomial(size, sample_rate), replace=False
            )
            *prefix, last = block.ids[block.windows(length)[:, sample_indices]]
            yield pa.record_batch(
                {"key": self._extend(self.numbers(prefix)[-1], last)[1]}
            )

    def _count(self, length: int, batches: Batches) -> Batches:
        totals = np.zeros(self.words + len(self.longer), np.int64)
        for block in Block.each_in(batches):
            for context_ids in self.numbers(block.windows(length, block.ids)):
                totals += np.bincount(context_ids + 1, minlength=len(totals) + 1)[1:]
        yield pa.record_batch(
            {"number": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    def _totals(self, partial_counts: DataFrame) -> np.ndarray:
        sums = partial_counts.groupBy("number").agg(F.sum("n").alias("n")).toArrow()
        totals = np.zeros(self.words + len(self.longer), np.int64)
        totals[sums["number"].to_numpy()] = sums["n"]
        return totals
