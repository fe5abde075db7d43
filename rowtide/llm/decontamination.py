"""Detect benchmark items that have leaked into a corpus, either verbatim or paraphrased.

Every document passage is compared with the benchmark passages by cosine similarity in a latent
semantic space, and its word n-grams are looked up in an index of the benchmark. If a passage is
similar or shares an n-gram, its surrounding words are verified against the full item using the IDF
weight of their shared terms, their longest common subsequence, and the presence of the answer.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from rowtide.llm.arrays import (
    lengths_to_offsets,
    sequence_indices,
    positions_in_sequence,
    run_start_mask,
    steps,
)
from rowtide.llm.latent import (
    PASSAGE_WORDS,
    LatentSpace,
    Passages,
    passages,
    hashes_to_terms,
)
from rowtide.llm.quotes import NgramIndex
from rowtide.llm.rows import row_key
from rowtide.llm.tasks import map_texts, sanitise_text
from rowtide.llm.text import Words, code_points, words
from rowtide.operators.sizes import MIB
from rowtide.workspace import materialize

BLOCK_BYTES = 8 * MIB
"""Approximate text size of each broadcast benchmark block. The corpus is scanned once per block."""

_QUERIES_PER_STEP = 64
_NGRAM_MATCHES_PER_STEP = 2**12
_LOOKUPS_PER_STEP = 2**18
_ROUNDING_TOLERANCE = 1e-3
_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for classifying a document span as a leak of a benchmark item.

    A span is a candidate if its similarity is at least ``min_cosine``. It is a leak if it contains
    ``min_overlap`` of the item's words in order, or ``min_paraphrase_overlap`` of them together
    with ``min_answer_overlap`` of the answer's words. Common words can align by chance, so the
    shared words must also account for ``min_paraphrase_overlap`` of the item's weight and at least
    ``min_weight``. The weight of a set of words is their summed IDF: the negative log probability
    that a passage contains all of them.

    A span that contains the whole item or ``min_run`` consecutive words of it verbatim is a leak
    regardless of word frequency or cosine similarity. Items shorter than ``min_words`` never match,
    because they could occur in any text.
    """

    min_cosine: float = 0.4
    min_overlap: float = 0.6
    min_paraphrase_overlap: float = 0.4
    min_answer_overlap: float = 0.8
    min_weight: float = 16.0
    min_run: int = 13
    min_words: int = 5


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    space: LatentSpace | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and an array of ``leaks``.

    Each leak has the ``item_id``, the ``start`` and ``end`` code point offsets of the retrieved
    span, its ``cosine`` similarity, its ``overlap`` with the item, and ``has_answer``. Case and
    punctuation are ignored.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. If an item has no answer, the
    last quarter of its words is used instead. Null and empty texts never match.

    Pass a fitted ``space`` to control its rank or to reuse it on other documents.
    """
    block_dfs = [
        materialize(docs.select(row_key().alias("document"), leaks.alias("leaks")))
        for leaks in _build_leak_columns(docs, benchmark, thresholds, space)
    ]
    leaks_df = (
        reduce(DataFrame.union, block_dfs)
        .select("document", explode("leaks").alias("leak"))
        .groupBy("document")
        .agg(sort_array(collect_set("leak")).alias("leaks"))
    )
    joined_df = block_dfs[0].select("document").join(leaks_df, "document", "left")
    return joined_df.selectExpr(
        "document.doc_id",
        "leaks IS NOT NULL AS contaminated",
        "nvl(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    space: LatentSpace | None = None,
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` would flag, preserving all columns."""
    clean_df = docs
    for block_idx, leaks in enumerate(
        _build_leak_columns(docs, benchmark, thresholds, space)
    ):
        clean_df = (materialize(clean_df) if block_idx else clean_df).where(
            size(leaks) == 0
        )
    return clean_df


def lcs_length(reference: Sequence[int], candidate: Sequence[int]) -> int:
    """Return the longest common subsequence length (bit-parallel; Crochemore et al., 2001)."""
    match_masks = defaultdict(int)
    for position, word in enumerate(reference):
        match_masks[word] |= 1 << position
    row = full_mask = (1 << len(reference)) - 1
    for matches in filter(None, map(match_masks.get, candidate)):
        row = ((row + (row & matches)) | (row & ~matches)) & full_mask
    return len(reference) - row.bit_count()


def _build_leak_columns(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds,
    space: LatentSpace | None,
) -> Iterator[Column]:
    """Yield one column per benchmark block, listing that block's leaks in each document."""
    space = space or LatentSpace.fit(docs, benchmark)
    for items in _iter_benchmark_blocks(benchmark):
        searcher = docs.sparkSession.sparkContext.broadcast(
            _LeakSearcher(space, items, thresholds)
        )
        yield map_texts(
            partial(_search_texts, searcher),
            from_arrow_type(pa.list_(_LEAK_TYPE)),
            "text",
        )


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    answer = col("answer").cast("string") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        col("item_id").cast("long"), sanitise_text("text"), sanitise_text(answer)
    )
    items = materialize(items.toDF("item_id", "text", "answer").distinct())
    num_bytes = items.agg(
        F.sum(octet_length("text") + octet_length("answer") + 64)
    ).first()[0]
    num_blocks = (num_bytes or 0) // BLOCK_BYTES + 1
    for block_idx in range(num_blocks):
        yield items.where(
            pmod(xxhash64(*items.columns), num_blocks) == block_idx
        ).toArrow()


def _search_texts(searcher: Broadcast, texts: pa.Array) -> pa.Array:
    return searcher.value.search(texts)


class _Hits(NamedTuple):
    """Word spans from ``first`` to ``end``, each a candidate match for a benchmark item."""

    text: np.ndarray
    item: np.ndarray
    first: np.ndarray
    end: np.ndarray
    cosine: np.ndarray

    def merged(self, item_lengths: np.ndarray) -> "_Hits":
        """Merge adjacent or overlapping spans for the same text and item, up to the item's length.

        The limit is needed because a much longer span could contain any item's words in order.
        """
        order = np.lexsort((self.first, self.item))
        text, item, first, end, cosine = (column[order] for column in self)
        is_run_start = (
            run_start_mask(text) | run_start_mask(item) | (first > np.roll(end, 1))
        )
        offset_in_run = first - first[is_run_start][np.cumsum(is_run_start) - 1]
        chunk_idx = offset_in_run // np.maximum(item_lengths[item], PASSAGE_WORDS)
        group_starts = np.flatnonzero(is_run_start | run_start_mask(chunk_idx))
        maxima = (np.maximum.reduceat(column, group_starts) for column in (end, cosine))
        return _Hits(
            text[group_starts], item[group_starts], first[group_starts], *maxima
        )


class _QueryPassages(NamedTuple):
    """Embedded benchmark passages with their unit vectors, norms and similarity thresholds."""

    item: np.ndarray
    unit: np.ndarray
    norm: np.ndarray
    limit: np.ndarray

    def cosines(
        self, queries: np.ndarray, projections: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute cosine similarities from the vectors' ``projections`` onto the given queries.

        A passage with a near-zero embedding has an unreliable direction, so its norm is clamped to
        at least the query's norm.
        """
        return projections / np.maximum(lengths, self.norm[queries])

    def near(
        self, vectors: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield vector indices, query indices and cosines for all pairs that meet the threshold.

        A projection cannot exceed the vector's norm, so short vectors skip the dot product.
        """
        vector_order = np.argsort(lengths)
        min_projection = self.limit * self.norm
        vectors = vectors[vector_order]
        lengths = lengths[vector_order]
        query_order = np.argsort(min_projection)
        for batch in steps(len(query_order), _QUERIES_PER_STEP):
            batch_queries = query_order[batch]
            first = np.searchsorted(
                lengths, min_projection[batch_queries[0]] - _ROUNDING_TOLERANCE
            )
            projections = vectors[first:] @ self.unit[batch_queries].T
            rows, columns = np.divmod(
                np.flatnonzero(projections >= min_projection[batch_queries]),
                len(batch_queries),
            )
            queries = batch_queries[columns]
            cosines = self.cosines(
                queries, projections[rows, columns], lengths[first + rows]
            )
            is_similar = cosines >= self.limit[queries]
            yield vector_order[first + rows[is_similar]], queries[is_similar], cosines[
                is_similar
            ]


class _LeakSearcher:
    """A search index for finding one block of benchmark items in document texts."""

    def __init__(self, space: LatentSpace, items: pa.Table, thresholds: LeakThresholds):
        self._space = space
        self._rules = thresholds
        self._ids = items["item_id"].to_pylist()
        questions, answers = (
            words(*code_points(items[name])) for name in ("text", "answer")
        )
        self._words, self._answers = (
            np.split(tokens.hashes, lengths_to_offsets(tokens.per_text)[1:-1])
            for tokens in (questions, answers)
        )
        self._reach = questions.per_text + answers.per_text
        item_term_keys = (
            sequence_indices(tokens.per_text) << 32 | hashes_to_terms(tokens.hashes)
            for tokens in (questions, answers)
        )
        item_indices, self._terms = np.divmod(np.union1d(*item_term_keys), 2**32)
        self._term_offsets = np.searchsorted(item_indices, np.arange(len(items) + 1))
        self._reworded_weight, ngram_weight = np.transpose(
            [*map(self._least_weights, self._words)]
        )
        self._least_weight = np.minimum(
            self._reworded_weight, ngram_weight - _ROUNDING_TOLERANCE
        )
        self._quotes = NgramIndex(questions, thresholds.min_run, thresholds.min_words)
        query_batches = [
            self._as_queries(batch, questions.per_text) for batch in passages(questions)
        ]
        self._queries = (
            _QueryPassages(*map(np.concatenate, zip(*query_batches)))
            if query_batches
            else None
        )

    def _as_queries(self, found: Passages, item_lengths: np.ndarray) -> _QueryPassages:
        vectors = self._space.embed(found)
        norms = np.linalg.norm(vectors, axis=1).clip(1e-6)
        # A short query covers only part of a passage, which caps its achievable cosine similarity.
        min_cosines = (
            self._rules.min_cosine * np.sqrt(found.length / PASSAGE_WORDS)
        ).astype(np.float32)
        min_cosines[item_lengths[found.text] < self._rules.min_words] = np.inf
        return _QueryPassages(found.text, vectors / norms[:, None], norms, min_cosines)

    def search(self, texts: pa.Array) -> pa.Array:
        chars, text_offsets = code_points(texts)
        tokens = words(chars, text_offsets)
        leaks = [[] for _ in range(len(texts))]
        previous_key = None
        for (text, item, first, end, cosine), context, weight in self._suspects(tokens):
            if evidence := self._check(item, context.tolist(), weight):
                start = tokens.starts[first]
                stop = tokens.starts[end - 1] + tokens.lengths[end - 1]
                span = {
                    "start": start - text_offsets[text],
                    "end": stop - text_offsets[text],
                }
                leak = dict(span, item_id=self._ids[item], cosine=cosine, **evidence)
                if (
                    previous_key == (text, item)
                    and leak["start"] <= leaks[text][-1]["end"]
                ):
                    leak = _joined(leaks[text].pop(), leak)
                leaks[text].append(leak)
                previous_key = text, item
        return pa.array(leaks, pa.list_(_LEAK_TYPE))

    def _suspects(self, found: Words) -> Iterator[tuple[list, np.ndarray, float]]:
        """Yield hits that pass the weight filter, with their context words and shared weight."""
        if not (candidates := list(self._candidates(found))):
            return
        hits = _Hits(*map(np.concatenate, zip(*candidates))).merged(self._reach)
        word_offsets = lengths_to_offsets(found.per_text)
        context_size = self._reach[hits.item]
        low = np.maximum(hits.first - context_size, word_offsets[hits.text])
        high = np.minimum(hits.end + context_size, word_offsets[hits.text + 1])
        weights = self._shared_weights(found, hits.item, low, high)
        for idx in np.flatnonzero(weights >= self._least_weight[hits.item]):
            hit = [column[idx].item() for column in hits]
            yield hit, found.hashes[low[idx] : high[idx]], weights[idx]

    def _candidates(self, found: Words) -> Iterator[_Hits]:
        """Yield passages matching a query by similarity or n-gram, twice if they match by both."""
        if self._queries is None:
            return
        (ngram_passages, ngram_queries), offset = self._quotes.find(found), 0
        for passage_batch in passages(found):
            vectors = self._space.embed(passage_batch)
            norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
            pairs = list(self._queries.near(vectors, norms))
            match_indices = np.flatnonzero(
                (ngram_passages >= offset) & (ngram_passages < offset + len(vectors))
            )
            for batch in steps(len(match_indices), _NGRAM_MATCHES_PER_STEP):
                rows = ngram_passages[match_indices[batch]] - offset
                queries = ngram_queries[match_indices[batch]]
                projections = np.einsum(
                    "ij,ij->i", vectors[rows], self._queries.unit[queries]
                )
                pairs.append(
                    (
                        rows,
                        queries,
                        self._queries.cosines(queries, projections, norms[rows]),
                    )
                )
            rows, queries, cosines = map(np.concatenate, zip(*pairs))
            starts = passage_batch.first_word[rows]
            items = self._queries.item[queries]
            hits = (
                passage_batch.text[rows],
                items,
                starts,
                starts + passage_batch.length[rows],
            )
            if len(rows):
                yield _Hits(*hits, cosines.clip(max=1))
            offset += len(vectors)

    def _shared_weights(
        self, found: Words, items: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Sum the IDF of each item's terms that occur in the word range ``[low, high)``."""
        postings = np.sort(
            hashes_to_terms(found.hashes) << 32 | np.arange(len(found.hashes))
        )
        postings = np.append(postings, np.iinfo(np.int64).max)
        term_counts = np.diff(self._term_offsets)[items]
        weights = np.zeros(len(items))
        for batch in steps(len(items), _LOOKUPS_PER_STEP // term_counts.max() + 1):
            hit_idx = sequence_indices(term_counts[batch])
            terms = self._terms[
                self._term_offsets[items[batch]][hit_idx]
                + positions_in_sequence(term_counts[batch])
            ]
            next_posting = postings[
                np.searchsorted(postings, terms << 32 | low[batch][hit_idx])
            ]
            in_range = next_posting < (terms << 32 | high[batch][hit_idx])
            weights[batch] = np.bincount(hit_idx, self._space.idf[terms] * in_range)
        return weights

    def _least_weights(self, item_words: np.ndarray) -> tuple[float, float]:
        """Return an item's minimum shared weights for a paraphrase and for a verbatim match."""
        thresholds = self._rules
        idf = self._space.idf
        terms = hashes_to_terms(item_words).tolist()
        ngrams = _runs(terms, min(thresholds.min_run, len(terms)))
        total_weight, *ngram_weights = (
            idf[list(set(part))].sum() for part in (terms, *ngrams)
        )
        return max(
            thresholds.min_paraphrase_overlap * total_weight, thresholds.min_weight
        ), min(ngram_weights, default=0)

    def _check(self, item: int, context: list[int], weight: float) -> dict | None:
        thresholds = self._rules
        item_words = self._words[item].tolist()
        lcs_len = lcs_length(item_words, context)
        ngram_size = min(thresholds.min_run, len(item_words))
        answer = self._answers[item].tolist() or item_words[3 * len(item_words) // 4 :]
        has_answer = lcs_length(answer, context) >= thresholds.min_answer_overlap * len(
            answer
        )
        min_overlap = (
            thresholds.min_paraphrase_overlap if has_answer else thresholds.min_overlap
        )
        is_paraphrase = (
            lcs_len / len(item_words) >= min_overlap
            and weight >= self._reworded_weight[item]
        )
        is_leak = (
            is_paraphrase
            or lcs_len >= ngram_size
            and _runs(item_words, ngram_size) & _runs(context, ngram_size)
        )
        return (
            {"overlap": lcs_len / len(item_words), "has_answer": has_answer}
            if is_leak
            else None
        )


def _runs(sequence: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(sequence[start:] for start in range(length))))


def _joined(leak: dict, following: dict) -> dict:
    """Merge two overlapping leaks of the same item, keeping the strongest evidence from each."""
    max_fields = ("end", "cosine", "overlap", "has_answer")
    return leak | {name: max(leak[name], following[name]) for name in max_fields}
