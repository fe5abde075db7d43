"""Latent semantic indexing (Deerwester et al., 1990) of overlapping passages of words."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rowtide.llm.arrays import (
    lengths_to_offsets,
    sequence_indices,
    positions_in_sequence,
    run_start_mask,
    steps,
)
from rowtide.llm.svd import SparseRows, grouped_sums, randomised_svd
from rowtide.llm.tasks import Batches, chunk_slices, map_batches, sanitise_text
from rowtide.llm.text import Words, code_points, flat_bytes, words
from rowtide.workspace import materialize, scratch_scope

PASSAGE_WORDS = 32
STRIDE_WORDS = PASSAGE_WORDS // 2

NUM_TERMS = 2**15
"""Number of hash buckets for terms, which bounds the model size regardless of vocabulary."""

MIN_RANK, MAX_RANK = 96, 384
"""Bounds on the default rank. At the maximum, each task holds a 48 MiB basis."""

_PADDING_TERM = NUM_TERMS
_QUERIES_PER_DIMENSION = 4
_PASSAGES_PER_STEP = 4096
_PASSAGES_PER_ROW = 24
_PASSAGES_PER_PRODUCT = 48
_MIN_PASSAGES_PER_TASK = 2**13
_MAX_PASSAGES_PER_TASK = 2**21
_STORED_TERM_DTYPE = np.dtype("<u2")
_SUBLINEAR_TF = np.append(0, 1 + np.log(np.arange(1, PASSAGE_WORDS + 1))).astype(
    np.float32
)


class Passages(NamedTuple):
    """A batch of passages, each with a text index, global word offset, length and term IDs.

    ``terms`` has one slot per word, in order. Short passages are right-padded.
    """

    text: np.ndarray
    first_word: np.ndarray
    length: np.ndarray
    terms: np.ndarray

    def repeats(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the earlier slots, last slots and counts of terms repeated within a passage.

        Slots are indices into the flattened ``terms`` array.
        """
        keys = np.sort(
            self.terms << 8 | np.arange(PASSAGE_WORDS, dtype=np.int32), axis=1
        ).ravel()
        terms = keys >> 8
        is_repeat = (terms[:-1] == terms[1:]) & (terms[1:] != _PADDING_TERM)
        is_repeat[PASSAGE_WORDS - 1 :: PASSAGE_WORDS] = False
        earlier = np.flatnonzero(is_repeat)
        run_starts = np.flatnonzero(np.diff(earlier, prepend=-2) > 1)
        counts = np.diff(run_starts, append=len(earlier)) + 1
        last = earlier[run_starts] + counts - 1
        return (
            *(idx - idx % PASSAGE_WORDS + (keys[idx] & 255) for idx in (earlier, last)),
            counts,
        )


class _TfIdfRows:
    """TF-IDF passage vectors with sublinear term frequencies and an L2 norm of ``scale``.

    Adjacent passages overlap by half, so the halves are stored contiguously and a matrix product
    reads each word only once. Each pair of consecutive halves forms a row. ``of_passages`` maps
    passages to row indices; rows that span two texts are zero.
    """

    def __init__(
        self, found: Passages, idf: np.ndarray, scale: np.ndarray | float = 1.0
    ):
        rows = self.of_passages = (
            np.arange(len(found.text)) + np.cumsum(run_start_mask(found.text)) - 1
        )
        self._halves = np.empty((rows[-1] + 2, STRIDE_WORDS), _STORED_TERM_DTYPE)
        self._halves[rows], self._halves[rows + 1] = np.hsplit(found.terms, 2)
        self._idf = np.append(idf, np.float32(0))

        earlier, last, counts = found.repeats()
        weights = self._idf.take(found.terms)
        sublinear_tf = _SUBLINEAR_TF.take(counts)
        excess = (counts.astype(np.float32) - sublinear_tf) * weights.take(last)
        self._excess = rows[last // PASSAGE_WORDS], found.terms.take(last), excess
        weights.ravel()[earlier] = 0
        weights.ravel()[last] *= sublinear_tf

        self._factors = np.zeros((rows[-1] + 1, 1), np.float32)
        self._factors[rows, 0] = scale / np.sqrt(
            np.einsum("ij,ij->i", weights, weights)
        )
        self._weights = np.zeros((rows[-1] + 1, PASSAGE_WORDS), np.float32)
        self._weights[rows] = weights
        self._weights *= self._factors

    def times(self, dense: np.ndarray) -> np.ndarray:
        product = np.empty((len(self._weights), dense.shape[1]), dense.dtype)
        return self._multiply(self._weights, dense, product)

    def add_gram_product(self, dense: np.ndarray, total: np.ndarray) -> None:
        """Add ``A.T @ A @ dense`` to ``total``, correcting for repeated terms overcounted by half sums."""
        half_products = np.empty((len(self._halves) + 1, dense.shape[1]), dense.dtype)
        half_products[[0, -1]] = 0
        row_products = self._multiply(
            self._weights * self._factors, dense, half_products[1:-1]
        )
        for terms, sums in grouped_sums(row_products, *self._excess):
            total[terms] -= sums
        half_products.ravel()[: -dense.shape[1]] += half_products[1:].ravel()
        valid_slots = np.flatnonzero(self._halves != _PADDING_TERM)
        for terms, sums in grouped_sums(
            half_products, valid_slots // STRIDE_WORDS, self._halves.take(valid_slots)
        ):
            sums *= self._idf.take(terms)[:, None]
            sums += total.take(terms, axis=0)
            total[terms] = sums

    def _multiply(
        self, weights: np.ndarray, dense: np.ndarray, product: np.ndarray
    ) -> np.ndarray:
        width = dense.shape[1]
        buffer = np.empty((_PASSAGES_PER_PRODUCT + 1, STRIDE_WORDS, width), dense.dtype)
        word_vectors = buffer.reshape(-1, width)
        windows = sliding_window_view(word_vectors, (PASSAGE_WORDS, width))[
            ::STRIDE_WORDS, 0
        ]
        for chunk in steps(len(product), _PASSAGES_PER_PRODUCT):
            halves = self._halves[chunk.start : chunk.stop + 1]
            dense.take(halves, axis=0, out=buffer[: len(halves)], mode="clip")
            np.matmul(
                weights[chunk, None],
                windows[: len(halves) - 1],
                out=product[chunk, None],
            )
        return product


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (NUM_TERMS - 1)).view(np.int64)


def passages(found: Words) -> Iterator[Passages]:
    """Yield bounded batches of overlapping passages that cover every word of the texts."""
    return _passages(hashes_to_terms(found.hashes), found.per_text, _PASSAGES_PER_STEP)


def _passages(
    terms: np.ndarray, word_counts: np.ndarray, at_once: int
) -> Iterator[Passages]:
    text_indices, starts, lengths = _passage_group_spans(word_counts, 1)
    padded = np.pad(terms.astype(_STORED_TERM_DTYPE, copy=False), (0, PASSAGE_WORDS))
    windows = sliding_window_view(padded, PASSAGE_WORDS)
    for chunk in steps(len(text_indices), at_once):
        chunk_terms = windows[starts[chunk]].astype(np.int32)
        chunk_lengths = lengths[chunk]
        short_rows = np.flatnonzero(chunk_lengths < PASSAGE_WORDS)
        valid_mask = np.arange(PASSAGE_WORDS) < chunk_lengths[short_rows, None]
        chunk_terms[short_rows] = np.where(
            valid_mask, chunk_terms[short_rows], _PADDING_TERM
        )
        yield Passages(text_indices[chunk], starts[chunk], chunk_lengths, chunk_terms)


def _passage_group_spans(
    word_counts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word offset and length of each group of up to ``size`` passages in a text."""
    group_counts = -(-_passage_counts(word_counts) // size)
    offsets = lengths_to_offsets(word_counts)
    text_indices = sequence_indices(group_counts)
    starts = offsets[text_indices] + positions_in_sequence(group_counts) * (
        size * STRIDE_WORDS
    )
    max_length = (size - 1) * STRIDE_WORDS + PASSAGE_WORDS
    return (
        text_indices,
        starts,
        np.minimum(offsets[text_indices + 1] - starts, max_length),
    )


def passage_indices(found: Words, positions: np.ndarray) -> np.ndarray:
    """Map each word position to the index of the last passage from :func:`passages` that contains it."""
    offsets = lengths_to_offsets(found.per_text)
    passage_counts = _passage_counts(found.per_text)
    text_indices = np.searchsorted(offsets, positions, "right") - 1
    local_indices = np.minimum(
        (positions - offsets[text_indices]) // STRIDE_WORDS,
        passage_counts[text_indices] - 1,
    )
    return lengths_to_offsets(passage_counts)[text_indices] + local_indices


def _passage_counts(word_counts: np.ndarray) -> np.ndarray:
    strides = -(-word_counts // STRIDE_WORDS)
    return np.maximum(strides - PASSAGE_WORDS // STRIDE_WORDS + 1, strides > 0)


@dataclass(frozen=True)
class LatentSpace:
    """An LSI model: passage-level IDF weights and right singular vectors, with one row per term."""

    idf: np.ndarray
    basis: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        queries: DataFrame,
        rank: int | None = None,
        fit_passages: int = 2**14,
        query_share: float = 0.9,
    ) -> "LatentSpace":
        """Compute IDF weights over all passages of ``docs`` and factorise the passage TF-IDF matrix.

        The matrix contains every passage of ``docs`` and ``queries``; a task multiplies at most
        ``fit_passages`` of them at a time. Query passages are scaled to make up ``query_share`` of
        its squared norm. Otherwise the corpus would dominate, and the rare terms that distinguish
        queries would be lost. A low rank also loses those terms, so the default ``rank`` grows
        with the number of query passages.
        """
        with scratch_scope():
            corpus_df = _build_passage_table(docs)
            query_df = _build_passage_table(queries)
            frequencies, corpus_size = _passage_frequencies(corpus_df)
            query_size = query_df.agg(F.sum("size")).first()[0] or 0
            rank = rank or min(
                max(query_size // _QUERIES_PER_DIMENSION, MIN_RANK), MAX_RANK
            )
            idf = np.log((corpus_size + 2) / (frequencies + 1)).astype(np.float32)
            matrix = _build_passage_matrix(corpus_df, corpus_size, 1 - query_share)
            matrix = matrix.unionByName(
                _build_passage_matrix(query_df, query_size, query_share)
            )
            read_rows = partial(_iter_tfidf_rows, idf, fit_passages)
            _, basis = randomised_svd(matrix, NUM_TERMS, rank, read=read_rows)
        return cls(idf, basis)

    def embed(self, found: Passages) -> np.ndarray:
        rows = _TfIdfRows(found, self.idf)
        return rows.times(self.basis).take(rows.of_passages, axis=0)


def _build_passage_table(df: DataFrame) -> DataFrame:
    """Materialize a compact table of ``passages`` so that fitting tokenises the texts only once.

    Each row holds the terms of ``size`` adjacent passages, storing overlapping words once. This
    amortises the per-row cost of transferring data from Spark to Python.
    """
    texts = df.select(sanitise_text("text").alias("text"))
    return materialize(map_batches(texts, _pack_passages, "passages binary, size long"))


def _pack_passages(batches: Batches) -> Batches:
    for tokens in _iter_words(batches):
        _, starts, lengths = _passage_group_spans(tokens.per_text, _PASSAGES_PER_ROW)
        terms = hashes_to_terms(tokens.hashes).astype(_STORED_TERM_DTYPE)
        packed = terms.take(np.repeat(starts, lengths) + positions_in_sequence(lengths))
        buffers = map(
            pa.py_buffer,
            (lengths_to_offsets(lengths) * packed.itemsize, packed.view(np.uint8)),
        )
        rows = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, *buffers])
        sizes = _passage_counts(lengths)
        yield pa.record_batch({"passages": rows.cast(pa.binary()), "size": sizes})


def _unpack_passages(batch: pa.RecordBatch, at_once: int) -> Iterator[Passages]:
    """Decode stored passages, using the row index as each passage's text index."""
    packed, offsets = flat_bytes(batch["passages"])
    return _passages(
        packed.view(_STORED_TERM_DTYPE),
        np.diff(offsets) // _STORED_TERM_DTYPE.itemsize,
        at_once,
    )


def _passage_frequencies(stored: DataFrame) -> tuple[np.ndarray, int]:
    """Return the number of passages containing each term, and the total passage count."""
    partial_counts = map_batches(stored, _count_passages, "term long, n long")
    table = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals = np.bincount(table["term"].to_numpy(), table["n"].to_numpy(), NUM_TERMS + 1)
    return totals[:NUM_TERMS], int(totals[NUM_TERMS])


def _count_passages(batches: Batches) -> Batches:
    """Count passages per term, storing the total passage count under the sentinel ``NUM_TERMS``."""
    totals = np.zeros(NUM_TERMS + 1, np.int64)
    for batch in batches:
        for chunk in _unpack_passages(batch, _PASSAGES_PER_STEP):
            earlier, _, _ = chunk.repeats()
            totals[:NUM_TERMS] += np.bincount(chunk.terms.ravel(), minlength=NUM_TERMS)[
                :NUM_TERMS
            ]
            totals[:NUM_TERMS] -= np.bincount(
                chunk.terms.take(earlier), minlength=NUM_TERMS
            )
            totals[NUM_TERMS] += len(chunk.text)
    yield pa.record_batch({"term": np.flatnonzero(totals), "n": totals[totals > 0]})


def _build_passage_matrix(stored: DataFrame, size: int, share: float) -> DataFrame:
    """Add a ``scale`` column so that the squared norms of the ``size`` passages sum to ``share``.

    Each task shuffles a matrix as large as the basis, so partitions are coalesced to amortise that.
    """
    parallelism = stored.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(size // _MIN_PASSAGES_PER_TASK + 1, parallelism)
    scaled = stored.withColumn(
        "scale", lit((share / max(size, 1)) ** 0.5).cast("float")
    )
    return scaled.coalesce(max(target_partitions, size // _MAX_PASSAGES_PER_TASK + 1))


def _iter_tfidf_rows(idf: np.ndarray, at_once: int, batches: Batches) -> SparseRows:
    for batch in batches:
        scale = batch["scale"].to_numpy()
        for chunk in _unpack_passages(batch, at_once):
            yield _TfIdfRows(chunk, idf, scale[chunk.text])


def _iter_words(batches: Batches) -> Iterator[Words]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            yield words(*code_points(batch["text"][chunk]))
