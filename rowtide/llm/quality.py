"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

A line's label depends on its own features and on the features and labels of adjacent lines. A
document's good share is the length-weighted mean of its lines' probabilities of being good.
"""

import string
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, regexp_count, xxhash64

from rowtide.llm.arrays import (
    lengths_to_offsets,
    sequence_indices,
    positions_in_sequence,
    run_start_mask,
    splitmix64,
    steps,
)
from rowtide.llm.crf import ChainCrf
from rowtide.llm.tasks import map_texts, sanitise_text
from rowtide.llm.text import unicode_categories, code_points, words
from rowtide.workspace import materialize

# Characters are counted by these Unicode categories; each ASCII punctuation mark has its own class.
_CATEGORIES = (b"C", b"L", b"Lu", b"M", b"N", b"P", b"S", b"Z")
_NUM_CHARACTER_CLASSES = len(_CATEGORIES) + len(string.punctuation)
_NUM_FEATURES = _NUM_CHARACTER_CLASSES + 7
_SENTENCE_ENDS = [ord(mark) for mark in '.!?"”。']

_LINES_PER_STEP = 2**13
_TRAINING_CHAIN_LINES = 512
_RELABELLING_STEPS = 3
_MIN_GOOD_PROBABILITY = 0.3

_LINE_FEATURES_SCHEMA = "features array<float>, lengths array<long>"
_ASSESSMENT_SCHEMA = "score double, good_share double, lines array<double>"


class _LineFeatures(NamedTuple):
    features: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A line-level CRF with a logistic ``calibration`` from good share to good-label probability."""

    centre: np.ndarray
    scale: np.ndarray
    field: ChainCrf
    calibration: ChainCrf

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 3000,
        max_lines: int = 50_000,
    ) -> "QualityModel":
        """Train on ``labels``, which gives a ``quality`` of 0 or 1 for some ``doc_id`` values.

        Whole documents are sampled by ID hash, up to ``max_documents`` documents and ``max_lines``
        lines. Null labels are ignored, and conflicting labels resolve to 0. With no labels, every
        non-empty text scores 0.5.
        """
        lines, doc_labels = _collect_training_sample(
            docs, labels, max_documents, max_lines
        )
        raw_features = (
            lines.features
            if len(doc_labels)
            else np.zeros((1, _NUM_FEATURES), np.float32)
        )
        centre = raw_features.mean(axis=0)
        scale = raw_features.std(axis=0) + np.float32(0.05)
        features = _build_context_features(
            lines, slice(0, len(lines.lengths)), centre, scale
        )
        # Split long texts into several chains, since the longest chain sets the time per training step.
        chain_starts = np.flatnonzero(
            positions_in_sequence(lines.per_text) % _TRAINING_CHAIN_LINES == 0
        )
        chain_lengths = np.diff(chain_starts, append=len(features))
        crf = ChainCrf.fit(
            features, _infer_line_labels(features, lines, doc_labels), chain_lengths
        )
        shares = _good_text_fractions(crf.marginals(features, lines.per_text), lines)
        calibration = ChainCrf.fit(
            _with_bias(shares), doc_labels, np.ones(len(doc_labels), int), penalty=0.01
        )
        return cls(centre, scale, crf, calibration)

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score``, ``good_share`` and ``lines`` (each line's probability of being good).

        ``score`` is the calibrated probability that the text would be labelled good. A text that is
        null, empty or only line breaks has a score and a good share of 0.
        """
        return map_texts(self._assess, _ASSESSMENT_SCHEMA, text)

    def _assess(self, texts: pa.Array) -> pa.Array:
        lines = _extract_line_features(texts)
        evidence = [
            self.field.evidence(
                _build_context_features(lines, chunk, self.centre, self.scale)
            )
            for chunk in steps(len(lines.lengths), _LINES_PER_STEP)
        ]
        marginals = self.field.marginals_given(np.concatenate(evidence), lines.per_text)
        shares = _good_text_fractions(marginals, lines)
        scores = self.calibration.marginals(
            _with_bias(shares), np.ones(len(texts), int)
        )
        scores[np.bincount(sequence_indices(lines.per_text), lines.lengths) == 0] = 0
        line_probs = pa.ListArray.from_arrays(
            lengths_to_offsets(lines.per_text), marginals
        )
        columns = {"score": scores, "good_share": shares, "lines": line_probs}
        return pa.record_batch(columns).to_struct_array()


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> tuple[_LineFeatures, np.ndarray]:
    hash_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
        .orderBy(*hash_order)
        .limit(max_documents)
    )
    texts = docs.select("doc_id", sanitise_text("text").alias("text"))
    labelled = texts.join(broadcast(sampled_labels), "doc_id")
    sample = materialize(
        labelled.groupBy("doc_id", "good").agg(F.max("text").alias("text"))
    )
    docs_within_limit = (
        sample.select("doc_id", (regexp_count("text", lit("\n")) + 1).alias("lines"))
        .where(col("lines") <= max_lines)
        .withColumn("total", F.sum("lines").over(Window.orderBy(*hash_order)))
        .where(col("total") <= max_lines)
    )
    table = (
        sample.join(broadcast(docs_within_limit), "doc_id", "semi")
        .select(
            "doc_id",
            "good",
            map_texts(_extract_feature_lists, _LINE_FEATURES_SCHEMA, "text").alias(
                "lines"
            ),
        )
        .select("doc_id", "good", "lines.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = table["features"].combine_chunks()
    lengths = table["lengths"].combine_chunks()
    lines = _LineFeatures(
        features.flatten().to_numpy().reshape(-1, _NUM_FEATURES),
        lengths.flatten().to_numpy(),
        lengths.value_lengths().to_numpy(),
    )
    return lines, table["good"].to_numpy()


def _infer_line_labels(
    features: np.ndarray, lines: _LineFeatures, doc_labels: np.ndarray
) -> np.ndarray:
    """Infer line labels from document-level labels.

    All lines of a good document are good. In a bad document, any line but the lowest-scoring is
    relabelled good if a context-free model, fitted to the previous labels, scores it high enough.
    """
    line_features = np.ascontiguousarray(features[:, : _NUM_FEATURES + 1])
    unit_lengths = np.ones(len(features), int)
    is_good = inherited = np.repeat(doc_labels, lines.per_text)
    for _ in range(_RELABELLING_STEPS):
        line_probs = ChainCrf.fit(line_features, is_good, unit_lengths).marginals(
            line_features, unit_lengths
        )
        min_probs = np.minimum.reduceat(
            line_probs, lengths_to_offsets(lines.per_text)[:-1]
        )
        is_good = inherited | (
            line_probs
            > np.repeat(np.maximum(min_probs, _MIN_GOOD_PROBABILITY), lines.per_text)
        )
    return is_good


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    """Extract character distribution, shape and repetition features for every line."""
    chars, text_offsets = code_points(texts)
    offsets = np.append(0, np.flatnonzero(chars == ord("\n")) + 1)
    line_counts = np.diff(np.searchsorted(offsets, text_offsets))
    lengths = np.diff(offsets) - 1
    text_indices = sequence_indices(line_counts)

    classes = _character_class_table().take(chars)
    features = np.empty((len(lengths), _NUM_FEATURES), np.float32)
    for chunk in steps(len(lengths), _LINES_PER_STEP):
        bins = (
            sequence_indices(lengths[chunk] + 1) * _NUM_CHARACTER_CLASSES
            + classes[offsets[chunk.start] : offsets[chunk.stop]]
        )
        counts = np.bincount(
            bins, minlength=len(lengths[chunk]) * _NUM_CHARACTER_CLASSES
        ).reshape(-1, _NUM_CHARACTER_CLASSES)
        counts[:, _character_class_table()[ord("\n")]] -= 1
        features[chunk, :_NUM_CHARACTER_CLASSES] = np.sqrt(
            counts / np.maximum(lengths[chunk], 1)[:, None]
        )

    tokens = words(chars, offsets)
    line_indices = sequence_indices(tokens.per_text)
    word_counts = np.maximum(tokens.per_text, 1)
    line_word_keys = np.sort(line_indices << 32 | (tokens.hashes >> 32).view(np.int64))
    repeat_counts = np.bincount(
        line_word_keys[~run_start_mask(line_word_keys)] >> 32, minlength=len(lengths)
    )
    line_hashes = splitmix64(text_indices << 32 | lengths)
    np.add.at(line_hashes, line_indices, tokens.hashes)
    _, inverse, hash_counts = np.unique(
        line_hashes, return_inverse=True, return_counts=True
    )

    features[:, _NUM_CHARACTER_CLASSES:] = np.column_stack(
        [
            np.log1p(lengths),
            np.log1p(
                np.bincount(line_indices, tokens.lengths, len(lengths)) / word_counts
            ),
            repeat_counts / word_counts,
            np.log(hash_counts[inverse]),
            classes[offsets[:-1]] == _CATEGORIES.index(b"Lu"),
            np.isin(chars[offsets[1:] - 2], _SENTENCE_ENDS),
            np.log(np.diff(text_offsets))[text_indices],
        ]
    )
    return _LineFeatures(features, lengths, line_counts)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    lines = _extract_line_features(texts)
    offsets = lengths_to_offsets(lines.per_text)
    features = pa.ListArray.from_arrays(offsets * _NUM_FEATURES, lines.features.ravel())
    lengths = pa.ListArray.from_arrays(offsets, lines.lengths)
    return pa.record_batch({"features": features, "lengths": lengths}).to_struct_array()


@cache
def _character_class_table() -> np.ndarray:
    classes = np.zeros(len(unicode_categories()), np.uint8)
    for class_id, category in enumerate(_CATEGORIES):
        classes[np.strings.startswith(unicode_categories(), category)] = class_id
    classes[list(map(ord, string.punctuation))] = np.arange(
        len(_CATEGORIES), _NUM_CHARACTER_CLASSES
    )
    return classes


def _build_context_features(
    lines: _LineFeatures, chunk: slice, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Stack the scaled features of each line in ``chunk`` and its neighbours, zero-padded at text boundaries."""
    indices = np.arange(chunk.start, chunk.stop)
    text_ends = np.cumsum(lines.per_text)
    text_indices = np.searchsorted(text_ends, indices, "right")
    parts = []
    for context_indices in (indices, indices - 1, indices + 1):
        same_text = (context_indices >= 0) & (
            np.searchsorted(text_ends, context_indices, "right") == text_indices
        )
        scaled = (
            lines.features.take(context_indices, axis=0, mode="clip") - centre
        ) / scale
        parts.append(_with_bias(scaled) * same_text[:, None])
    return np.hstack(parts)


def _with_bias(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features), features.dtype)])


def _good_text_fractions(marginals: np.ndarray, lines: _LineFeatures) -> np.ndarray:
    text_indices = sequence_indices(lines.per_text)
    text_lengths = np.bincount(text_indices, lines.lengths)
    return np.bincount(text_indices, marginals * lines.lengths) / np.maximum(
        text_lengths, 1
    )
