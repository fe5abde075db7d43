"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams in the words of a text, or of all training
texts for a language. A text is assigned the language whose profile has the smallest out-of-place
distance to its own.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct, when

from rowtide.llm.arrays import (
    lengths_to_offsets,
    sequence_indices,
    positions_in_sequence,
    run_start_mask,
)
from rowtide.llm.tasks import (
    Batches,
    chunk_slices,
    map_batches,
    map_texts,
    sanitise_text,
)
from rowtide.llm.text import code_points, case_folding_table
from rowtide.operators.skew import lookup_join
from rowtide.workspace import materialize

UNDETERMINED = "und"

MAX_PROFILE_ENTRIES = 4_000_000
"""Limit on total profile entries, which every task loads. Fits over 1,000 languages by default."""

_BUCKETS = 64
_GRAM_BITS = 40
_GRAM_MASK = 2**_GRAM_BITS - 1
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHARACTERS_PER_STEP = 2**19

_NgramCounts = tuple[np.ndarray, np.ndarray]
"""Parallel arrays of keys and their counts."""


class _PrefixLevel(NamedTuple):
    """The last symbols and counts of the distinct prefixes of one length, in sorted order.

    ``branches`` holds the number of children of each parent prefix, which is one symbol shorter.
    """

    symbols: np.ndarray
    counts: np.ndarray
    branches: np.ndarray


@dataclass(frozen=True)
class LanguageProfiles:
    """Profiles for multiple languages, stored as entries sorted by n-gram hash."""

    languages: list[str]
    grams: np.ndarray
    language_of: np.ndarray
    rank_of: np.ndarray
    longest_gram: int
    language_size: int
    text_size: int

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        longest_gram: int = 4,
        language_size: int = 2000,
        text_size: int = 300,
    ) -> "LanguageProfiles":
        """Build profiles from the n-grams in the ``text`` of all rows whose ``lang`` is not null.

        Profiles keep the top ``language_size`` n-grams per language and ``text_size`` per text.
        N-grams are ranked by frequency, with ties broken by hash.
        """
        labelled = docs.where("lang IS NOT NULL").select(
            sanitise_text("lang"), sanitise_text("text")
        )
        counts = map_batches(
            labelled.toDF("lang", "text"),
            partial(_count_ngrams_by_language, longest_gram),
            "lang string, gram long, n long",
        )
        totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        entries = (
            _top_ngram_candidates(totals, language_size)
            .limit(MAX_PROFILE_ENTRIES + 1)
            .toArrow()
        )
        if len(entries) > MAX_PROFILE_ENTRIES:
            raise ValueError("there are too many languages for this language_size")
        entries = entries.sort_by("gram").sort_by(
            [("lang", "ascending"), ("n", "descending")]
        )
        languages, language_ids = np.unique(
            entries["lang"].to_numpy(), return_inverse=True
        )
        ngrams = entries["gram"].to_numpy()
        ranks = positions_in_sequence(np.bincount(language_ids))
        order = np.argsort(ngrams)
        top_indices = order[ranks[order] < language_size]
        sizes = longest_gram, language_size, text_size
        return cls(
            [*languages],
            ngrams[top_indices],
            language_ids[top_indices],
            ranks[top_indices],
            *sizes,
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted language, ``lang_pred``, and a ``score`` from 0 to 1.

        The score is 1 minus the normalised out-of-place distance, so it is 0 when none of the
        text's n-grams is in the language's profile. Ties go to the language that sorts first.
        The result is ``und`` with score 0 if the text has no letters or there are no profiles.
        """
        return map_texts(self._identify, "lang_pred string, score double", text)

    def _identify(self, texts: pa.Array) -> pa.Array:
        text_ids, ngrams, ranks = self._text_profiles(texts)
        starts, match_counts = self._entries(ngrams)
        entry_indices = np.repeat(starts, match_counts) + positions_in_sequence(
            match_counts
        )
        rank_distances = np.abs(
            self.rank_of[entry_indices] - np.repeat(ranks, match_counts)
        )
        similarities = np.maximum(self.language_size - rank_distances, 0)

        labels = [*self.languages, UNDETERMINED]
        flat_indices = (
            np.repeat(text_ids, match_counts) * len(labels)
            + self.language_of[entry_indices]
        )
        raw_scores = np.bincount(
            flat_indices, similarities, len(texts) * len(labels)
        ).reshape(len(texts), -1)
        profile_sizes = np.bincount(text_ids, minlength=len(texts))
        predicted_ids = np.where(
            profile_sizes > 0, raw_scores.argmax(axis=1), len(self.languages)
        )
        scores = raw_scores.max(axis=1) / (
            np.maximum(profile_sizes, 1) * self.language_size
        )
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(predicted_ids), pa.array(scores)],
            ["lang_pred", "score"],
        )

    def _entries(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's start offset and entry count. Duplicates are looked up only once."""
        distinct, inverse = np.unique(ngrams, return_inverse=True)
        starts = np.searchsorted(self.grams, distinct)
        return (
            starts[inverse],
            (np.searchsorted(self.grams, distinct, "right") - starts)[inverse],
        )

    def _text_profiles(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and rank of each text's most frequent n-grams."""
        keys, counts = _count_ngrams(texts, np.arange(len(texts)), self.longest_gram)
        order = np.argsort((keys | _GRAM_MASK) - counts, kind="stable")
        offsets = np.searchsorted(keys >> _GRAM_BITS, np.arange(len(texts) + 1))
        profile_sizes = np.diff(offsets).clip(0, self.text_size)
        text_ids = sequence_indices(profile_sizes)
        ranks = positions_in_sequence(profile_sizes)
        return text_ids, keys[order[offsets[text_ids] + ranks]] & _GRAM_MASK, ranks


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.3
) -> DataFrame:
    """Return the rows whose text is in a known language, preserving all columns.

    A row is dropped if its text is ``und``, or scores below ``min_score`` because it is far from
    every profile, such as text in an unseen script.
    """
    prediction = profiles.identify("text")
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _top_ngram_candidates(totals: DataFrame, size: int) -> DataFrame:
    """Return a superset of each language's top ``size`` n-grams, without a full per-language sort.

    N-grams are ranked within hash buckets. If every bucket has ``ceil(size / _BUCKETS)`` n-grams
    at or above some count, no n-gram below that count can be in the profile.
    """
    bucket_window = Window.partitionBy("lang", col("gram") % _BUCKETS).orderBy(
        desc("standing")
    )
    ranked = materialize(
        totals.withColumn("standing", struct("n", (-col("gram")).alias("tie")))
        .withColumn("place", row_number().over(bucket_window))
        .where(col("place") <= size)
    )
    thresholds = (
        ranked.where(col("place") == ceil(size / _BUCKETS))
        .groupBy("lang")
        .agg(when(count("*") == _BUCKETS, F.min("standing")).alias("bar"))
    )
    with_thresholds = lookup_join(ranked, materialize(thresholds), ["lang"])
    return with_thresholds.where("bar IS NULL OR standing >= bar").select(
        "lang", "gram", "n"
    )


def _count_ngrams_by_language(longest_gram: int, batches: Batches) -> Batches:
    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        for chunk in chunk_slices(batch["text"], 16 * _CHARACTERS_PER_STEP):
            group_ids = labels.indices[chunk].to_numpy()
            keys, counts = _count_ngrams(batch["text"][chunk], group_ids, longest_gram)
            languages = labels.dictionary.take(keys >> _GRAM_BITS)
            yield pa.record_batch(
                {"lang": languages, "gram": keys & _GRAM_MASK, "n": counts}
            )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray, max_length: int
) -> _NgramCounts:
    """Return sorted keys and their counts. Keys pack a group id (high bits) and an n-gram hash."""
    chars, offsets = code_points(texts)
    partial_counts = []
    for start in range(0, len(chars), _CHARACTERS_PER_STEP):
        end = min(start + _CHARACTERS_PER_STEP, len(chars))
        # An n-gram may begin with the separator before its word, so start one character early.
        padded = np.pad(
            chars[max(start - 1, 0) : end + max_length], (int(start == 0), max_length)
        )
        char_group_ids = np.repeat(group_ids, np.diff(offsets.clip(start, end)))
        partial_counts.append(
            _add_up(_count_ngrams_by_length(padded, char_group_ids, max_length))
        )
    return (
        partial_counts[0]
        if len(partial_counts) == 1
        else _add_up(partial_counts, each_sorted=True)
    )


def _count_ngrams_by_length(
    chars: np.ndarray, group_ids: np.ndarray, max_length: int
) -> Iterator[_NgramCounts]:
    """Yield counts, per length, of the n-grams starting in the first ``len(group_ids)`` characters.

    An n-gram lies within one word, padded by a separator (0) on either side. All n-grams starting
    at a position are prefixes of the longest one, so one window per position is enough to count
    them, and each is hashed once per group regardless of its frequency.
    """
    alphabet, encoded = _encode_letters(chars)
    windows = [
        encoded[position : position + len(group_ids)] for position in range(max_length)
    ]
    # Zero out each window past the end of its word.
    for position in range(2, max_length):
        windows[position] = windows[position] * (windows[position - 1] != 0)

    distinct_groups, levels = _count_prefixes(group_ids, windows, len(alphabet))
    keys = distinct_groups << _GRAM_BITS
    hashes = np.ones(len(distinct_groups), np.uint64)
    is_letter = np.zeros(len(distinct_groups), bool)
    for symbols, counts, branches in levels:
        parents = sequence_indices(branches)
        keys = keys[parents]
        hashes = hashes[parents]
        follows_letter = is_letter[parents]
        hashes ^= hashes >> 29
        hashes += alphabet[symbols]
        hashes *= _MULTIPLIER
        is_letter = symbols != 0
        ngram_hashes = (hashes >> (64 - _GRAM_BITS)).view(np.int64)
        in_word = np.flatnonzero(is_letter | follows_letter)
        yield (keys | ngram_hashes)[in_word], counts[in_word]


def _encode_letters(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode code points, returning the alphabet and each code point's index in it.

    The alphabet consists of the separator (0) and the lower-cased letters in the input.
    """
    chars = chars.astype(np.intp)
    distinct_chars = np.flatnonzero(np.bincount(chars))
    letters = case_folding_table("L").take(distinct_chars)
    alphabet = np.union1d(0, letters).astype(np.uint64)
    char_to_symbol = np.zeros(distinct_chars[-1] + 1, np.min_scalar_type(len(alphabet)))
    char_to_symbol[distinct_chars] = np.searchsorted(alphabet, letters)
    return alphabet, char_to_symbol.take(chars)


def _count_prefixes(
    group_ids: np.ndarray, windows: list[np.ndarray], base: int
) -> tuple[np.ndarray, list[_PrefixLevel]]:
    """Return the distinct groups and their window prefix counts, from shortest to longest prefix.

    ``windows[position]`` holds each window's symbol at that position, an integer below ``base``.
    Windows are packed into integer keys that preserve lexicographic order, so a single sort groups
    equal prefixes of every length.
    """
    keys = group_ids
    key_bound = int(group_ids.max()) + 1
    original_keys = {}
    for position, symbols in enumerate(windows):
        # Remap to dense ids so that long windows over a large alphabet do not overflow.
        if key_bound * base > np.iinfo(np.int64).max:
            original_keys[position], keys = np.unique(
                keys.astype(np.int64), return_inverse=True
            )
            key_bound = len(original_keys[position])
        key_bound *= base
        keys = keys.astype(np.min_scalar_type(key_bound), copy=False) * base + symbols
    keys.sort()
    keys, offsets = _runs(keys)

    keys, levels = keys.astype(np.int64), []
    for position in reversed(range(len(windows))):
        parents = keys // base
        symbols = keys - parents * base
        keys, run_offsets = _runs(
            original_keys[position][parents] if position in original_keys else parents
        )
        levels.insert(0, _PrefixLevel(symbols, np.diff(offsets), np.diff(run_offsets)))
        offsets = offsets[run_offsets]
    return keys, levels


def _add_up(
    partial_counts: Iterable[_NgramCounts], each_sorted: bool = False
) -> _NgramCounts:
    """Sum partial counts by key, returning sorted, distinct keys and their totals."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, stable=each_sorted)
    keys, run_offsets = _runs(keys[order])
    counts = counts[order]
    return keys, (
        counts
        if len(counts) == len(keys)
        else np.diff(lengths_to_offsets(counts)[run_offsets])
    )


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of equal ``values``, and the run offsets."""
    offsets = np.flatnonzero(np.append(run_start_mask(values), True))
    return values[offsets[:-1]], offsets
