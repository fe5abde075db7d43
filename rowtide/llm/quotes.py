"""Exact word n-gram matching to find verbatim quotes from a set of source texts."""

from collections.abc import Iterator

import numpy as np

from rowtide.llm.arrays import (
    lengths_to_offsets,
    sequence_indices,
    positions_in_sequence,
    run_start_mask,
)
from rowtide.llm.latent import passage_indices
from rowtide.llm.text import Words

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOTS_PER_NGRAM = 8


class NgramIndex:
    """A hash index of all ``ngram_size``-word n-grams in sources with at least ``min_words`` words.

    A source shorter than ``ngram_size`` is indexed as a single n-gram.
    """

    def __init__(self, sources: Words, ngram_size: int, min_words: int):
        source_indices = sequence_indices(sources.per_text)
        source_lengths = sources.per_text[source_indices]
        lengths = np.minimum(source_lengths, ngram_size)
        is_valid = (source_lengths >= min_words) & (
            positions_in_sequence(sources.per_text) + lengths <= source_lengths
        )
        starts = np.flatnonzero(is_valid)
        lengths = lengths[is_valid]
        self._lengths = set(lengths.tolist())
        keys = np.empty(len(starts), np.uint64)
        for length, hashes in self._run_hashes(sources):
            keys[lengths == length] = hashes[starts[lengths == length]]
        # Deduplicate n-grams within each source.
        order = np.argsort(keys, kind="stable")
        order = order[
            run_start_mask(keys[order]) | run_start_mask(source_indices[starts[order]])
        ]
        self._keys = keys[order]
        self._passages = passage_indices(sources, starts[order])
        # Prefilter on the keys' leading bits so that most n-grams skip the binary search.
        prefix_bits = (_SLOTS_PER_NGRAM * len(keys) + 1).bit_length()
        self._shift = 64 - prefix_bits
        self._taken = np.zeros(2**prefix_bits, bool)
        self._taken[keys >> self._shift] = True

    def find(self, tokens: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text passage, source passage) pairs in which a shared n-gram starts."""
        offsets = lengths_to_offsets(tokens.per_text)
        pairs = [np.empty(0, np.int64)]
        for length, hashes in self._run_hashes(tokens):
            starts = np.flatnonzero(self._taken[(hashes >> self._shift).view(np.int64)])
            starts = starts[
                starts + length <= offsets[np.searchsorted(offsets, starts, "right")]
            ]
            lower_bounds = np.searchsorted(self._keys, hashes[starts])
            match_counts = (
                np.searchsorted(self._keys, hashes[starts], "right") - lower_bounds
            )
            source_passages = self._passages[
                np.repeat(lower_bounds, match_counts)
                + positions_in_sequence(match_counts)
            ]
            pairs.append(
                passage_indices(tokens, np.repeat(starts, match_counts)) << 32
                | source_passages
            )
        return np.divmod(np.unique(np.concatenate(pairs)), 2**32)

    def _run_hashes(self, tokens: Words) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed n-gram length with the n-gram hashes at every start position."""
        hashes = np.zeros(len(tokens.hashes) + 1, np.uint64)
        for length in range(1, max(self._lengths, default=0) + 1):
            hashes = hashes[:-1] * _MULTIPLIER + tokens.hashes[length - 1 :]
            if length in self._lengths:
                yield length, hashes
