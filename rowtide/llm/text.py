"""Conversion of text batches to flat arrays of bytes, code points and words."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.llm.arrays import batch_by_length, lengths_to_offsets, splitmix64

_UNSPACED_SCRIPTS = (0x3040, 0x9FFF)
"""Code point range of kana and ideographs. They use no spaces, so each counts as a word."""

_POSITION_WEIGHTS = splitmix64(np.arange(256)) | 1
_LETTERS_PER_STEP = 2**15


class Words(NamedTuple):
    """The words in a batch of texts, in order of appearance."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and each text's offset into it."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, with a newline after each text, and the text offsets."""
    joined = "\n".join([*texts.to_pylist(), ""])
    chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return chars, lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)


@cache
def unicode_categories() -> np.ndarray:
    """Return the Unicode general category of every code point, such as ``b"Lu"``."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(map(unicodedata.category, characters), "S2")


@cache
def case_folding_table(kept: str) -> np.ndarray:
    """Build a lookup table that lowercases code points in the ``kept`` Unicode categories.

    ``kept`` lists the categories by their first letter. All other code points map to 0.
    """
    chars = np.flatnonzero(
        np.isin(unicode_categories().astype("S1"), np.array(list(kept), "S1"))
    )
    table = np.zeros(len(unicode_categories()), np.uint32)
    table[chars] = [ord(chr(code_point).lower()[0]) for code_point in chars.tolist()]
    return table


def words(chars: np.ndarray, offsets: np.ndarray) -> Words:
    """Split :func:`code_points` into runs of letters, marks and digits, hashed ignoring case."""
    folded = case_folding_table("LMN").take(chars)
    is_word_char = folded != 0
    is_joinable = is_word_char & (
        (folded < _UNSPACED_SCRIPTS[0]) | (folded > _UNSPACED_SCRIPTS[1])
    )
    continues_word = is_joinable[1:] & is_joinable[:-1]
    starts = np.flatnonzero(is_word_char & ~np.append(False, continues_word))
    lengths = (
        np.flatnonzero(is_word_char & ~np.append(continues_word, False)) + 1 - starts
    )
    hashes = np.empty(len(starts), np.uint64)
    for length, indices in batch_by_length(lengths, _LETTERS_PER_STEP):
        positions = np.arange(length)
        letters = folded.take(starts.take(indices) + positions[:, None])
        hashes[indices] = np.einsum(
            "i,ij->j", _POSITION_WEIGHTS.take(positions & 255), letters
        )
    return Words(
        splitmix64(hashes), starts, lengths, np.diff(np.searchsorted(starts, offsets))
    )
