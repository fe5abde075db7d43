"""Context-triggered piecewise hashing (Kornblum, 2006): fingerprints robust to local edits.

A rolling hash of the last seven bytes determines chunk boundaries, so an edit only affects nearby
boundaries. Each chunk becomes one character of a signature. A fingerprint has the format
``block:fine:coarse``: the block size (mean chunk length), the signature at that size, and the
signature at twice that size.
"""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, length, levenshtein, lit, split, when

from rowtide.llm.arrays import splitmix64
from rowtide.llm.tasks import map_texts

WINDOW_BYTES = 7
MIN_BLOCK = 3
SIGNATURE_LENGTH = 64
"""Target signature length, used to choose the block size. Texts with more chunks exceed it."""

_BASE64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_SYMBOLS = np.frombuffer(_BASE64.encode(), np.uint8)


def piecewise_hash(text: Column | str) -> Column:
    """Return the fingerprint of the whole text, or ``3::`` for null or empty text."""
    return map_texts(_compute_fingerprints, "string", text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    Signatures with the same block size are compared by edit distance, and the best score is used.
    Fingerprints whose block sizes differ by more than a factor of two are not comparable and score 0.
    """
    left_block_size, left_fine, left_coarse = _parts(left)
    right_block_size, right_fine, right_coarse = _parts(right)
    best_score = greatest(
        _edit_similarity(left_fine, right_fine),
        _edit_similarity(left_coarse, right_coarse),
    )
    return (
        when(left_block_size == right_block_size, best_score)
        .when(
            left_block_size * 2 == right_block_size,
            _edit_similarity(left_coarse, right_fine),
        )
        .when(
            left_block_size == right_block_size * 2,
            _edit_similarity(left_fine, right_coarse),
        )
        .when(left_block_size != right_block_size, 0.0)
    )


def compare_versions(docs: DataFrame, versions: Mapping[str, str]) -> DataFrame:
    """Fingerprint each ``text`` and score its similarity to other text columns in the same row.

    ``versions`` maps each label to a text column. Adds ``fingerprint`` and, per label,
    ``<label>_fingerprint`` and ``near_<label>``, replacing any existing columns with those names.
    """
    hash_cols = {
        f"{label}_fingerprint": piecewise_hash(text_col)
        for label, text_col in versions.items()
    }
    score_cols = {
        f"near_{label}": fingerprint_similarity("fingerprint", f"{label}_fingerprint")
        for label in versions
    }
    return docs.withColumns(
        {"fingerprint": piecewise_hash("text"), **hash_cols}
    ).withColumns(score_cols)


def _parts(fingerprint: Column | str) -> tuple[Column, Column, Column]:
    parts = split(fingerprint, ":")
    return parts[0].cast("long"), parts[1], parts[2]


def _edit_similarity(left: Column, right: Column) -> Column:
    max_length = greatest(length(left), length(right), lit(1))
    return 1 - levenshtein(left, right) / max_length


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(_fingerprint, texts.cast(pa.large_binary()).to_pylist()), pa.string()
    )


def _fingerprint(data: bytes) -> str:
    if not data:
        return f"{MIN_BLOCK}::"
    # Read overlapping eight-byte integers and shift out the oldest byte to get seven-byte windows.
    windows = (
        np.ndarray(len(data), "<u8", bytes(WINDOW_BYTES) + data, strides=(1,)) >> 8
    )
    hashes = splitmix64(windows)
    block_size = MIN_BLOCK
    while block_size * SIGNATURE_LENGTH < len(data):
        block_size *= 2
    while (
        block_size > MIN_BLOCK
        and len(_cuts(hashes, block_size)) < SIGNATURE_LENGTH // 2
    ):
        block_size //= 2
    return f"{block_size}:{_compute_signature(hashes, block_size)}:{_compute_signature(hashes, 2 * block_size)}"


def _cuts(rolling_hashes: np.ndarray, block_size: int) -> np.ndarray:
    """Return the start offsets of all chunks but the first. About one byte in ``block_size`` ends a chunk."""
    return np.flatnonzero(rolling_hashes[:-1] < 2**64 // block_size) + 1


def _pieces(rolling_hashes: np.ndarray, block_size: int) -> np.ndarray:
    """Return the hash of every chunk, including the trailing one.

    A repeated line containing a boundary would dominate the signature, so when there are too many
    chunks, each run of previously seen chunks is hashed as one. First occurrences are never merged.
    """
    hashes = np.add.reduceat(
        rolling_hashes, np.append(0, _cuts(rolling_hashes, block_size))
    )
    if len(hashes) <= SIGNATURE_LENGTH:
        return hashes
    is_first_seen = np.zeros(len(hashes), bool)
    is_first_seen[np.unique(hashes, return_index=True)[1]] = True
    return np.add.reduceat(
        hashes, np.flatnonzero(is_first_seen | np.roll(is_first_seen, 1))
    )


def _compute_signature(rolling_hashes: np.ndarray, block_size: int) -> str:
    """Encode each chunk hash as one Base64 character."""
    return _SYMBOLS[_pieces(rolling_hashes, block_size) % 64].tobytes().decode()
