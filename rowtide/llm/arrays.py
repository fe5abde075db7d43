"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator, Sequence

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_sequence(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def steps(count: int, batch_size: int) -> Iterator[slice]:
    """Split ``count`` elements into slices of up to ``batch_size`` to limit temporary memory."""
    return (
        slice(start, min(start + batch_size, count))
        for start in range(0, count, batch_size)
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def batch_by_length(
    lengths: np.ndarray, batch_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(length, indices)`` of equal-length sequences, about ``batch_size`` elements at once.

    Each batch fills a matrix without padding. Empty sequences are skipped.
    """
    counts = np.bincount(lengths)
    order = np.argsort(lengths.astype(np.min_scalar_type(len(counts))), kind="stable")
    offsets = lengths_to_offsets(counts)
    for length in (np.flatnonzero(counts[1:]) + 1).tolist():
        indices = order[offsets[length] : offsets[length + 1]]
        for batch in steps(len(indices), max(batch_size // length, 1)):
            yield length, indices[batch]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to a well-mixed uint64 using the SplitMix64 output function."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> 30
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> 27
    hashes *= np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def unique_columns(rows: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the unique columns in lexicographic order, and the inverse indices."""
    max_key_bits = 64 - len(rows[0]).bit_length()
    keys = np.zeros(len(rows[0]), np.uint64)
    for row in rows:
        if _max_bit_length(keys) + _max_bit_length(row) > max_key_bits:
            keys = _unique_keys(keys)[1].astype(np.uint64)
        keys <<= _max_bit_length(row)
        keys |= row
    return _unique_keys(keys)


def _unique_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unique and inverse indices; for speed, pack positions into low bits when they fit."""
    position_bits = len(keys).bit_length()
    if _max_bit_length(keys) + position_bits > 64:
        return np.unique(keys, return_index=True, return_inverse=True)[1:]
    packed = keys << position_bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & (2**position_bits - 1)).view(np.int64)
    is_run_start = run_start_mask(packed >> position_bits)
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return order[is_run_start], inverse


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()
