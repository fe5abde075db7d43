"""Elias-Fano encoding of non-decreasing integers, with vectorized lookups on the encoded data.

``n`` values below ``u`` take about ``2 + log2(u / n)`` bits each. The low bits are bit-packed.
The high part of value ``i``, plus ``i``, is the position of the ``i``-th set bit of a bit vector.
"""

from functools import cached_property

import numpy as np

from rowtide.llm.arrays import lengths_to_offsets, steps

_HEADER_WORDS = 3
_BISECTIONS_PER_PASS = 3
_VALUES_PER_STEP = 2**16


class EliasFano:
    """A view over a buffer produced by :meth:`encode`. The buffer may be memory-mapped."""

    def __init__(self, encoded: np.ndarray):
        words = encoded.view("<u8")
        self._size, self._width, num_high_words = words[:_HEADER_WORDS].tolist()
        self._highs = words[_HEADER_WORDS:][:num_high_words]
        low_words = words[_HEADER_WORDS + num_high_words :]
        self._low_windows = np.ndarray(
            low_words.nbytes - 7, "<i8", low_words, strides=(1,)
        )

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode ``values`` as bytes. They must be non-negative, non-decreasing and below 2^56."""
        values = np.ascontiguousarray(values, "<i8")
        max_value = int(values.max(initial=0))
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        high_bits = np.zeros(
            ((max_value >> width) + len(values)) // 64 * 64 + 128, bool
        )
        high_bits[(values >> width) + np.arange(len(values))] = True
        header = np.array([len(values), width, len(high_bits) // 64], "<u8").view(
            np.uint8
        )
        parts = [header, np.packbits(high_bits, bitorder="little")]
        for chunk in steps(len(values), _VALUES_PER_STEP):
            value_bits = np.unpackbits(values[chunk].view(np.uint8), bitorder="little")
            parts.append(
                np.packbits(value_bits.reshape(-1, 64)[:, :width], bitorder="little")
            )
        return np.concatenate(
            [*parts, np.zeros(8 + -sum(map(len, parts)) % 8, np.uint8)]
        )

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._ones.select(positions) - positions) << self._width | self._low(
            positions
        )

    def successor(
        self,
        targets: np.ndarray,
        start: np.ndarray | int = 0,
        stop: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target, and an exact-match mask.

        The search is limited to positions in ``[start, stop)``. Zero bits terminate the buckets of
        values with the same high part, and the target's bucket is binary searched.
        """
        bucket = np.minimum(targets >> self._width, self._zeros.count - 1)
        target_low = targets & ((1 << self._width) - 1)
        first = (self._zeros.select(np.maximum(bucket - 1, 0)) - bucket + 1) * (
            bucket > 0
        )
        end = self._zeros.select(bucket) - bucket
        first = first.clip(start, stop)
        end = end.clip(start, stop)
        active = np.flatnonzero(end - first > 1)
        left = first[active]
        size = (end - first)[active]
        keys = target_low[active]
        while len(active):
            for _ in range(_BISECTIONS_PER_PASS):
                half = size >> 1
                left += half * (self._low(left + half) < keys)
                size -= half
            first[active], pending = left, np.flatnonzero(size > 1)
            active = active[pending]
            left = left[pending]
            size = size[pending]
            keys = keys[pending]
        first += (first < end) & (self._low(first) < target_low)
        return first, (first < end) & (self._low(first) == target_low)

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offset = positions * self._width
        return self._low_windows[bit_offset >> 3] >> (bit_offset & 7) & (
            (1 << self._width) - 1
        )

    @cached_property
    def _ones(self) -> "_SetBits":
        return _SetBits(self._highs)

    @cached_property
    def _zeros(self) -> "_SetBits":
        return _SetBits(~self._highs)


class _SetBits:
    """Select index that finds the n-th set bit in 64-bit words by sampling every fourth set bit."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._before = lengths_to_offsets(np.bitwise_count(words))
        self.count = int(self._before[-1])
        bits = np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
        self._samples = np.flatnonzero(bits)[::4].astype(np.min_scalar_type(len(bits)))
        self._windows = np.ndarray(
            words.nbytes, "<u8", np.pad(words, (0, 1)), strides=(1,)
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        sample_positions = self._samples[ranks >> 2]
        skip = ranks.astype(np.uint8) & 3
        window = self._windows[sample_positions >> 3] >> (sample_positions & 7)
        for num_cleared in range(3):
            window &= window - (skip > num_cleared)
        positions = (
            np.bitwise_count(~window & (window - 1)).astype(np.int64) + sample_positions
        )
        if len(misses := np.flatnonzero(window == 0)):
            positions[misses] = self._count_up_to(ranks[misses])
        return positions

    def _count_up_to(self, ranks: np.ndarray) -> np.ndarray:
        """Select bits that lie outside their sample's 64-bit window (the slow path)."""
        word_index = np.searchsorted(self._before, ranks, "right") - 1
        word = self._words[word_index]
        skip = (ranks - self._before[word_index]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(word & ((1 << half) - 1))
            in_upper_half = (skip >= lower_count).view(np.uint8)
            skip -= lower_count * in_upper_half
            word >>= in_upper_half * half
            bit_offset += in_upper_half * half
        return word_index * 64 + bit_offset
