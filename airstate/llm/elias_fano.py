"""Elias-Fano encoding of non-decreasing integers, with vectorized lookups on the encoded data."""

from typing import NamedTuple

import numpy as np


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bits (at most 56) of each value and append eight padding bytes."""
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
    return np.append(np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8))


def unpack_bits(packed: np.ndarray, width: int, indices: np.ndarray) -> np.ndarray:
    """Read the values at ``indices`` from a buffer created by ``pack_bits``."""
    unaligned_words = np.ndarray(len(packed) - 7, "<i8", packed, strides=1)
    bit_offsets = indices * width
    return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << width) - 1


class EliasFano(NamedTuple):
    """Stores low bits verbatim and high bits in unary, using about 2 + log2(gap) bits per value.

    The value at index ``i`` sets bit ``i + (value >> low_width)`` of ``high``. ``ones_before``
    holds the number of set bits before each word of ``high``.
    """

    low_width: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty array of fewer than 2 ** 32 values."""
        low_width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        set_positions = (values >> low_width) + np.arange(len(values))
        bits = np.zeros((set_positions[-1] // 64 + 2) * 64, bool)
        bits[set_positions] = True
        high = np.packbits(bits, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(high)
        ones_before = np.cumsum(popcounts, dtype=np.uint32) - popcounts
        return cls(low_width, pack_bits(values, low_width), high, ones_before)

    def at(self, indices: np.ndarray) -> np.ndarray:
        high = self._select(indices, ones=True) - indices
        return high << self.low_width | unpack_bits(self.low, self.low_width, indices)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        # A zero ends each bucket of equal high bits. The last word is all zeros (empty buckets).
        last_bucket = 64 * len(self.high) - int(self.ones_before[-1]) - 1
        bucket = np.minimum(values >> self.low_width, last_bucket)
        lower = np.where(
            bucket > 0,
            self._select(np.maximum(bucket - 1, 0), ones=False) + 1 - bucket,
            0,
        )
        upper = self._select(bucket, ones=False) - bucket

        target_low = values & (1 << self.low_width) - 1
        is_equal = np.zeros(len(values), bool)
        active = np.flatnonzero(lower < upper)
        while len(active):
            start, stop = lower[active], upper[active]
            middle = (start + stop) >> 1
            diff = unpack_bits(self.low, self.low_width, middle) - target_low[active]
            is_equal[active[diff == 0]] = True
            start = np.where(diff < 0, middle + 1, start)
            stop = np.where(diff < 0, stop, middle)
            lower[active], upper[active] = start, stop
            active = active[start < stop]
        return lower, is_equal

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the positions of the one bits (or zero bits) with the given zero-based ranks."""
        prefix_counts = self.ones_before.astype(np.int64)
        if not ones:
            prefix_counts = 64 * np.arange(len(prefix_counts)) - prefix_counts
        word_indices = np.searchsorted(prefix_counts, ranks, side="right") - 1
        bits = self.high[word_indices] if ones else ~self.high[word_indices]
        rank_in_word = (ranks - prefix_counts[word_indices]).astype(np.uint8)
        position = np.zeros(len(word_indices), np.uint8)
        for step in np.array([32, 16, 8, 4, 2, 1], np.uint8):
            position += step * (
                np.bitwise_count(bits << (64 - step - position)) <= rank_in_word
            )
        return 64 * word_indices + position
