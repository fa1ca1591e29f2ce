"""A keyed permutation of ``0 .. size - 1`` that any task can evaluate without a lookup table."""

import hashlib
from collections.abc import Sequence

import numpy as np

from airstate.llm.tasks import splitmix64

_NUM_ROUNDS = 8


class Permutation:
    """A balanced Feistel network over the smallest power of four that covers ``size``.

    Out-of-range outputs are permuted again until they are in range ("cycle-walking", Black and
    Rogaway, 2002), which takes under four passes on average. Not cryptographically secure.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half = max(1, ((size - 1).bit_length() + 1) // 2)
        self._keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _NUM_ROUNDS), "<u8"
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._keys)

    def inverse(self, permuted_indices: np.ndarray) -> np.ndarray:
        return self._walk(permuted_indices, self._keys[::-1])

    def _walk(self, indices: np.ndarray, round_keys: Sequence[np.uint64]) -> np.ndarray:
        values = indices.astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self._size - 1} are permuted."
            )
        mask = (1 << self._half) - 1
        active = np.arange(len(values))
        while len(active):
            left = values[active] >> self._half
            right = values[active] & mask
            for key in round_keys:
                left, right = right, left ^ splitmix64(right ^ key) & mask
            values[active] = right << self._half | left
            active = active[values[active] >= self._size]
        return values.astype(np.int64)
