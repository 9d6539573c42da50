"""A keyed permutation of 0 to n - 1 that each task can evaluate independently (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

from sitelabels.llm.arrays import mix64


class FeistelPermutation:
    """An eight-round balanced Feistel network over the smallest even bit width that covers the range.

    Out-of-range outputs are permuted again (cycle walking). The walk stays on the input value's cycle, so it
    always terminates, and it takes fewer than four steps on average.
    """

    def __init__(self, size: int, key: int):
        self.size = size
        self.half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self.round_keys = np.frombuffer(
            hashlib.blake2b(str(key).encode()).digest(), "<u8"
        )

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, lambda block: self._rounds(block, self.round_keys))

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(
            values, lambda block: self._rounds(block, self.round_keys[::-1])
        )

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        if np.any((values < 0) | (values >= self.size)):
            raise ValueError(
                f"Only values below {self.size} have a place in this permutation"
            )
        permuted = values.astype(np.uint64)
        pending = np.arange(len(values))
        while len(pending):
            permuted[pending] = permute(permuted[pending])
            pending = pending[permuted[pending] >= self.size]
        return permuted.astype(np.int64)

    def _rounds(self, block: np.ndarray, keys: np.ndarray) -> np.ndarray:
        mask = (1 << self.half_bits) - 1
        left = block >> self.half_bits
        right = block & mask
        for key in keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        return (right << self.half_bits) | left
