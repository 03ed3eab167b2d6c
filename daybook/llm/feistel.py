"""A keyed permutation without a lookup table, so each task can compute any permuted index independently."""

import hashlib

import numpy as np

from daybook.llm.arrays import mix64

ROUNDS = 8


class FeistelPermutation:
    """A pseudorandom permutation of the integers from 0 to `size` - 1, determined by a key.

    A Feistel network permutes all integers of a given even bit width. Out-of-range results are re-encrypted
    until they fall in range. This cycle-walking is bijective and takes fewer than four steps on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._round_keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * ROUNDS), "<u8"
        )

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        permuted = numbers.astype(np.uint64)
        if np.any(permuted >= self.size):
            raise ValueError(f"only numbers from 0 to {self.size - 1} have a place")
        pending = np.arange(len(permuted))
        while len(pending):
            permuted[pending] = self._enciphered(permuted[pending])
            pending = pending[permuted[pending] >= self.size]
        return permuted.astype(np.int64)

    def _enciphered(self, numbers: np.ndarray) -> np.ndarray:
        mask = np.uint64(2**self._half_bits - 1)
        left = numbers >> self._half_bits
        right = numbers & mask
        for round_key in self._round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        return (left << self._half_bits) | right
