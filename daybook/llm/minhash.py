"""Word shingles and their b-bit MinHash signatures (Li and König 2010)."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil, log, log1p, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from daybook.llm.arrays import (
    run_start_mask,
    explode_indices,
    mix64,
    lengths_to_offsets,
)

# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
BAND_MISS_PROBABILITY = 1e-6

# A candidate is filtered out only if its estimated similarity is this many standard errors below the threshold.
PREFILTER_STD_ERRORS = 5.5

# The low bits of a band key store the band index.
BAND_NUMBERS = 1024

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """A MinHash scheme defined by its shingle size, Jaccard similarity threshold and signature dimensions."""

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 256
    bits: int = 2

    def __post_init__(self):
        if self.permutations % 64 or not 0 < self.permutations <= BAND_NUMBERS:
            raise ValueError(
                f"permutations must be a multiple of 64, up to {BAND_NUMBERS}"
            )
        if self.shingle_words < 1 or self.bits < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words and bits must be positive, and the threshold above 0 and at most 1"
            )
        if self._bands_for(1) > self.permutations:
            raise ValueError("so low a threshold needs more permutations")

    @property
    def band_shape(self) -> tuple[int, int]:
        """The number of LSH bands and rows per band, using as many rows as the permutation count allows."""
        rows = 1
        while (rows + 1) * self._bands_for(rows + 1) <= self.permutations:
            rows += 1
        return self._bands_for(rows), rows

    @property
    def least_estimate(self) -> float:
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        return self.threshold - PREFILTER_STD_ERRORS * sqrt(
            match_prob * (1 - match_prob) / self.permutations
        ) / (1 - collision_prob)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, with offsets.

        Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than `shingle_words` words
        yields a single shingle, or none if it has no words.
        """
        word_hashes, word_offsets = _word_hashes(texts)
        word_counts = np.diff(word_offsets)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        text_index, shingle_index = explode_indices(shingle_counts)
        starts = word_offsets[text_index] + shingle_index
        text_lengths = word_counts[text_index]
        hashes = word_hashes[starts]
        for position in range(1, self.shingle_words):
            hashes = np.where(
                position < text_lengths,
                mix64(hashes) + word_hashes.take(starts + position, mode="clip"),
                hashes,
            )
        hashes = mix64(hashes)
        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = run_start_mask(hashes) | (shingle_index == 0)
        return (
            hashes[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    def minima(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum hash under each permutation, remixed so that its low bits are uniform."""
        multipliers = (
            mix64(
                np.arange(1, self.permutations + 1, dtype=np.uint64) * _GOLDEN_RATIO
            ).astype(np.uint32)
            | 1
        )
        values = hashes.astype(np.uint32) | 1
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((self.permutations, len(offsets) - 1), np.uint64)
        permuted = np.empty_like(values)
        for row, multiplier in zip(min_hashes, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), offsets[non_empty]
            )
        return mix64(np.ascontiguousarray(min_hashes.T))

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into 64-bit words by bit plane, least significant first."""
        bit_planes = np.hstack(
            [((min_hashes >> bit) & 1).astype(np.uint8) for bit in range(self.bits)]
        )
        return np.packbits(bit_planes, axis=1).view(np.int64)

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        bands, rows = self.band_shape
        keys = np.zeros((len(min_hashes), bands), np.uint64)
        for row in range(rows):
            keys = mix64(keys + min_hashes[:, row * bands : (row + 1) * bands])
        return (keys * BAND_NUMBERS + np.arange(bands, dtype=np.uint64)).view(np.int64)

    def estimates(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from the fraction of mismatched b-bit values, corrected for chance collisions."""
        bit_planes = (
            (candidates ^ signature)
            .view(np.uint64)
            .reshape(len(candidates), self.bits, self.permutations // 64)
        )
        return (
            1
            - np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(axis=1)
            / self._differing_if_disjoint
        )

    def estimate_formula(self, one: str, other: str) -> str:
        """Return the SQL equivalent of `estimates` for two signature columns."""
        words_per_plane = self.permutations // 64
        word_indices = (
            range(word, self.bits * words_per_plane, words_per_plane)
            for word in range(words_per_plane)
        )
        mismatch_exprs = (
            " | ".join(f"({one}[{i}] ^ {other}[{i}])" for i in indices)
            for indices in word_indices
        )
        return f"1 - ({' + '.join(f'bit_count({expr})' for expr in mismatch_exprs)}) / {self._differing_if_disjoint}D"

    @property
    def _differing_if_disjoint(self) -> float:
        return self.permutations * (1 - 2.0**-self.bits)

    def _bands_for(self, rows: int) -> int:
        return (
            1
            if self.threshold == 1
            else ceil(log(BAND_MISS_PROBABILITY) / log1p(-(self.threshold**rows)))
        )


class JaccardVerifier:
    """Checks whether two sorted shingle sets meet a Jaccard threshold, using integer arithmetic so that ties match."""

    def __init__(self, threshold: float):
        self._part, self._whole = Fraction(str(threshold)).as_integer_ratio()

    def __call__(self, one: np.ndarray, other: np.ndarray) -> bool:
        if self._whole * min(len(one), len(other)) < self._part * max(
            len(one), len(other)
        ):
            return False
        intersection_size = int(
            np.count_nonzero(other.take(other.searchsorted(one), mode="clip") == one)
        )
        return self._whole * intersection_size >= self._part * (
            len(one) + len(other) - intersection_size
        )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    # Exclude the empty strings produced by leading or trailing whitespace.
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return (
        hashes[codes[is_word]],
        lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        ],
    )
