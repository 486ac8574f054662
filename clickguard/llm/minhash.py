"""Circulant MinHash (Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation", 2022).

Classic MinHash needs one permutation per signature element. C-MinHash needs only two: an initial permutation
randomises the set, and a second one, circularly shifted by one position per element, yields all the minimum hashes.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from clickguard.errors import SettingsError
from clickguard.llm.arrays import (
    to_list_array,
    hash_rows,
    is_duplicate,
    lengths_to_offsets,
    parent_indices,
)
from clickguard.llm.words import Shingles, Words

# Size of the hash space that shingles are mapped into and that the permutations act on.
HASH_SPACE_SIZE = 1 << 20

_SHINGLES_PER_BATCH = 1024


def _hash_shingles(texts: pa.Array, shingle_words: int) -> tuple[Shingles, np.ndarray]:
    """Return all shingles of the texts and their hashes, which are deterministic across tasks."""
    words = Words.of(pc.ascii_lower(texts))
    shingles = words.shingles(shingle_words)
    word_bytes = words.spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.array([*map(zlib.crc32, word_bytes), 0], np.uint64)
    return shingles, hash_rows(word_hashes[shingles.word_ids])


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if their shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is a sequence of ``shingle_words`` ASCII-lowercased words; a shorter text is a single shingle.
    The number of LSH bands is chosen so that a pair exactly at the threshold is missed with a probability of at most
    ``miss_probability``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    rows_per_band: int = 6
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise SettingsError(
                "the threshold and the miss probability must lie between 0 and 1"
            )
        if min(self.shingle_words, self.rows_per_band) < 1:
            raise SettingsError("shingles and bands can't be empty")

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        band_miss_probability = 1 - self.threshold**self.rows_per_band
        return (
            math.ceil(math.log(self.miss_probability, band_miss_probability))
            if band_miss_probability
            else 1
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for comparisons without rounding error."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def hashed_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the hashes of each text's distinct shingles."""
        shingles, hashes = _hash_shingles(texts, self.shingle_words)
        is_first = ~is_duplicate(
            parent_indices(shingles.offsets) << 32 | shingles.numbers()
        )
        return to_list_array(
            hashes[is_first].view(np.int64),
            lengths_to_offsets(is_first)[shingles.offsets],
        )

    def links(self, texts: pa.Array) -> np.ndarray:
        """Return the adjacency matrix of matching texts, using exact Jaccard similarity on the full shingle sets.

        The number of texts must be bounded, and each must contain at least one word.
        """
        text_ids, shingle_ids = (
            Words.of(pc.ascii_lower(texts)).shingles(self.shingle_words).sets()
        )
        set_sizes = np.bincount(text_ids, minlength=len(texts))
        is_shared = np.bincount(shingle_ids) > 1
        mask = is_shared[shingle_ids]
        text_ids, (batch_ids, columns) = text_ids[mask], np.divmod(
            np.cumsum(is_shared)[shingle_ids[mask]] - 1, _SHINGLES_PER_BATCH
        )
        intersection_sizes = np.zeros((len(texts), len(texts)))
        for batch_id in range(batch_ids.max(initial=-1) + 1):
            incidence = np.zeros((len(texts), _SHINGLES_PER_BATCH), np.float32)
            incidence[
                text_ids[batch_ids == batch_id], columns[batch_ids == batch_id]
            ] = 1
            intersection_sizes += incidence @ incidence.T
        np.fill_diagonal(intersection_sizes, set_sizes)
        numerator, denominator = self.ratio
        return (
            denominator + numerator
        ) * intersection_sizes >= numerator * np.add.outer(set_sizes, set_sizes)


class MinHasher:
    """Computes MinHash signatures and LSH band keys. The permutations are generated lazily from the seed."""

    def __init__(self, similarity: SimilarityConfig) -> None:
        self._similarity = similarity
        self._length = similarity.bands * similarity.rows_per_band
        self._drawn: tuple[np.ndarray, np.ndarray] | None = None

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first permutation and a view whose column k is the second one circularly shifted by k."""
        if self._drawn is None:
            rng = np.random.default_rng(self._similarity.seed)
            first, second = (
                rng.permutation(np.arange(HASH_SPACE_SIZE, dtype=np.uint32))
                for _ in range(2)
            )
            self._drawn = first, sliding_window_view(
                np.append(second, second[: self._length - 1]), self._length
            )
        return self._drawn

    def signatures(self, positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one MinHash signature row for each set of positions in the hash space."""
        first, shifted = self.permutations()
        permuted = first[positions]
        signatures = np.full(
            (len(offsets) - 1, self._length), HASH_SPACE_SIZE, np.uint32
        )
        for row, (start, end) in zip(signatures, pairwise(offsets.tolist())):
            for i in range(start, end, _SHINGLES_PER_BATCH):
                np.minimum(
                    row,
                    shifted[permuted[i : min(i + _SHINGLES_PER_BATCH, end)]].min(
                        axis=0
                    ),
                    out=row,
                )
        return signatures

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's exact distinct shingle count and a row of LSH bucket keys, one per band."""
        n_bands = self._similarity.bands
        shingles, hashes = _hash_shingles(texts, self._similarity.shingle_words)
        signatures = self.signatures(hashes % HASH_SPACE_SIZE, shingles.offsets)
        buckets = hash_rows(signatures.reshape(len(texts), n_bands, -1)).view(
            np.int64
        ) ^ np.arange(n_bands)
        return np.bincount(shingles.sets()[0], minlength=len(texts)), buckets
