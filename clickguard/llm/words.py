"""Word splitting and shingling. Words are delimited by ASCII whitespace (space and U+0009 to U+000D)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickguard.llm.arrays import (
    factorise,
    lengths_to_offsets,
    parent_indices,
    sequence_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Shingles:
    """Word shingles, ordered by text. Each has a row in ``word_ids`` and its first word's position in ``starts``."""

    word_ids: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    def numbers(self) -> np.ndarray:
        """Return an id for each shingle. Ids are not hashes: they match if and only if the shingles are equal."""
        shingle_ids, *remaining_columns = self.word_ids.T
        for word_ids in remaining_columns:
            shingle_ids = factorise(shingle_ids << 32 | word_ids)
        return shingle_ids

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, shingle id) pairs as two parallel arrays."""
        packed_pairs, _ = np.unique_counts(
            parent_indices(self.offsets) << 32 | self.numbers()
        )
        return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts. ``ids`` index into ``spellings``, the distinct words."""

    ids: np.ndarray
    offsets: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words. ``texts`` must not contain nulls."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = np.asarray(pc.binary_length(parts.values)) > 0
        words = parts.values.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[np.asarray(parts.offsets)]
        return cls(np.asarray(words.indices, np.int64), offsets, words.dictionary)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def total(self, word_values: pa.Array) -> np.ndarray:
        """Sum a metric over the words of each text, given one value per distinct word."""
        return sequence_sums(np.asarray(word_values)[self.ids], self.offsets)

    def shingles(self, width: int) -> Shingles:
        """Return all ``width``-word shingles. A shorter non-empty text gives one, padded with id ``len(spellings)``."""
        counts = self.counts()
        offsets = lengths_to_offsets(np.maximum(counts - width + 1, counts > 0))
        text_indices = parent_indices(offsets)
        starts = np.arange(offsets[-1]) + (self.offsets - offsets)[text_indices]
        positions = starts + np.arange(width)[:, None]
        in_bounds = positions < self.offsets[text_indices + 1]
        return Shingles(
            np.where(
                in_bounds, self.ids.take(positions, mode="clip"), len(self.spellings)
            ).T,
            starts,
            offsets,
        )

    def repeated(self, width: int) -> np.ndarray:
        """Count the words covered by ``width``-word shingles repeated within each text, including first occurrences."""
        shingles = self.shingles(width)
        shingle_ids = factorise(
            parent_indices(shingles.offsets) << 32 | shingles.numbers()
        )
        covered = np.zeros(len(self.ids), bool)
        covered[
            shingles.starts[np.bincount(shingle_ids)[shingle_ids] > 1, None]
            + np.arange(width)
        ] = True
        return sequence_sums(covered, self.offsets)
