"""Hashed character n-grams of lowercased words. Words are padded with spaces, and n-grams never span two words."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

from clickguard.llm.arrays import (
    SparseMatrix,
    extend_hash,
    lengths_to_offsets,
    parent_indices,
)

_SPACE = ord(" ")


def _normalise_char(char: str) -> int:
    category = unicodedata.category(char)
    return ord(char.lower()[0]) if category[0] in "LMN" or category == "Cs" else _SPACE


# Maps each UTF-16 code unit to its lowercase form if it is a word character, otherwise to a space.
_NORMALISATION_TABLE = np.array(
    [_normalise_char(chr(unit)) for unit in range(1 << 16)], np.uint16
)


def count_ngrams(
    texts: pa.Array, lengths: range, n_bits: int, prefix_mask: np.ndarray | None = None
) -> SparseMatrix:
    """Count the n-grams in each text. An n-gram's column index is a hash of ``n_bits`` bits (at most 44).

    An optional ``prefix_mask`` of 2 ** k booleans keeps only the columns whose top k bits index a true entry.
    """
    encoded = [f" {text} ".encode("utf-16-le") for text in texts.to_pylist()]
    code_units = _NORMALISATION_TABLE.take(np.frombuffer(b"".join(encoded), "<u2"))
    row_keys = (
        parent_indices(lengths_to_offsets([len(text) // 2 for text in encoded]))
        << n_bits
    )
    in_word = code_units != _SPACE
    hashes = np.ones(len(code_units), np.uint64)
    is_valid = in_word
    keys = []
    for length in range(1, min(max(lengths), len(code_units)) + 1):
        hashes = extend_hash(
            hashes[: len(code_units) - length + 1], code_units[length - 1 :]
        )
        if length == 2:
            is_valid = in_word[:-1] | in_word[1:]
        elif length > 2:
            is_valid = is_valid[:-1] & in_word[length - 2 : -1]
        if length in lengths:
            is_selected = (
                is_valid
                if prefix_mask is None
                else is_valid
                & prefix_mask.take(_first(hashes, len(prefix_mask).bit_length() - 1))
            )
            starts = np.flatnonzero(is_selected)
            keys.append(row_keys[starts] | _first(hashes[starts], n_bits))
    unique_keys, counts = np.unique(
        np.concatenate([row_keys[:0], *keys]), return_counts=True
    )
    return SparseMatrix(
        len(texts), unique_keys >> n_bits, unique_keys & (1 << n_bits) - 1, counts
    )


def _first(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    return (hashes >> 64 - n_bits).view(np.int64)
