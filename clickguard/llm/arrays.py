"""NumPy helpers for ragged arrays: variable-length sequences stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sequence_sums(
    values: np.ndarray | pa.Array, offsets: np.ndarray | pa.Array
) -> np.ndarray:
    """Sum each sequence of integers or booleans. Empty sequences sum to 0."""
    return np.diff(lengths_to_offsets(np.asarray(values))[np.asarray(offsets)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def substitute(index_lists: pa.ListArray, replacements: pa.ListArray) -> pa.ListArray:
    """Replace each index ``i`` in ``index_lists`` with all elements of ``replacements[i]``."""
    replaced = replacements.take(index_lists.values)
    return pa.ListArray.from_arrays(
        replaced.offsets.take(index_lists.offsets), replaced.values
    )


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array without nulls, and their offsets."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Rebuild an Arrow array from ``to_raw_bytes`` output; ``data_type`` is ``pa.string()`` or ``pa.binary()``."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def factorise(keys: np.ndarray | pa.Array) -> np.ndarray:
    """Encode the keys as zero-based integer codes in order of first appearance."""
    return np.asarray(pa.array(keys).dictionary_encode().indices, np.int64)


def is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking every occurrence of a key after its first."""
    return np.diff(np.maximum.accumulate(factorise(keys)), prepend=-1) == 0


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers that mixes all bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def extend_hash(hashes: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Update each polynomial hash with one more unsigned value. The high bits are the best mixed."""
    return (np.uint64(hashes) + values) * 0x9E3779B97F4A7C15


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each row along the last axis."""
    hashes = 1
    for column in np.moveaxis(matrix, -1, 0):
        hashes = splitmix64(extend_hash(hashes, column))
    return hashes


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with ``height`` rows, stored in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, which has one entry per column."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def weighted_sum(self, weights: np.ndarray, width: int) -> np.ndarray:
        """Return the weighted sum of the rows, given one weight per row."""
        return np.bincount(self.columns, self.values * weights[self.rows], width)

    def normalised(self) -> SparseMatrix:
        """Return the matrix with each row scaled to unit L2 norm."""
        norms = np.sqrt(np.bincount(self.rows, self.values**2, self.height))
        return replace(self, values=self.values / norms[self.rows])
