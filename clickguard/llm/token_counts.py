"""Byte-pair encoding (BPE) token counts, using a heap and a linked list. Token ids are never returned."""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickguard.llm.arrays import sequence_sums
from clickguard.llm.batches import sanitise_text, with_computed_columns
from clickguard.llm.vocabulary import (
    NO_TOKEN,
    TOKENISING_SLICE_BYTES,
    PieceCache,
    Vocabulary,
)


def merge_pairs(symbols: list[int], merges: list[dict[int, int]]) -> int:
    """Apply all BPE merges, lowest rank first and leftmost on ties, and return the number of merges.

    Runs in O(n log n) and modifies ``symbols`` in place, leaving the tokens with ``NO_TOKEN`` in the vacated slots.
    """
    heap = [
        (token, pos)
        for pos, (left, right) in enumerate(pairwise(symbols))
        if (token := merges[left].get(right))
    ]
    heapify(heap)
    # One sentinel serves both ends of the list, since it is also at index -1.
    symbols.append(NO_TOKEN)
    prev_pos = list(range(-1, len(symbols)))
    next_pos, n_merges = prev_pos[2:], 0
    while heap:
        token, pos = heappop(heap)
        second_pos = next_pos[pos]
        if merges[symbols[pos]].get(symbols[second_pos]) != token:
            continue
        left, right = prev_pos[pos], next_pos[second_pos]
        symbols[pos], symbols[second_pos] = token, NO_TOKEN
        next_pos[pos], prev_pos[right] = right, pos
        n_merges += 1
        if merged_token := merges[symbols[left]].get(token):
            heappush(heap, (merged_token, left))
        if merged_token := merges[token].get(symbols[right]):
            heappush(heap, (merged_token, pos))
    symbols.pop()
    return n_merges


class TokenCounter:
    """Counts the tokens in each piece as its symbols minus its merges. A special token counts as 1."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._merges = vocabulary.merges_by_left()
        self._pieces = PieceCache(
            vocabulary, pa.array([1] * len(vocabulary.specials), pa.int32())
        )

    def _count_pieces(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        pieces = (
            symbols[start:end].tolist() for start, end in pairwise(offsets.tolist())
        )
        return pa.array(
            [len(piece) - merge_pairs(piece, self._merges) for piece in pieces],
            pa.int32(),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. ``texts`` must not contain nulls."""
        piece_ids, piece_token_counts = self._pieces.split(texts, self._count_pieces)
        return sequence_sums(
            piece_token_counts.take(piece_ids.values), piece_ids.offsets
        )


def with_token_count(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, which is 0 for a null or empty text. Does not shuffle.

    BOS and EOS tokens are not added; a special token that appears in the text counts as one token.
    Duplicate rows are preserved, empty input gives empty output, and an existing ``n_tokens`` column is replaced.
    """
    counter = TokenCounter(vocabulary)

    def count_tokens(texts: pa.Array) -> list[np.ndarray]:
        return [counter.count(texts)]

    return with_computed_columns(
        docs,
        "n_tokens long",
        count_tokens,
        sanitise_text(text_col),
        slice_bytes=TOKENISING_SLICE_BYTES,
    )
