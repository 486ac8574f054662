"""Byte-pair encoding (BPE) with speculative tokenisation and verification, plus decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
encoding the pair's concatenated text yields the same two tokens. The encoder runs a vectorised greedy longest match
over all pieces, verifies all adjacent pairs, and falls back to pairwise merging only for the pieces that fail.

Token ids use the training shard format: one binary value of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from clickguard.llm.arrays import (
    to_list_array,
    from_raw_bytes,
    lengths_to_offsets,
    parent_indices,
    to_raw_bytes,
    substitute,
)
from clickguard.llm.batches import sanitise_text, with_computed_columns
from clickguard.llm.token_counts import merge_pairs
from clickguard.llm.vocabulary import (
    CHAR_TO_BYTE,
    NO_TOKEN,
    TOKENISING_SLICE_BYTES,
    PieceCache,
    Vocabulary,
)

ID_TYPE = np.dtype("<u4")
_ENCODED = "token_ids binary, n_tokens long"
_DECODED = "decoded string"


class _PairTable:
    """A vectorised lookup table from integer pairs to integers. Missing pairs map to ``NO_TOKEN``."""

    def __init__(self, mapping: dict[tuple[int, int], int]) -> None:
        self._keys = pd.Index(
            [first << 32 | second for first, second in mapping], dtype=np.int64
        )
        self._values = np.array([*mapping.values(), NO_TOKEN])

    def __call__(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(firsts << 32 | seconds)]


class Encoder:
    """A BPE encoder that stores the vocabulary's merges as arrays and its tokens in a trie over symbols."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        special_ids = pa.array(
            [[token] for token in vocabulary.specials.values()], pa.list_(pa.uint32())
        )
        self._pieces = PieceCache(vocabulary, special_ids)
        self._merges_by_left = vocabulary.merges_by_left()
        self._merged = _PairTable(vocabulary.merges)
        merged_ids = np.array([*vocabulary.merges.values()], np.int64)
        self._halves = np.full((len(vocabulary.tokens), 2), NO_TOKEN)
        self._halves[merged_ids] = np.reshape([*vocabulary.merges], (-1, 2))
        # The merge rank of each token. Base symbols precede all merges.
        self._birth = np.full(len(vocabulary.tokens), NO_TOKEN)
        self._birth[merged_ids] = merged_ids

        # A token is unreachable if an earlier merge crosses the boundary between its halves, so never propose it.
        token_symbols = {
            symbol: (symbol,)
            for symbol in np.flatnonzero(self._birth == NO_TOKEN).tolist()
        }
        valid_merges = self._survive_side_by_side(*self._halves[merged_ids].T)
        for ((left, right), token), is_valid in zip(
            vocabulary.merges.items(), valid_merges
        ):
            if is_valid and left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        edges: dict[tuple[int, int], int] = {}
        terminal_nodes = []
        for symbols in token_symbols.values():
            node = 0
            for symbol in symbols:
                node = edges.setdefault((node, symbol), len(edges) + 1)
            terminal_nodes.append(node)
        self._child = _PairTable(edges)
        self._token_at = np.full(len(edges) + 1, NO_TOKEN)
        self._token_at[terminal_nodes] = [*token_symbols]

    def _survive_side_by_side(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether both tokens of each pair form without a merge crossing the boundary between them.

        Merges are undone in reverse rank order. After each step, the two tokens at the boundary must not have a
        merge of lower rank than the one just undone. On equal ranks, the leftmost merge applies first.
        """
        is_valid = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            can_unmerge = is_valid[pair_indices] & (
                np.maximum(self._birth[left], self._birth[right]) != NO_TOKEN
            )
            pair_indices = pair_indices[can_unmerge]
            left = left[can_unmerge]
            right = right[can_unmerge]
            unmerge_left = self._birth[left] > self._birth[right]
            min_rank = np.where(unmerge_left, left, right + 1)
            left = np.where(unmerge_left, self._halves[left, 1], left)
            right = np.where(unmerge_left, right, self._halves[right, 0])
            boundary_merge = self._merged(left, right)
            is_valid[pair_indices] = (boundary_merge == NO_TOKEN) | (
                boundary_merge >= min_rank
            )
        return is_valid

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair is the BPE encoding of its concatenated text."""
        return (self._merged(left, right) == NO_TOKEN) & self._survive_side_by_side(
            left, right
        )

    def propose(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenise each piece by greedy longest match, and return the token, if any, starting at each symbol."""
        piece_ends = np.repeat(offsets[1:], np.diff(offsets))
        longest_tokens, match_ends = np.empty((2, len(symbols)), np.int64)
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        length = 0
        while len(starts):
            nodes = self._child(nodes, symbols[starts + length])
            length = length + 1
            starts = starts[nodes != NO_TOKEN]
            nodes = nodes[nodes != NO_TOKEN]
            tokens = self._token_at[nodes]
            match_starts = starts[tokens != NO_TOKEN]
            longest_tokens[match_starts], match_ends[match_starts] = (
                tokens[tokens != NO_TOKEN],
                match_starts + length,
            )
            can_extend = starts + length < piece_ends[starts]
            starts = starts[can_extend]
            nodes = nodes[can_extend]

        proposal = np.full(len(symbols), NO_TOKEN)
        starts = offsets[:-1]
        while len(starts):
            proposal[starts] = longest_tokens[starts]
            starts = match_ends[starts[match_ends[starts] < piece_ends[starts]]]
        return proposal

    def _encode_pieces(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        tokens = self.propose(symbols, offsets)
        proposed = tokens[tokens != NO_TOKEN]
        piece_ids = parent_indices(offsets)[tokens != NO_TOKEN]
        pairs = np.flatnonzero(piece_ids[:-1] == piece_ids[1:])
        failed_pieces = np.unique(
            piece_ids[pairs[~self.compatible(proposed[pairs], proposed[pairs + 1])]]
        )
        for start, end in zip(
            offsets[failed_pieces].tolist(), offsets[failed_pieces + 1].tolist()
        ):
            piece_tokens = symbols[start:end].tolist()
            merge_pairs(piece_tokens, self._merges_by_left)
            tokens[start:end] = piece_tokens
        return to_list_array(
            tokens[tokens != NO_TOKEN].astype(ID_TYPE),
            lengths_to_offsets(tokens != NO_TOKEN)[offsets],
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. The input must not contain nulls."""
        return substitute(*self._pieces.split(texts, self._encode_pieces))


class Decoder:
    """A decoder that maps token ids to their bytes through a lookup table."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        def token_to_bytes(token: str) -> bytes:
            is_byte_level = vocabulary.decodes_to_bytes and CHAR_TO_BYTE.keys() >= set(
                token
            )
            return (
                bytes(map(CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()
            )

        self._spellings = pa.array(
            [*map(token_to_bytes, vocabulary.tokens)], pa.binary()
        )
        self._separator = b"" if vocabulary.decodes_to_bytes else b" "

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each sequence of token ids to text."""
        in_vocab = ids < len(self._spellings)
        joined = pc.binary_join(
            to_list_array(
                self._spellings.take(ids[in_vocab]),
                lengths_to_offsets(in_vocab)[offsets],
            ),
            self._separator,
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def _pack_ids(ids: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Pack each list of ids into one binary value, and return the values with their token counts."""
    values = np.asarray(ids.values, ID_TYPE)
    offsets = np.asarray(ids.offsets, np.int64)
    return from_raw_bytes(values, offsets * ID_TYPE.itemsize, pa.binary()), np.diff(
        offsets
    )


def _unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of token ids and row offsets."""
    data, offsets = to_raw_bytes(packed)
    if (offsets % ID_TYPE.itemsize).any():
        raise ValueError("a value isn't a whole number of 32-bit token ids")
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def with_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Add the packed ``token_ids`` and ``n_tokens`` without a shuffle. Null or empty text yields no tokens.

    No BOS or EOS token is added; a special token's string in the text is encoded as that token.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with these names are replaced.
    """
    encoder = Encoder(vocabulary)

    def encode(texts: pa.Array) -> tuple:
        return _pack_ids(encoder.encode(texts))

    return with_computed_columns(
        docs,
        _ENCODED,
        encode,
        sanitise_text(text_col),
        slice_bytes=TOKENISING_SLICE_BYTES,
    )


def with_decoded_text(
    df: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed token ids, including special tokens, into a ``decoded`` column without a shuffle.

    If the vocabulary has no decoder, its token strings are joined with spaces. Null decodes to an empty string,
    unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD. A value whose length isn't a multiple of
    the id size raises an error.
    """
    decoder = Decoder(vocabulary)

    def decode(packed: pa.Array) -> list:
        return [decoder.decode(*_unpack_ids(packed))]

    return with_computed_columns(df, _DECODED, decode, coalesce(ids_col, lit(b"")))


def with_round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Combine ``with_token_ids`` and ``with_decoded_text``, using one Python process per task instead of two."""
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> tuple:
        packed, counts = _pack_ids(encoder.encode(texts))
        return packed, counts, decoder.decode(*_unpack_ids(packed))

    schema = f"{_ENCODED}, {_DECODED}"
    return with_computed_columns(
        docs,
        schema,
        encode_and_decode,
        sanitise_text(text_col),
        slice_bytes=TOKENISING_SLICE_BYTES,
    )
