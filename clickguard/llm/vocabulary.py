"""Loading of BPE vocabularies in the ``tokenizers`` JSON format, and pre-tokenization of texts into pieces.

A piece is a segment of normalised text, such as a word, whose boundaries no token crosses. Pieces repeat often, so
each task caches its result for each piece.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from clickguard.errors import SettingsError
from clickguard.llm.arrays import (
    to_list_array,
    from_raw_bytes,
    to_raw_bytes,
    substitute,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A task resets its cache at this many pieces. Each slice is matched against the whole cache, so slices are large.
_REMEMBERED_PIECES = 500_000
TOKENISING_SLICE_BYTES = 2 << 20
_PIECES_PER_BATCH = 8192

# This byte never occurs in valid UTF-8, so it can distinguish special tokens from ordinary pieces.
_SPECIAL_TOKEN_MARKER = b"\xff"

# Byte-level vocabularies map these bytes to the same code points, and the rest to consecutive ones from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
CHAR_TO_BYTE = {
    chr(code_point): byte
    for code_point, byte in [
        *zip(_PRINTABLE, _PRINTABLE),
        *enumerate(_UNPRINTABLE, 0x100),
    ]
}
_TO_LATIN_1 = str.maketrans(CHAR_TO_BYTE)

NO_TOKEN = -1

# Letters unaffected by normalisation, with case mappings stable across Unicode versions: Latin-1 and basic Cyrillic.
_PLAIN_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿА-я]"
_PLAIN_WORD = f"^ ?{_PLAIN_LETTERS}+$"

# Lookup tables of guaranteed piece boundaries, by byte pair. A piece ends between an ASCII letter and a full stop or
# comma. A piece begins at whitespace followed by a byte that cannot start any Unicode whitespace character.
_ENDS_BETWEEN, _BEGINS_WITH = np.zeros((2, 256, 256), bool)
_ENDS_BETWEEN[np.ix_([*string.ascii_letters.encode()], [*b".,"])] = True
_BEGINS_WITH[
    np.ix_([*b" \t\n\v\f\r"], [*set(range(0x21, 256)) - {0xC2, 0xE1, 0xE2, 0xE3}])
] = True

_PROBE_TEXT = "It's  a Test.\nOf 12345 cuts,,\r\n\r\n\tÄnd \n more ! " + "".join(
    re.findall(_PLAIN_LETTERS, "".join(map(chr, range(0x500))))
)


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: ``tokens`` by id, and ``merges`` from id pairs to merged ids. A lower id means a lower rank."""

    tokens: list[str]
    merges: dict[tuple[int, int], int]
    specials: dict[str, int]
    inner_symbols: np.ndarray
    final_symbols: np.ndarray
    normalizer: normalizers.Normalizer
    pre_tokenizer: pre_tokenizers.PreTokenizer
    decodes_to_bytes: bool

    def merges_by_left(self) -> list[dict[int, int]]:
        """Return ``merges`` indexed by left token, then right token. ``NO_TOKEN`` is a valid index with no merges."""
        table: list[dict[int, int]] = [{} for _ in range(len(self.tokens) + 1)]
        for (left, right), token in self.merges.items():
            table[left][right] = token
        return table

    def cut(self, text: str) -> list[bytes]:
        """Split ordinary text into pieces with the tokenizer's own pipeline, whose Unicode tables define the result."""
        pieces = self.pre_tokenizer.pre_tokenize_str(
            self.normalizer.normalize_str(text)
        )
        return [piece.translate(_TO_LATIN_1).encode("latin-1") for piece, _ in pieces]

    def cut_spans(self, spans: pa.Array) -> pa.ListArray:
        """Split each span into pieces. Most spans are one plain word, hence one piece, and take a vectorised path."""
        is_plain = np.asarray(pc.match_substring_regex(spans, _PLAIN_WORD))
        words = spans.filter(is_plain)
        probe = b"".join(self.cut(" A"))
        words = words if b" " in probe else pc.ascii_ltrim_whitespace(words)
        words = words if b"A" in probe else pc.utf8_lower(words)
        plain_pieces = to_list_array(words.cast(pa.binary()), np.arange(len(words) + 1))

        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.specials, reverse=True))) or '(?!)'})"
        )

        def split_with_special_tokens(span: str) -> Iterator[bytes]:
            for part in special_pattern.split(span):
                yield from (
                    [_SPECIAL_TOKEN_MARKER + part.encode()]
                    if part in self.specials
                    else self.cut(part)
                )

        other_pieces = pa.array(
            [
                [*split_with_special_tokens(span)]
                for span in spans.filter(~is_plain).to_pylist()
            ],
            plain_pieces.type,
        )
        return pa.concat_arrays([other_pieces, plain_pieces]).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )


class PieceCache:
    """Per-task cache of one result per piece, seeded with ``special_results`` for the special tokens."""

    def __init__(self, vocabulary: Vocabulary, special_results: pa.Array) -> None:
        self._vocabulary = vocabulary
        self._start = (
            pa.array(
                [_SPECIAL_TOKEN_MARKER + text.encode() for text in vocabulary.specials],
                pa.binary(),
            ),
            special_results,
        )
        self._known = self._start

    def split(
        self,
        texts: pa.Array,
        compute_results: Callable[[np.ndarray, np.ndarray], pa.Array],
    ) -> tuple[pa.ListArray, pa.Array]:
        """Return each text as a list of piece ids, and the results indexed by piece id.

        ``compute_results`` is called for uncached pieces, with their symbols (single-byte token ids) and offsets.
        """
        cached_pieces, cached_results = (
            self._known if len(self._known[0]) < _REMEMBERED_PIECES else self._start
        )
        spans = _split_into_spans(texts)
        encoded_spans = spans.values.dictionary_encode()
        span_pieces = self._vocabulary.cut_spans(encoded_spans.dictionary)
        encoded_pieces = pa.concat_arrays(
            [cached_pieces, span_pieces.values]
        ).dictionary_encode()
        batch_starts = range(
            len(cached_pieces), len(encoded_pieces.dictionary), _PIECES_PER_BATCH
        )
        new_results = [
            compute_results(
                *self._symbols(
                    encoded_pieces.dictionary.slice(start, _PIECES_PER_BATCH)
                )
            )
            for start in batch_starts
        ]
        self._known = encoded_pieces.dictionary, pa.concat_arrays(
            [cached_results, *new_results]
        )
        piece_ids = pa.ListArray.from_arrays(
            span_pieces.offsets, encoded_pieces.indices[len(cached_pieces) :]
        )
        return (
            substitute(
                pa.ListArray.from_arrays(spans.offsets, encoded_spans.indices),
                piece_ids,
            ),
            self._known[1],
        )

    def _symbols(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_raw_bytes(pieces)
        symbols = self._vocabulary.inner_symbols[data]
        symbols[offsets[1:] - 1] = self._vocabulary.final_symbols[data[offsets[1:] - 1]]
        return symbols, offsets


def _split_into_spans(texts: pa.Array) -> pa.ListArray:
    """Split texts at guaranteed piece boundaries, which include most word boundaries."""
    data, offsets = to_raw_bytes(texts)
    byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _BEGINS_WITH.ravel()[byte_pairs]
    # Ignore the pair starting at a text's last byte, since its second byte belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= _ENDS_BETWEEN.ravel()[byte_pairs]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        from_raw_bytes(data, boundaries, pa.string()),
        np.searchsorted(boundaries, offsets),
    )


def _require(condition: bool, requirement: str) -> None:
    if not condition:
        raise SettingsError(f"unsupported vocabulary: it needs {requirement}")


def _build_symbol_table(token_to_id: dict[str, int], suffix: str) -> np.ndarray:
    _require(
        all(char + suffix in token_to_id for char in CHAR_TO_BYTE),
        "a token for every byte",
    )
    return np.array(
        [
            token_to_id[char + suffix]
            for char in sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        ],
        np.int32,
    )


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a byte-level BPE file from ``directory`` (default: ``$TOKENIZER_DIR``). Executors don't need the file.

    Truncation, padding and post-processor settings are ignored. Tokenizers that can't be matched exactly are rejected.
    """
    content = Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename).read_text(
        "utf-8"
    )
    spec = json.loads(content)
    tokenizer = Tokenizer.from_str(content)
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    decoder = (spec["decoder"] or {}).get("type")
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    match_options = ("single_word", "lstrip", "rstrip", "normalized")
    _require(
        model["type"] == "BPE" and not any(map(model.get, unsupported_options)),
        "a plain BPE model",
    )
    _require(
        '"ByteLevel"' in json.dumps(spec["pre_tokenizer"]), "a byte-level pre-tokenizer"
    )
    _require(decoder in (None, "ByteLevel"), "the byte-level decoder or none")
    _require(
        not any(
            any(map(token.get, match_options)) or re.search(r"[\s.,]", token["content"])
            for token in added_tokens
        ),
        "added tokens that are matched literally and have no white space, full stop or comma",
    )

    token_to_id = model["vocab"]
    specials = {token["content"]: token["id"] for token in added_tokens}
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    merges = {
        (token_to_id[left], token_to_id[right]): token_to_id[left + right]
        for left, right in pairs
    }
    is_sorted = all(earlier < later for earlier, later in pairwise(merges.values()))
    _require(
        is_sorted and all(max(pair) < token for pair, token in merges.items()),
        "ids in the order of its merges",
    )
    id_to_token = {
        token_id: token for token, token_id in (token_to_id | specials).items()
    }
    _require(max(id_to_token) == len(id_to_token) - 1, "ids without gaps")

    vocabulary = Vocabulary(
        tokens=[id_to_token[token_id] for token_id in range(len(id_to_token))],
        merges=merges,
        specials=specials,
        inner_symbols=_build_symbol_table(token_to_id, ""),
        final_symbols=_build_symbol_table(
            token_to_id, model.get("end_of_word_suffix") or ""
        ),
        normalizer=(
            normalizers.Sequence([])
            if tokenizer.normalizer is None
            else tokenizer.normalizer
        ),
        pre_tokenizer=tokenizer.pre_tokenizer,
        decodes_to_bytes=decoder is not None,
    )
    span_pieces = vocabulary.cut_spans(
        _split_into_spans(pa.array([_PROBE_TEXT])).values
    ).values.to_pylist()
    _require(
        span_pieces == vocabulary.cut(_PROBE_TEXT),
        "a pre-tokenizer that makes each word a piece",
    )
    return vocabulary
