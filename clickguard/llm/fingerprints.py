"""Similarity digests from improbable features, after Roussev, "Data Fingerprinting with Similarity Digests" (2010).

Each sliding window of bytes is ranked by the rarity of its entropy in the corpus. A window that is the rarest in
enough surrounding neighbourhoods becomes a feature, so edits elsewhere don't affect its selection. Features are hashed
into a sequence of small Bloom filters, and digests are compared by their bit overlap above that expected by chance.
"""

from __future__ import annotations

import base64
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from clickguard.llm.arrays import hash_rows, is_duplicate, factorise, lengths_to_offsets
from clickguard.llm.batches import count_keys, sanitise_text, with_computed_columns

WINDOW_BYTES = 32
NEIGHBOURHOOD = 32
MIN_POPULARITY = 8

# Entropy is quantised from 0 (one repeated byte) to 1000 (all distinct). Windows below MIN_GRADE are uninformative.
ENTROPY_GRADES = 1001
MIN_GRADE = 250

FILTER_BITS = 2048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160

# Overlap only counts above the noise floor: chance + margin * (1 - chance).
_NOISE_MARGIN = 0.15
_FILTER_PAIRS_PER_BATCH = 1 << 15

# c * log2(c) for each byte count c, in fixed point so that a rolling sum is exact from any starting position.
_ENTROPY_TERMS = np.array(
    [round(4096 * count * np.log2(count or 1)) for count in range(WINDOW_BYTES + 1)],
    np.int32,
)
_ENTROPY_TERM_DELTAS = np.diff(_ENTROPY_TERMS)

# Pad each text with enough zeros that no neighbourhood spans two texts.
_PADDING = bytes(WINDOW_BYTES + NEIGHBOURHOOD)


def _concat_with_padding(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    raw_texts = texts.cast(pa.binary()).to_pylist()
    return raw_texts, np.frombuffer(_PADDING.join([b"", *raw_texts, b""]), np.uint8)


def compute_entropy_grades(data: np.ndarray) -> np.ndarray:
    """Return the entropy grade of each sliding window. ``data`` must start with a full window of zeros."""
    n_steps = len(data) - WINDOW_BYTES
    outgoing_counts, incoming_counts = np.zeros((2, n_steps), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        is_equal = (data[:-lag] == data[lag:]).view(np.uint8)
        outgoing_counts += is_equal[:n_steps]
        incoming_counts += is_equal[WINDOW_BYTES - lag :]
    entropy = np.zeros(n_steps + 1, np.int32)
    np.cumsum(
        _ENTROPY_TERM_DELTAS.take(outgoing_counts)
        - _ENTROPY_TERM_DELTAS.take(incoming_counts),
        out=entropy[1:],
    )
    return entropy * (ENTROPY_GRADES - 1) // _ENTROPY_TERMS[-1]


def compute_rarity_ranks(docs: DataFrame, *, text_col: str = "text") -> np.ndarray:
    """Rank the entropy grades by their window count across the corpus, starting at 0 for the rarest.

    Ties go to the lower grade. Save the result: fingerprints are only comparable if built with the same ranks.
    """

    def count_grades(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts = np.bincount(compute_entropy_grades(_concat_with_padding(texts)[1]))
        return np.flatnonzero(counts), counts[counts > 0]

    table = count_keys(
        docs, count_grades, sanitise_text(text_col).alias("text")
    ).toArrow()
    counts = np.zeros(ENTROPY_GRADES)
    counts[table["key"].to_numpy()] = table["count"].to_numpy()
    counts[:MIN_GRADE] = np.inf
    return np.argsort(np.argsort(counts, kind="stable"))


def select_features(data: np.ndarray, rarity_ranks: np.ndarray) -> np.ndarray:
    """Return offsets of windows that are rarest (leftmost on ties) in at least ``MIN_POPULARITY`` neighbourhoods."""
    grades = compute_entropy_grades(data)
    rolling_min = (rarity_ranks << 32).take(grades) | np.arange(len(grades))
    width = 1
    while width < NEIGHBOURHOOD:
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        width = 2 * width
    is_popular = rolling_min[MIN_POPULARITY - 1 :] == rolling_min[: 1 - MIN_POPULARITY]
    candidates = (
        rolling_min[np.flatnonzero(is_popular[1:] & ~is_popular[:-1]) + 1] & 0xFFFFFFFF
    )
    return candidates[grades[candidates] >= MIN_GRADE]


def compute_fingerprints(texts: pa.Array, rarity_ranks: np.ndarray) -> list[str]:
    """Return each text's sequence of Bloom filters as a Base64 string."""
    raw_texts, data = _concat_with_padding(texts)
    starts = select_features(data, rarity_ranks)
    hashes = hash_rows(sliding_window_view(data, WINDOW_BYTES)[starts].view("<u8"))
    row_ids = (
        np.searchsorted(
            lengths_to_offsets([len(_PADDING) + len(text) for text in raw_texts]),
            starts,
            "right",
        )
        - 1
    )
    is_first_occurrence = ~is_duplicate(row_ids << 32 | factorise(hashes))
    row_ids, hashes = row_ids[is_first_occurrence], hashes[is_first_occurrence]

    featureless_rows = [
        row
        for row in np.flatnonzero(np.bincount(row_ids, minlength=len(raw_texts)) == 0)
        if raw_texts[row]
    ]
    insert_positions = np.searchsorted(row_ids, featureless_rows)
    row_ids = np.insert(row_ids, insert_positions, featureless_rows)
    hashes = np.insert(
        hashes,
        insert_positions,
        [xxh64_intdigest(raw_texts[row]) for row in featureless_rows],
    )

    counts = np.bincount(row_ids, minlength=len(raw_texts))
    filter_offsets = lengths_to_offsets(-(-counts // FEATURES_PER_FILTER))
    filter_ids = (
        filter_offsets[row_ids]
        + (np.arange(len(row_ids)) - lengths_to_offsets(counts)[row_ids])
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_positions = np.divmod(hashes, FILTER_BITS)
        bits[filter_ids, bit_positions] = True
    filters = np.packbits(bits, axis=1)
    return [
        base64.b64encode(filters[start:end].tobytes()).decode()
        for start, end in pairwise(filter_offsets)
    ]


def _decode_filters(digest: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(digest), "<u8").reshape(-1, FILTER_BITS // 64)


def _popcount(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=-1, dtype=float)


def _count_matching_bits(
    query_filters: np.ndarray, target_filters: np.ndarray
) -> float:
    """Sum the bit overlap above the noise floor between each query filter and its best match in ``target_filters``."""
    # An insertion shifts features into the next filter, so match against the union of each adjacent pair.
    candidates = (
        target_filters[:-1] | target_filters[1:]
        if len(target_filters) > 1
        else target_filters
    )
    noise_floor = (
        _NOISE_MARGIN + (1 - _NOISE_MARGIN) * _popcount(candidates) / FILTER_BITS
    )
    overlap = 0.0
    batch_size = _FILTER_PAIRS_PER_BATCH // len(candidates) + 1
    for start in range(0, len(query_filters), batch_size):
        batch = query_filters[start : start + batch_size, None]
        set_bits = _popcount(batch)
        overlap += (
            (
                set_bits
                * np.maximum(
                    (_popcount(batch & candidates) / set_bits - noise_floor)
                    / (1 - noise_floor),
                    0,
                )
            )
            .max(axis=1)
            .sum()
        )
    return overlap


def compare_digests(first: str | None, second: str | None) -> float:
    """Return the fraction of set bits, across both digests, that are matched in the other digest."""
    if not first or not second or first == second:
        return float((first or "") == (second or ""))
    left = _decode_filters(first)
    right = _decode_filters(second)
    return (_count_matching_bits(left, right) + _count_matching_bits(right, left)) / (
        _popcount(left).sum() + _popcount(right).sum()
    )


def with_fingerprint(
    docs: DataFrame,
    rarity_ranks: np.ndarray,
    *,
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add a fingerprint column without a shuffle. Each fingerprint is a string about 10% of the text's size.

    Identical texts have identical fingerprints, and null or empty text yields an empty string. A text too short or
    too low in entropy to have features is hashed whole as a single feature, so it only matches exact duplicates.
    Duplicate rows are preserved, empty input gives empty output, and an existing ``output_col`` is replaced.
    """
    return with_computed_columns(
        docs,
        f"`{output_col}` string",
        lambda texts: [compute_fingerprints(texts, rarity_ranks)],
        sanitise_text(text_col),
    )


def likeness(first: Column | str, second: Column | str) -> Column:
    """Return the symmetric similarity of two fingerprints: 1 if they are equal, about 0 for unrelated texts.

    Null is treated as the fingerprint of empty text, which matches only itself.
    """

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [*map(compare_digests, left.to_pylist(), right.to_pylist())], pa.float64()
        )

    return arrow_udf(compare, "double")(first, second)
