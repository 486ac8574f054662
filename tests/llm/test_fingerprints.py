"""Tests for fingerprints: feature selection against a reference implementation, and similarity under edits."""

import base64
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickguard.llm import fingerprints
from clickguard.llm.fingerprints import (
    compare_digests,
    compute_fingerprints,
    compute_entropy_grades,
    likeness,
    select_features,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, make_prose
from tests.support import create_df

PADDED_BYTES = np.frombuffer(
    bytes(64) + make_prose(1, 300, "bb").encode() + b"-" * 90 + b" the end" + bytes(64),
    np.uint8,
)


@pytest.fixture(scope="module")
def rarity(spark):
    return fingerprints.compute_rarity_ranks(
        documents(spark, [make_prose(seed, 400) for seed in range(50)])
    )


def test_rolling_entropy_matches_shannon_formula():
    width = fingerprints.WINDOW_BYTES
    window_counts = [
        Counter(PADDED_BYTES[i : i + width].tolist()).values()
        for i in range(len(PADDED_BYTES) - width + 1)
    ]
    expected = [
        -1000 * sum(count / width * math.log(count / width, width) for count in counts)
        for counts in window_counts
    ]
    assert compute_entropy_grades(PADDED_BYTES) == pytest.approx(expected, abs=1.01)


def test_selects_features_meeting_popularity_and_entropy_thresholds(rarity):
    grades = compute_entropy_grades(PADDED_BYTES)
    width = fingerprints.NEIGHBOURHOOD
    popularity = Counter(
        i + rarity[grades[i : i + width]].argmin()
        for i in range(len(grades) - width + 1)
    )
    candidates = [
        i for i, count in popularity.items() if count >= fingerprints.MIN_POPULARITY
    ]
    assert select_features(PADDED_BYTES, rarity).tolist() == [
        i for i in candidates if grades[i] >= fingerprints.MIN_GRADE
    ]


def test_rare_entropy_grades_rank_before_common_ones(rarity):
    grade_counts = Counter(
        compute_entropy_grades(
            np.frombuffer(bytes(32) + make_prose(2, 3000).encode(), np.uint8)
        )[32:].tolist()
    )
    (common_grade, _), *_, (rare_grade, _) = grade_counts.most_common()
    assert rarity[rare_grade] < rarity[common_grade] < rarity[0]


@pytest.mark.parametrize("n_words", [200, 2000, 40_000])
def test_similarity_increases_with_text_overlap(rarity, n_words):
    text = make_prose("text", n_words)
    other_text = make_prose("other", n_words)
    quarter = len(text) // 4
    variants = [
        text,
        other_text[: quarter // 2] + text,
        text[:-quarter] + other_text[:quarter],
        text[:quarter] + other_text[quarter:],
    ]
    base_digest, *other_digests = compute_fingerprints(
        pa.array([*variants, other_text]), rarity
    )
    shifted, high_overlap, low_overlap, unrelated = (
        compare_digests(base_digest, digest) for digest in other_digests
    )
    assert 1 > shifted > high_overlap > 0.5 > low_overlap > 0.05 > unrelated
    assert compare_digests(other_digests[1], base_digest) == high_overlap
    assert (
        len(base64.b64decode(base_digest))
        >= n_words // 1000 * fingerprints.FILTER_BITS // 8
    )


def test_fingerprint_is_independent_of_other_rows_in_batch(spark, rarity):
    expected = [
        compute_fingerprints(pa.array([text or ""]), rarity)[0]
        for text in EDGE_CASE_TEXTS
    ]
    batched_df = fingerprints.with_fingerprint(
        documents(spark, EDGE_CASE_TEXTS * 2).coalesce(1), rarity
    )
    assert collect_by_id(batched_df, "fingerprint") == expected * 2
    assert expected[:2] == ["", ""]
    assert len(set(expected[1:])) == len(expected[1:])


def test_similarity_handles_empty_null_and_short_texts(spark, rarity):
    digest_a, digest_b = compute_fingerprints(pa.array(["a", "b"]), rarity)
    pairs = [
        (None, None),
        ("", None),
        ("", digest_a),
        (digest_a, None),
        (digest_a, digest_a),
        (digest_a, digest_b),
    ]
    df = create_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "doc_id long, a string, b string",
    )
    assert collect_by_id(df.withColumn("likeness", likeness("a", "b")), "likeness") == [
        1,
        1,
        0,
        0,
        1,
        0,
    ]
