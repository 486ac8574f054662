"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from clickguard.errors import SettingsError
from clickguard.llm import near_duplicates
from clickguard.llm.minhash import HASH_SPACE_SIZE, SimilarityConfig, MinHasher
from clickguard.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from clickguard.llm.rare_shingles import bucket_by_rare_shingles
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_prose,
    split_words,
)
from tests.support import create_df, sort_rows, collect_sorted_rows


def shingle_set(text, width):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, similarity):
    shingle_sets, labels = [
        shingle_set(text, similarity.shingle_words) for text in texts
    ], list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= Fraction(str(similarity.threshold)) * (
            len(left) + len(right) - overlap
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def generate_similarity_corpus():
    """Return a loose cluster, a chain with dissimilar ends, texts sharing a passage, duplicates and edge cases."""
    cluster = [replace_words(make_prose("crowd", 200), i, i % 7) for i in range(90)]
    chain = [
        " ".join(split_words(make_prose("chain", 600))[start : start + 150])
        for start in range(0, 300, 10)
    ]
    overlapping = [
        f"{make_prose('passage', 100)} {make_prose(i, 3 + i)}" for i in range(40)
    ]
    short_texts = ["Two words", "two\tWORDS", "two words more", "É", "é"]
    return [
        *cluster,
        *chain[::2],
        *overlapping,
        *chain[1::2],
        *[make_prose("copy")] * 30,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


def test_clusters_match_brute_force(spark):
    texts = generate_similarity_corpus()
    similarity = SimilarityConfig()
    assert collect_sorted_rows(
        find_near_duplicate_clusters(documents(spark, texts))
    ) == brute_force_clusters(texts, similarity)


def test_finds_all_matches_when_groups_far_exceed_block_size(cramped):
    texts = generate_similarity_corpus()
    similarity = SimilarityConfig(3, 0.85)
    clusters_df = find_near_duplicate_clusters(
        documents(cramped, texts), similarity, block_texts=8
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(texts, similarity)


@pytest.fixture
def tiles(monkeypatch):
    """Record the number of candidate rows in each tile verified during the test."""
    tile_sizes = []
    original_verify = near_duplicates._verify

    def verify_spy(candidates_df, *args):
        tile_sizes.extend(
            count
            for (count,) in collect_sorted_rows(
                candidates_df.groupBy("tile").count(), "count"
            )
        )
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    return tile_sizes


def test_large_cluster_verifies_about_one_candidate_row_per_document(spark, tiles):
    docs = documents(
        spark, [replace_words(make_prose("crowd", 200), i, 1) for i in range(600)]
    )
    assert set(
        collect_sorted_rows(
            find_near_duplicate_clusters(docs, block_texts=20), "component_id"
        )
    ) == {(0,)}
    assert sum(tiles) < 700
    assert max(tiles) < 40


def test_finds_duplicates_among_templated_pages_with_few_candidates(spark, tiles):
    pages = [
        f"{make_prose(('template', body_words), 200)} {make_prose((body_words, i), body_words)}"
        for body_words in (35, 70)
        for i in range(300)
    ]
    texts = [*pages, *(replace_words(page, i, 2) for i, page in enumerate(pages[::5]))]
    clusters_df = find_near_duplicate_clusters(documents(spark, texts), block_texts=5)
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(
        texts, SimilarityConfig()
    )
    assert sum(tiles) < 3 * len(texts)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_similar_texts_always_share_a_rare_shingle(spark, threshold):
    rng = random.Random(threshold)
    similarity = SimilarityConfig(1, threshold)
    texts = [
        " ".join(rng.choices("abcdefghij", range(1, 11), k=rng.randint(1, 12)))
        for _ in range(200)
    ]
    buckets = defaultdict(set)
    for bucket, node in collect_sorted_rows(
        bucket_by_rare_shingles(
            documents(spark, texts).toDF("node", "text"), similarity
        )
    ):
        buckets[node].add(bucket)
    similar_pairs = np.argwhere(np.triu(similarity.links(pa.array(texts)), 1))
    assert len(similar_pairs) > 20
    assert all(buckets[left] & buckets[right] for left, right in similar_pairs)


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(20)]
    texts = pa.array([" ".join(words[:count]) for count in (20, 17, 16)])
    assert SimilarityConfig(1, 0.85).links(texts)[0].tolist() == [True, True, False]


def test_signature_values_are_minima_under_shifts_of_one_permutation():
    hasher = MinHasher(SimilarityConfig())
    first_perm, shifted_perms = hasher.permutations()
    second_perm = shifted_perms[:, 0]
    assert np.array_equal(np.sort(first_perm), np.arange(HASH_SPACE_SIZE))
    assert np.array_equal(np.sort(second_perm), np.arange(HASH_SPACE_SIZE))

    positions = np.append(np.arange(3000), first_perm.argmax())
    full_sig, subset_sig = hasher.signatures(
        np.append(positions, positions[:1500]), np.array([0, 3001, 4501])
    )
    assert full_sig.tolist() == [
        second_perm[(first_perm[positions] + shift) % HASH_SPACE_SIZE].min()
        for shift in range(len(full_sig))
    ]
    assert np.mean(full_sig == subset_sig) == pytest.approx(0.5, abs=0.1)


def test_handles_duplicate_rows_shared_ids_null_ids_and_column_name_collisions(spark):
    text_a = make_prose(1)
    text_b = make_prose(2)
    text_c = make_prose(3)
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (3, text_b),
        (None, text_a),
        (None, text_c),
        (8, None),
        (8, None),
    ]
    extra_columns = dict.fromkeys(
        ("id", "row", "digest", "keeper", "kept", "a.b"), lit(1)
    )
    docs = create_df(spark, rows, "doc_id long, text string").withColumns(extra_columns)

    expected = [(5, 5, True)] * 2 + [
        (5, 3, False),
        (3, 3, True),
        (None, 5, False),
        (None, None, True),
    ]
    clusters_df = find_near_duplicate_clusters(docs)
    assert collect_sorted_rows(
        clusters_df, "doc_id", "component_id", "kept"
    ) == sort_rows([*expected, (8, 8, True), (8, 8, True)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        [(5, text_a), (3, text_b), (None, text_c), (8, None), (8, None)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert (
        collect_sorted_rows(
            find_near_duplicate_clusters(create_df(spark, [], DOCUMENT_SCHEMA))
        )
        == []
    )


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"threshold": 80}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(SettingsError):
        SimilarityConfig(**settings)
