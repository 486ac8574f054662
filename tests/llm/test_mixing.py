"""Tests for source targets, block scheduling and mixing against plain Python reference implementations."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from clickguard.errors import SettingsError
from clickguard.llm.corpus import source_weights
from clickguard.llm.mixing import compute_capped_targets, mix_sources, schedule_blocks
from clickguard.storage.workspace import save
from tests.llm.support import DOCUMENT_SCHEMA, make_edge_case_rows, split_words
from tests.support import create_df, sort_rows, collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"
SOURCE_WEIGHTS = {"web": 1, "books": 2, "rare": 5}
ROWS = [
    (doc_id, "word " * (10 + doc_id % 50), source)
    for doc_id, source in enumerate(
        ["web"] * 300 + ["books"] * 150 + ["rare"] * 10 + ["unnamed"] * 40
    )
]


def test_redistributes_excess_until_no_source_exceeds_cap():
    assert compute_capped_targets([10, 100, 890], [5, 2, 1], 1, 3) == [30, 300, 670]
    assert compute_capped_targets([400, 400], [3, 1], 0.5, 3) == [300, 100]
    assert compute_capped_targets([0, 10, 1000], [1, 1, 0], 1, 3) == [0, 30, 0]
    with pytest.raises(SettingsError):
        compute_capped_targets([1], [-1], 1, 3)


def test_schedule_follows_van_der_corput_sequence(spark):
    block_counts = [700, 0, 3, 250, 47]
    block_sources = np.repeat(range(len(block_counts)), block_counts).tolist()
    points = [int(f"{step:010b}"[::-1], 2) for step in range(1024)]
    expected, scheduled = [], Counter()
    for slot, source in enumerate(
        block_sources[point] for point in points if point < 1000
    ):
        expected.append((slot, source, scheduled[source]))
        scheduled[source] += 1
        assert abs(scheduled[source] - block_counts[source] * (slot + 1) / 1000) < 4
    assert collect_sorted_rows(schedule_blocks(spark, block_counts)) == expected


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(create_df(spark, ROWS, SCHEMA), SOURCE_WEIGHTS, block_words=64)


def test_each_source_meets_target_and_samples_documents_evenly(mix):
    usage = mix.usage().toPandas()
    total = usage["size"].sum()
    rare = usage[usage.source == "rare"]["size"].sum()
    expected = {
        "rare": 3 * rare,
        "web": (total - 3 * rare) / 3,
        "books": (total - 3 * rare) * 2 / 3,
        "unnamed": 0,
    }
    for source, rows in usage.groupby("source"):
        assert rows.target.to_numpy() == pytest.approx(expected[source])
        assert rows.taken.sum() == round(expected[source])
        epochs = rows.taken / rows["size"]
        assert epochs.max() - epochs.min() <= 1
        assert (epochs % 1 > 0).sum() <= 1


def test_slots_are_full_single_source_blocks_without_repeats_within_an_epoch(mix):
    segments = (
        mix.segments.withColumn("document", col("document.id"))
        .toPandas()
        .sort_values(["slot", "slot_offset"])
    )
    slots = segments.groupby("slot")
    assert list(slots.groups) == list(range(slots.ngroups))
    assert set(slots.source.nunique()) == {1}
    assert (slots.n_words.sum() != 64).sum() <= len(SOURCE_WEIGHTS)
    assert (slots.n_words.cumsum() - segments.n_words == segments.slot_offset).all()
    rows = segments.itertuples()
    sampled_words = [
        (row.document, row.pass_no, row.first_word + i)
        for row in rows
        for i in range(row.n_words)
    ]
    assert len(sampled_words) == len(set(sampled_words))
    assert not segments[segments.source == "web"].document.is_monotonic_increasing


def test_document_copy_counts_match_usage(mix):
    copies = {
        doc_id: int(taken / size + 0.5)
        for doc_id, size, taken in collect_sorted_rows(
            mix.usage(), "id", "size", "taken"
        )
    }
    assert collect_sorted_rows(mix.documents()) == [
        row for row in ROWS for _ in range(copies[row[0]])
    ]


def test_mix_depends_on_seed_but_not_partitioning(cramped, mix):
    docs = create_df(cramped, ROWS[::-1], SCHEMA).repartition(5)
    same_seed, other_seed = (
        collect_sorted_rows(
            mix_sources(docs, SOURCE_WEIGHTS, block_words=64, seed=seed).usage()
        )
        for seed in (0, 1)
    )
    assert collect_sorted_rows(mix.usage()) == same_seed != other_seed


def test_heavily_duplicated_row_is_spread_across_partitions(cramped):
    duplicate_row = (None, "one two three", "books")
    docs = create_df(cramped, [*ROWS[:30], *[duplicate_row] * 410], SCHEMA)
    skewed_mix = mix_sources(docs, {"web": 1, "books": 1}, share=3)
    assert (
        collect_sorted_rows(skewed_mix.usage().where("id IS NULL"), "size", "taken")
        == [(3, 9)] * 410
    )

    copies_df = skewed_mix.documents().select(
        "doc_id", spark_partition_id().alias("task")
    )
    partition_counts = Counter(
        partition_id
        for doc_id, partition_id in collect_sorted_rows(copies_df)
        if doc_id is None
    )
    assert partition_counts.total() == 3 * 410
    assert max(partition_counts.values()) < 410


def test_document_text_is_scanned_and_shuffled_once(cramped, tmp_path):
    docs = save(create_df(cramped, ROWS, SCHEMA), f"{tmp_path}/docs")
    plan = (
        mix_sources(docs, SOURCE_WEIGHTS)
        .documents()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    scan_reads_text = [
        "text#" in line for line in plan.splitlines() if "FileScan" in line
    ]
    assert scan_reads_text[0] and not any(scan_reads_text[1:])
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    extra_columns = dict.fromkeys(
        ("size", "row", "document", "twin", "taken", "a.b"), lit("mine")
    )
    docs = create_df(spark, make_edge_case_rows(), DOCUMENT_SCHEMA).withColumns(
        extra_columns
    )
    requested_sources = []
    edge_case_mix = mix_sources(
        docs,
        lambda sources: requested_sources.extend(sources) or source_weights(sources),
    )
    usage = collect_sorted_rows(edge_case_mix.usage(), "id", "size", "taken")

    assert requested_sources == ["s0", "s1", "s2", None]
    assert [row[:2] for row in usage] == sort_rows(
        (row[0], len(split_words(row[1]))) for row in make_edge_case_rows()
    )
    assert all(0 <= taken <= 3 * size for _, size, taken in usage)
    assert sum(taken for _, _, taken in usage) == sum(size for _, size, _ in usage)
    assert edge_case_mix.documents().columns == docs.columns
    assert edge_case_mix.documents().count() == sum(
        int(taken / size + 0.5) for _, size, taken in usage if size
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", None)]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    empty_mix = mix_sources(create_df(spark, rows, SCHEMA), source_weights)
    assert collect_sorted_rows(empty_mix.usage(), "target", "taken") == [(0, 0)] * len(
        rows
    )
    assert collect_sorted_rows(empty_mix.documents()) == []
