"""Tests that the task count scales with table size while the task size stays constant."""

from __future__ import annotations

import pytest

from clickguard.operators.sizing import BYTES_PER_TASK, configure_task_sizing
from clickguard.plans.catalog import all_queries
from tests.support import collect_sorted_rows

TASK_SIZE_CONFIG_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
QUERIES = [
    "window_length_sweep",
    "top_ips_per_window",
    "incremental_redetection",
    "rule_click_view_ratio",
    "rule_event_rate",
]


def test_partition_count_scales_with_table_size_at_constant_task_size(spark):
    session = spark.newSession()
    for gigabytes in (1, 6):
        configure_task_sizing(session, gigabytes << 30)
        assert [int(session.conf.get(key)) for key in TASK_SIZE_CONFIG_KEYS] == [
            512 * gigabytes,
            16 << 20,
            4 << 20,
        ]


def test_preserves_existing_config_for_smaller_tasks(spark):
    session = spark.newSession()
    configured_values = [8000, 1024, 512]
    for key, value in zip(TASK_SIZE_CONFIG_KEYS, configured_values):
        session.conf.set(key, value)
    configure_task_sizing(session, 1 << 30)
    assert [
        int(session.conf.get(key)) for key in TASK_SIZE_CONFIG_KEYS
    ] == configured_values


@pytest.mark.parametrize("bytes_per_task", [0, 1 << 30])
def test_config_is_unchanged_for_small_table_or_when_sizing_is_disabled(
    spark, bytes_per_task
):
    session = spark.newSession()
    session.conf.set(BYTES_PER_TASK, bytes_per_task)
    original_config = session.conf.getAll
    configure_task_sizing(session, 1 << 30)
    assert session.conf.getAll == original_config


@pytest.mark.parametrize("name", QUERIES)
def test_query_scales_shuffle_partitions_to_input_size(spark, odd_dir, name):
    session = spark.newSession()
    query = all_queries()[name]
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set(BYTES_PER_TASK, 30_000)
    assert collect_sorted_rows(query(session, odd_dir)) == collect_sorted_rows(
        query(spark, odd_dir)
    )
    assert int(session.conf.get("spark.sql.shuffle.partitions")) > 8
