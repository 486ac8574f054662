"""Tests for event pre-aggregation and state store selection in the window detector."""

from __future__ import annotations

import pytest

from clickguard import SlidingGrid
from clickguard.operators.sizing import BYTES_PER_TASK
from clickguard.settings import WindowDetection
from clickguard.sources.tables import stream_table
from clickguard.storage.block_list import BlockList
from clickguard.streaming import window_detector
from clickguard.streaming.service import detector
from tests.support import (
    MIDNIGHT,
    at,
    burst,
    append_rows,
    create_events_df,
    collect_sorted_rows,
)

PROVIDER_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
HDFS_BACKED_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)


def test_events_are_preaggregated_before_window_expansion(spark):
    rows = [(MIDNIGHT + second, 1, "a", "click") for second in range(70)] + [
        (MIDNIGHT, 2, "a", "view")
    ]
    cells_df = window_detector._preaggregate_events(
        create_events_df(spark, rows).coalesce(1), SlidingGrid()
    )
    expected = [(1, 10, 0, at(69)), (1, 60, 0, at(59)), (2, 0, 1, at(0))]
    assert (
        collect_sorted_rows(cells_df, "category_id", "clicks", "views", "event_time")
        == expected
    )


@pytest.mark.parametrize(
    ("settings", "off_heap"),
    [
        ({BYTES_PER_TASK: 1000}, True),
        ({}, False),
        ({BYTES_PER_TASK: 1000, PROVIDER_CONFIG_KEY: HDFS_BACKED_PROVIDER}, False),
    ],
    ids=["large", "small", "chosen"],
)
def test_large_backlog_defaults_to_rocksdb_and_restart_recovers_state(
    spark, tmp_path, settings, off_heap
):
    def run_detector(spark_config, records):
        session = spark.newSession()
        for key, value in spark_config.items():
            session.conf.set(key, value)
        append_rows(tmp_path, "topic_records", records)
        topic_df = stream_table(session, str(tmp_path), "topic_records")
        block_list = BlockList(session, f"{tmp_path}/blocks")
        query = detector(
            topic_df, f"{tmp_path}/checkpoint", block_list, WindowDetection()
        ).catch_up()
        assert session.conf.get(PROVIDER_CONFIG_KEY, None) == spark_config.get(
            PROVIDER_CONFIG_KEY
        )
        return "rocksdbPutCount" in query.lastProgress.stateOperators[
            0
        ].customMetrics, collect_sorted_rows(block_list.read(), "ip")

    assert run_detector(settings, burst("bot", 0, 5)) == (off_heap, [])
    assert run_detector(
        {} if settings else {BYTES_PER_TASK: 1000}, burst("bot", 1, 1)
    ) == (off_heap, [("bot",)])
