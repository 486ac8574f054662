"""Tests for which IPs require their own call to the state update function."""

from __future__ import annotations

from clickguard.sources.tables import stream_table
from clickguard.storage.tables import AppendTable
from clickguard.streaming.minute_detector import EVICTED_SCHEMA, emit_evicted_states
from tests.support import burst, append_rows, collect_sorted_rows


def test_ips_that_time_out_within_backlog_bypass_state_store(spark, tmp_path):
    idle_ip_records = [
        record for i in range(300) for record in burst(f"person {i}", 3600, 2)
    ]
    append_rows(
        tmp_path,
        "topic_records",
        idle_ip_records + burst("edge", 3601, 1) + burst("clock", 4201, 1),
    )
    evicted = AppendTable(spark, f"{tmp_path}/evicted", EVICTED_SCHEMA)
    query = emit_evicted_states(
        stream_table(spark, str(tmp_path), "topic_records"), str(tmp_path), evicted
    ).catch_up()
    state_metrics = query.recentProgress[0].stateOperators[0]
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsRemoved) == (2, 0)
    window_counts_df = evicted.read().groupBy("ip", "clicks").count()
    assert collect_sorted_rows(window_counts_df) == sorted(
        (f"person {i}", 2, 11) for i in range(300)
    )


def test_closed_sessions_of_active_ip_need_no_separate_state_update(spark, tmp_path):
    records = [
        record
        for day in range(5)
        for record in burst("regular", 86_400 * day + 3600, day + 1)
    ]
    append_rows(tmp_path, "topic_records", records)
    evicted = AppendTable(spark, f"{tmp_path}/evicted", EVICTED_SCHEMA)
    query = emit_evicted_states(
        stream_table(spark, str(tmp_path), "topic_records"), str(tmp_path), evicted
    ).catch_up()
    state_metrics = query.recentProgress[0].stateOperators[0]
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsRemoved) == (1, 0)
    assert collect_sorted_rows(evicted.read().groupBy("clicks").count()) == [
        (clicks, 11) for clicks in range(1, 5)
    ]
