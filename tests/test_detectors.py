"""Micro-batch tests for the window and minute detectors: late data, idle timeouts, rewrites and state eviction."""

from __future__ import annotations

import os

import pytest

from clickguard.plans.detectors import explain_detector_disagreements
from clickguard.settings import MinuteDetection, WindowDetection
from clickguard.sources.tables import stream_table
from clickguard.storage.block_list import BlockList
from clickguard.storage.tables import AppendTable
from clickguard.streaming.findings import Findings
from clickguard.streaming.monitor import monitor_query
from clickguard.streaming.rejects import Rejects
from clickguard.streaming.service import detector, live_detector
from clickguard.streaming.window_detector import (
    CLOSED_WINDOW_SCHEMA,
    emit_closed_windows,
)
from tests.support import (
    at,
    burst,
    crash_before_commit,
    append_rows,
    collect_sorted_rows,
)


class DetectorHarness:
    """Run a detector against a test topic and block list, restarting it from its checkpoint for each batch."""

    def __init__(self, spark, base_dir):
        self.spark, self.home = spark, str(base_dir)
        self.block_list = BlockList(spark, f"{base_dir}/blocks")
        self.findings = Findings(spark, f"{base_dir}/findings")

    def topic(self, records):
        append_rows(self.home, "topic_records", records)
        return stream_table(self.spark, self.home, "topic_records")

    def job(self, detection, records):
        return detector(
            self.topic(records),
            f"{self.home}/checkpoint",
            self.block_list,
            detection,
            self.findings,
        )

    def batch(self, detection, records):
        return self.job(detection, records).catch_up()

    def blocked(self):
        return dict(collect_sorted_rows(self.block_list.read(), "ip", "date_create"))


@pytest.fixture
def site(spark, tmp_path):
    return DetectorHarness(spark, tmp_path)


def test_window_detector_accepts_late_events_only_within_watermark(site):
    detection = WindowDetection()
    query = site.batch(
        detection,
        burst("too late", 0, 5)
        + burst("just in time", 60, 5)
        + burst("clock", 1800, 1),
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 11
    site.batch(
        detection,
        burst("too late", 0, 6, arrival=1801)
        + burst("just in time", 60, 1, arrival=1801),
    )
    assert site.blocked() == {"just in time": at(1801)}
    assert collect_sorted_rows(site.findings.read(), "window_start", "clicks") == [
        (at(60), 6)
    ]


@pytest.mark.parametrize(
    "detection", [WindowDetection(), MinuteDetection()], ids=["window", "minute"]
)
def test_block_is_renewed_on_repeat_detection_and_never_retracted(site, detection):
    site.batch(detection, burst("persistent", 0, 6) + burst("healed", 0, 6))
    site.batch(detection, burst("persistent", 30, 1) + burst("healed", 30, 2, "view"))
    assert site.blocked() == {"persistent": at(30), "healed": at(0)}


@pytest.mark.parametrize(
    "detection", [WindowDetection(), MinuteDetection()], ids=["window", "minute"]
)
def test_batch_replay_is_idempotent(site, detection):
    crash_before_commit(
        site.job(
            detection,
            burst("bot", 0, 6) + burst("person", 0, 3) + burst("slow bot", 0, 3),
        )
    )
    site.batch(detection, burst("person", 5, 2) + burst("slow bot", 5, 3))
    assert site.blocked() == {"bot": at(0), "slow bot": at(5)}


def test_minute_state_accepts_late_events_until_idle_timeout(site):
    detection = MinuteDetection()
    site.batch(
        detection,
        burst("awake", -9000, 5, arrival=0) + burst("idle", -9000, 5, arrival=0),
    )
    site.batch(detection, burst("clock", 600, 1))
    site.batch(
        detection,
        burst("awake", -9000, 1, arrival=600)
        + burst("idle", -9000, 1, arrival=600.000001),
    )
    assert site.blocked() == {"awake": at(600)}


@pytest.mark.parametrize(("rewrite", "written"), [(False, 0), (True, 600)])
def test_timeout_resets_ttl_only_when_rewrite_is_enabled(site, rewrite, written):
    detection = MinuteDetection(rewrite_on_timeout=rewrite)
    site.batch(detection, burst("bot", 0, 6))
    assert site.blocked() == {"bot": at(0)}
    site.batch(detection, [(0, 0, at(601), None)])
    assert site.blocked() == {"bot": at(written)}


def test_disagreements_are_attributed_to_longer_window_or_idle_timeout(spark, tmp_path):
    slow_clicks = burst("slow", 0, 2) + burst("slow", 300, 2) + burst("slow", 630, 2)
    split_clicks = burst("split", 0, 3) + burst("split", 0, 3, arrival=700)
    late_views = burst("late views", 0, 6) + burst(
        "late views", 0, 2, "view", arrival=700
    )
    append_rows(
        tmp_path,
        "topic_records",
        slow_clicks + split_clicks + late_views + burst("plain bot", 0, 6),
    )
    assert collect_sorted_rows(
        explain_detector_disagreements(spark, str(tmp_path))
    ) == [
        ("late views", "only_dstream", "idle_timeout"),
        ("slow", "only_dstream", "longer_window"),
        ("split", "only_structured", "idle_timeout"),
    ]


def test_window_is_appended_once_after_it_closes(spark, site):
    closed_windows = AppendTable(spark, f"{site.home}/closed", CLOSED_WINDOW_SCHEMA)
    for records, window_count in (
        (burst("bot", 0, 6) + burst("clock", 1260, 1), 1),
        (burst("clock", 9000, 1), 10),
    ):
        emit_closed_windows(
            site.topic(records), f"{site.home}/checkpoint", closed_windows
        ).catch_up()
        assert collect_sorted_rows(closed_windows.read(), "window_end") == [
            (at(60 * minute),) for minute in range(1, window_count + 1)
        ]


@pytest.mark.parametrize(
    "detection",
    [WindowDetection(), MinuteDetection(rewrite_on_timeout=True)],
    ids=["window", "minute"],
)
def test_live_detector_blocks_from_current_time_and_reports_health(site, detection):
    records_df = site.topic(burst("bot", 0, 6) + burst("person", 0, 1))
    (health,) = monitor_query(
        live_detector(
            records_df, f"{site.home}/checkpoint", site.block_list, detection
        ).start()
    )
    assert collect_sorted_rows(site.block_list.active(), "ip") == [("bot",)]
    assert health.records == 7 and not health.meets_rate
    assert health.delay_seconds > 0


def test_minute_state_is_updated_only_for_keys_in_batch(site):
    detection = MinuteDetection()
    site.batch(
        detection,
        [record for i in range(300) for record in burst(f"person {i}", 3600, 5)],
    )
    query = site.batch(detection, burst("person 7", 3601, 1))
    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    assert (
        sum(metrics.numRowsUpdated for metrics in state_metrics),
        state_metrics[-1].numRowsTotal,
    ) == (1, 300)
    assert site.blocked() == {"person 7": at(3601)}
    assert (
        site.batch(detection, [(0, 0, at(4202), None)])
        .lastProgress.stateOperators[0]
        .numRowsTotal
        == 0
    )
    assert os.listdir(f"{site.home}/checkpoint") == ["stream"]


def test_minute_state_accepts_out_of_order_arrival_times(site):
    site.batch(MinuteDetection(), burst("bot", 0, 5) + burst("clock", 300, 1))
    site.batch(MinuteDetection(), burst("bot", 0, 1) + burst("long gone", -5000, 6))
    assert site.blocked() == {"bot": at(0), "long gone": at(-5000)}


def test_far_future_events_are_quarantined_without_advancing_watermark(spark, site):
    def run_batch(records):
        job = live_detector(
            site.topic(records),
            f"{site.home}/checkpoint",
            site.block_list,
            WindowDetection(),
        )
        (health,) = monitor_query(job.start())
        return health

    # The malformed record is synthetic test data.
    invalid_records = [
        *burst("ahead", 601, 1, arrival=0),
        *burst("2098", 2_300_000_000, 1, arrival=0),
        (0, 0, at(0), b"{"),
    ]
    health = run_batch(invalid_records + burst("just in time", 600, 1, arrival=0))
    assert (health.records, health.future_time, health.malformed, health.alert) == (
        4,
        2,
        1,
        True,
    )
    assert not run_batch(burst("bot", 60, 9) + [(0, 0, at(60), None)]).alert
    assert collect_sorted_rows(site.block_list.active(), "ip") == [("bot",)]

    reject_store = Rejects(spark, f"{site.home}/checkpoint/rejects")
    assert collect_sorted_rows(reject_store.quarantine.read(), "value") == [
        (None,),
        *sorted(record[3:] for record in invalid_records),
    ]
    assert collect_sorted_rows(reject_store.per_minute()) == [
        (at(0), 4, 1, 0, 1, 0, 0, 2, True),
        (at(60), 10, 9, 1, 0, 0, 0, 0, False),
    ]


def test_restart_restores_offsets_window_state_and_watermark(spark, site):
    first_batch = (
        burst("over", 1000, 6) + burst("going on", 1800, 3) + burst("too late", 0, 5)
    )
    second_batch = burst("going on", 2340, 3) + burst("too late", 0, 1, arrival=2340)
    for run_id, records in enumerate((first_batch, second_batch), 1):
        site.findings = Findings(spark, f"{site.home}/findings", run_id)
        site.batch(WindowDetection(), records)
    flagged_counts_df = site.findings.read().groupBy("ip", "run", "clicks").count()
    assert collect_sorted_rows(flagged_counts_df) == [
        ("going on", 2, 6, 1),
        ("over", 1, 6, 10),
    ]
