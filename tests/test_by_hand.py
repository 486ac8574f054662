"""Boundary tests for reports, checked against manually calculated results."""

from __future__ import annotations

import pytest

from clickguard.plans import blocking, detection, feed, tuning
from tests.support import MIDNIGHT, at, append_rows, collect_sorted_rows, encode_message


def make_messages(ip, offset_seconds, count=1, action="click", arrival=None):
    return [
        (
            MIDNIGHT + offset_seconds,
            1,
            ip,
            action,
            "p",
            at(offset_seconds if arrival is None else arrival),
        )
    ] * count


def written(ip, *seconds, source="A"):
    return [(ip, at(second), source) for second in seconds]


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(query, messages=(), **tables):
        message_rows = [(msg_id, *message) for msg_id, message in enumerate(messages)]
        for table, rows in {"messages": message_rows, **tables}.items():
            append_rows(tmp_path, table, rows)
        return collect_sorted_rows(query(spark, str(tmp_path)))

    return run_query


def test_adjacent_windows_merge_into_one_episode(result_of):
    # A burst at t flags the windows from t - 540 to t + 600.
    messages = (
        make_messages("joined", 0, 6)
        + make_messages("joined", 1140, 6)
        + make_messages("apart", 0, 6)
        + make_messages("apart", 1200, 6)
    )
    assert result_of(
        detection.bot_episodes, messages + make_messages("apart", 1800, action="view")
    ) == [
        ("apart", at(-540), at(600), 10, 6, 0, 1, at(0), at(0)),
        ("apart", at(660), at(1800), 10, 6, 0, 1, at(1200), at(1200)),
        ("joined", at(-540), at(1740), 20, 12, 0, 1, at(0), at(1140)),
    ]


def test_subnet_is_reported_only_when_none_of_its_ips_is_flagged(result_of):
    distributed_clicks = (
        make_messages("10.0.0.1", 0, 3)
        + make_messages("10.0.0.2", 540, 3)
        + make_messages("10.0.0.3:80", 0, 3)
    )
    clicks_with_bot = make_messages("10.0.1.1", 0, 6) + make_messages("10.0.1.2", 0, 3)
    assert result_of(
        detection.subnet_distributed_attacks, distributed_clicks + clicks_with_bot
    ) == [("10.0.0", at(0), 2, 6, 0)]


def test_write_at_expiry_extends_block_period(result_of):
    writes = written("x", 0, 0, 600, 1200.5) + written("x", 0, source="B")
    assert result_of(blocking.block_periods, block_writes=writes) == [
        ("x", 1, at(0), at(1200), 3, None),
        ("x", 2, at(1200.5), at(1800.5), 1, 0.5),
    ]


def test_write_matches_window_until_twenty_minutes_after_window_end(result_of):
    # The write at 1740 matches only the last window; the write at -540 matches only the first.
    writes = written("bot", -541, -540, 1740, 1740, 1800) + written("person", 0)
    assert result_of(
        blocking.block_log_audit,
        make_messages("bot", 0, 6) + make_messages("missed", 0, 6),
        block_writes=writes,
    ) == [
        ("bot", 10, 8, 4, 2),
        ("missed", 10, 10, 0, 0),
        ("person", 0, 0, 1, 1),
    ]


def test_block_ttl_end_is_exclusive(result_of):
    messages = [
        *make_messages("bot", -1),
        *make_messages("bot", 0),
        *make_messages("bot", 60),
        *make_messages("bot", 700),
        *make_messages("person", 300),
    ]
    tables = {
        "block_writes": written("bot", 0, 100)
        + written("person", 0)
        + written("unknown", 0),
        "ip_labels": [("bot", True, False), ("person", False, True)],
    }
    assert result_of(
        blocking.block_ttl_sweep,
        messages + make_messages("unknown", 3599) + make_messages(None, 0),
        **tables,
    ) == [
        (60, 1, 1, 0, 240),
        (300, 2, 2, 0, 1000),
        (600, 3, 2, 1, 1900),
        (1800, 4, 3, 1, 5500),
        (3600, 5, 3, 1, 10_900),
    ]


def test_transient_flag_reports_final_clear_time(result_of):
    # Only the window at 0 has both clicks and views. Its click-to-view ratio goes 6:0, 6:2, 12:2, then 12:3.
    clicks = make_messages("x", 0, 6, arrival=600) + make_messages(
        "x", 0, 6, arrival=602
    )
    views = make_messages("x", 540, 2, "view", arrival=601) + make_messages(
        "x", 540, 1, "view", arrival=603
    )
    assert result_of(tuning.transient_ratio_flags, clicks + views) == [
        ("x", at(0), at(600), at(603), 12, 3)
    ]


def test_latency_is_measured_from_triggering_arrival_to_next_write(result_of):
    messages = (
        make_messages("prompt", 0, 5)
        + make_messages("prompt", 0, arrival=10)
        + make_messages("slow", 0, 6)
        + make_messages("never", 0, 6)
    )
    writes = (
        written("prompt", 9, 70)
        + written("slow", 60.5, 90)
        + written("person", 0, source="B")
    )
    assert result_of(
        tuning.detection_latency_report, messages, block_writes=writes
    ) == [
        ("A", 3, 2, 1, 60, 60.5, 60.5),
        ("B", 3, 0, 0, None, None, None),
    ]


def test_short_watermark_delay_causes_false_negatives_and_false_positives(result_of):
    # The three late events are dropped from windows ending at or before 600 minus the delay: 10, 9, 5 and 0 windows.
    initial_messages = (
        make_messages("clock", 600)
        + make_messages("bot", 0, 5, arrival=600)
        + make_messages("person", 0, 6, arrival=600)
    )
    late_messages = make_messages("bot", 0, arrival=700) + make_messages(
        "person", 0, 2, "view", arrival=700
    )
    assert result_of(
        tuning.watermark_delay_sweep, initial_messages + late_messages
    ) == [
        (0, 3, 3, 10, 10),
        (1, 3, 0, 9, 9),
        (5, 3, 0, 5, 5),
        (20, 0, 0, 0, 0),
        (60, 0, 0, 0, 0),
    ]


def test_state_is_retained_until_twenty_minutes_after_window_end(result_of):
    retained_counts = [10, *[11] * 20, *range(10, 0, -1)]
    opened_counts = [10, 1, *[0] * 29]
    expected = [
        (at(60 * minute), *counts)
        for minute, counts in enumerate(
            zip(opened_counts, retained_counts, strict=True)
        )
    ]
    assert (
        result_of(
            tuning.window_state_size_timeline,
            make_messages("x", 0) + make_messages("x", 59) + make_messages("x", 60),
        )
        == expected
    )


def test_reject_rate_is_computed_per_hour(result_of):
    # The invalid lines are synthetic test data.
    text_by_second = {
        0: encode_message(1, 1, "x", "view"),
        1: "{",
        2: "[]",
        3599: encode_message(-1, 1, "x", "view"),
        3600: encode_message(1, 1, "x", "tap"),
    }
    lines = [
        ("file", second, "p", at(second), text)
        for second, text in text_by_second.items()
    ]
    assert result_of(feed.reject_reasons_by_hour, partner_lines=lines) == [
        ("p", at(0), "bad_time", 1, 0.25),
        ("p", at(0), "malformed", 2, 0.5),
        ("p", at(3600), "unrecognized_action", 1, 1),
    ]
