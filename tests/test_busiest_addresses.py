"""Tests for finding the top-N IP addresses per window without ranking every address."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from clickguard.jobs import traffic
from tests.support import MIDNIGHT, create_events_df, instant, collect_sorted_rows


def test_ips_below_threshold_are_pruned_before_window_fan_out(spark, monkeypatch):
    fan_out_dfs = []
    original_fan_out = traffic.fan_out

    def fan_out_spy(*args, **kwargs):
        fan_out_dfs.append(original_fan_out(*args, **kwargs))
        return fan_out_dfs[-1]

    monkeypatch.setattr(traffic, "fan_out", fan_out_spy)
    addresses = ["first"] * 4 + ["second"] * 3 + [f"person {i}" for i in range(93)]
    top_ips_df = traffic.find_top_addresses(
        create_events_df(spark, [(MIDNIGHT, 1, ip, "view") for ip in addresses]), top=2
    )
    assert (
        collect_sorted_rows(top_ips_df, "position", "ip", "share")
        == [(1, "first", 0.04)] * 10 + [(2, "second", 0.03)] * 10
    )
    assert {ip for df in fan_out_dfs for (ip,) in collect_sorted_rows(df, "ip")} == {
        "first",
        "second",
    }


def test_pruning_keeps_low_rate_top_ips_and_ties(spark):
    rng = random.Random(1)
    bursts = [
        (minute, f"burst {minute} {n}") for minute in range(-20, 20) for n in range(4)
    ]
    steady_events = [(minute, "steady") for minute in range(-30, 30)]
    all_events = steady_events + [
        burst for burst in bursts for _ in range(rng.randint(1, 5))
    ]
    windows = defaultdict(Counter)
    for minute, ip in all_events:
        for start in range(minute - 9, minute + 1):
            windows[instant(MIDNIGHT + 60 * start)][ip] += 1
    expected = [
        (start, rank, ip, counts[ip], counts[ip] / counts.total())
        for start, counts in sorted(windows.items())
        for rank, ip in enumerate(
            sorted(sorted(counts), key=counts.get, reverse=True)[:3], 1
        )
    ]
    events_df = create_events_df(
        spark, [(MIDNIGHT + 60 * minute, 1, ip, "view") for minute, ip in all_events]
    )
    top_ips_df = traffic.find_top_addresses(events_df, top=3)
    assert (
        collect_sorted_rows(
            top_ips_df, "window_start", "position", "ip", "events", "share"
        )
        == expected
    )
