"""Tests for the IP blocking simulation against a brute-force reference that evaluates the rules every minute."""

from __future__ import annotations

import random

import pytest

from clickguard import Rules
from clickguard.jobs.backtest import simulate_blocks
from tests.support import (
    MIDNIGHT,
    at,
    create_events_df,
    sort_rows,
    instant,
    collect_sorted_rows,
)


def compute_expected_blocks(traffic, window_seconds, ttl_seconds, rules):
    blocks = []
    for ip in {row[2] for row in traffic}:
        events = [row for row in traffic if row[2] == ip]
        blocked_until, times = 0, [row[0] for row in events]
        for now in range(min(times) // 60 * 60, max(times) + window_seconds + 1, 60):
            actions = [
                action
                for time, _, _, action in events
                if now - window_seconds <= time < now
            ]
            categories = {
                category
                for time, category, _, _ in events
                if now - window_seconds <= time < now
            }
            counts = actions.count("click"), actions.count("view"), len(categories)
            if now >= blocked_until and rules.is_bot(*counts):
                blocked_until, count_before = now + ttl_seconds, len(events)
                events = [row for row in events if not now <= row[0] < blocked_until]
                blocks.append((ip, instant(now), *counts, count_before - len(events)))
    return sort_rows(blocks)


@pytest.mark.parametrize(
    ("window_minutes", "ttl_minutes"), [(10, 10), (10, 3), (2, 15)]
)
def test_simulated_blocks_match_brute_force(spark, window_minutes, ttl_minutes):
    rng = random.Random(6)
    rules = Rules(max_events=25, max_ratio=3, max_categories=6)
    traffic = [
        (
            MIDNIGHT + rng.randrange(0, 9000, 20),
            rng.randrange(8),
            ip,
            rng.choice(["click", "click", "view"]),
        )
        for ip, count in {
            "hot": 1500,
            "": 150,
            " ": 90,
            "\U0001f916": 60,
            "once": 1,
        }.items()
        for _ in range(count)
    ]
    invalid_rows = [
        (MIDNIGHT, None, "once", "click"),
        (MIDNIGHT, 1, None, "click"),
        (MIDNIGHT, 1, "once", "CLICK"),
    ] * 9
    blocks_df = simulate_blocks(
        create_events_df(spark, traffic + invalid_rows),
        window_minutes,
        ttl_minutes,
        rules,
    )
    assert (
        collect_sorted_rows(blocks_df)
        == compute_expected_blocks(
            traffic, window_minutes * 60, ttl_minutes * 60, rules
        )
        != []
    )


def test_ip_is_blocked_without_new_events_when_views_age_out(spark):
    traffic = [(MIDNIGHT, 1, "a", "view")] * 2 + [(MIDNIGHT + 300, 1, "a", "click")] * 6
    assert collect_sorted_rows(simulate_blocks(create_events_df(spark, traffic))) == [
        ("a", at(660), 6, 0, 1, 0)
    ]
