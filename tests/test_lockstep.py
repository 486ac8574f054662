"""Tests for which event sequences are grouped during lockstep detection."""

from __future__ import annotations

from clickguard.jobs import botnets
from tests.support import MIDNIGHT, create_events_df, collect_sorted_rows


def test_unique_event_sequences_are_filtered_out_before_grouping(spark, monkeypatch):
    captured_dfs = []
    original_with_group_totals = botnets.with_group_totals

    def spy_with_group_totals(df, *args, **kwargs):
        captured_dfs.append(df)
        return original_with_group_totals(df, *args, **kwargs)

    monkeypatch.setattr(botnets, "with_group_totals", spy_with_group_totals)
    category_by_ip = {"a": 1, "b": 1, "alone": 2}
    events = [
        (MIDNIGHT + second, category, ip, "view")
        for ip, category in category_by_ip.items()
        for second in range(3)
    ]
    groups_df = botnets.find_lockstep_groups(create_events_df(spark, events))
    assert collect_sorted_rows(groups_df, "ip", "leader", "group_size") == [
        ("a", "a", 2),
        ("b", "a", 2),
    ]
    assert collect_sorted_rows(captured_dfs[0], "ip") == [("a",), ("b",)]
