"""Tests for windowed click and view counts computed without category aggregation."""

from __future__ import annotations

import random

import pytest

from clickguard import SlidingGrid
from clickguard.jobs import detection
from clickguard.operators.activity import (
    compute_count_runs,
    explode_windows,
    compute_window_activity,
)
from tests.support import MIDNIGHT, create_events_df, collect_sorted_rows


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(1)
    timestamps = [
        MIDNIGHT + rng.randrange(-7200, 7200, step)
        for step in (1, 60, 600)
        for _ in range(40)
    ]
    return create_events_df(
        spark,
        [
            (timestamp, 1, rng.choice("aab"), rng.choice(["click", "view"]))
            for timestamp in timestamps
        ],
    )


@pytest.mark.parametrize(
    "grid", [SlidingGrid(), SlidingGrid(300, 140), SlidingGrid(45, 100)], ids=str
)
def test_exploded_count_runs_match_window_activity(events, grid):
    columns = ("ip", "window_start", "clicks", "views")
    windows_df = explode_windows(compute_count_runs(events, grid), grid)
    assert collect_sorted_rows(windows_df, *columns) == collect_sorted_rows(
        compute_window_activity(events, grid), *columns
    )


def test_ratio_rule_sorts_each_block_once(events, capsys):
    detection.find_ratio_offenders(events).explain()
    assert capsys.readouterr().out.count("Sort [block") == 1


def test_rate_rule_sorts_each_block_once_and_uses_single_count(events, capsys):
    detection.find_rate_offenders(events).explain()
    plan = capsys.readouterr().out
    assert plan.count("Sort [block") == 1
    assert "sum(clicks" not in plan
