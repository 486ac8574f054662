"""Tests for window aggregation against a brute-force reference that assigns each event to all of its windows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from clickguard import HourGrid, Rules, SlidingGrid
from clickguard.operators.activity import (
    explode_windows,
    compute_window_activity,
    window_runs,
    compute_window_runs_by_length,
    with_pane,
)
from clickguard.operators.replay import count_flagged_windows
from tests.support import (
    MIDNIGHT,
    at,
    create_events_df,
    create_df,
    sort_rows,
    instant,
    collect_sorted_rows,
)

COLUMNS = ("ip", "window_start", "clicks", "views", "n_categories")


@pytest.fixture(scope="module")
def traffic():
    rng = random.Random(1)
    times = [
        0,
        1,
        *(
            MIDNIGHT + rng.randrange(-7300, 7300, step)
            for step in (1, 60, 600)
            for _ in range(90)
        ),
    ]
    return [
        (time, rng.randrange(5), rng.choice("aab"), rng.choice(["click", "view"]))
        for time in times
    ]


def get_window_starts(time, grid):
    if isinstance(grid, HourGrid):
        latest_start = time - time % 3600 % grid.slide
        return [
            latest_start - step * grid.slide
            for step in range(grid.length // grid.slide + 1)
        ]
    return [
        start
        for start in range(time - grid.length + 1, time + 1)
        if start % grid.slide == 0
    ]


def compute_expected_counts(traffic, grid):
    windows = defaultdict(list)
    for time, category, ip, action in traffic:
        for start in get_window_starts(time, grid):
            windows[ip, instant(start)].append((time, category, action))
    rows = []
    for key, events in windows.items():
        times, categories, actions = zip(*events)
        rows.append(
            (
                *key,
                actions.count("click"),
                actions.count("view"),
                len(set(categories)),
                instant(max(times)),
            )
        )
    return sort_rows(rows)


SLIDING_GRIDS = [
    SlidingGrid(),
    SlidingGrid(600, 600),
    SlidingGrid(300, 140),
    SlidingGrid(45, 100),
    SlidingGrid(20, 1),
]


@pytest.mark.parametrize("grid", SLIDING_GRIDS, ids=str)
def test_sweep_line_counts_match_brute_force(spark, traffic, grid):
    windows_df = explode_windows(
        window_runs(create_events_df(spark, traffic), grid), grid
    )
    assert collect_sorted_rows(
        windows_df, *COLUMNS, "last_event"
    ) == compute_expected_counts(traffic, grid)


@pytest.mark.parametrize(
    "grid",
    [*SLIDING_GRIDS, HourGrid(), HourGrid(840, 420), HourGrid(60, 5400)],
    ids=str,
)
def test_pane_aggregation_matches_brute_force(spark, traffic, grid):
    windows_df = compute_window_activity(
        create_events_df(spark, traffic), grid, latest=["event_time"]
    )
    assert collect_sorted_rows(
        windows_df, *COLUMNS, "event_time"
    ) == compute_expected_counts(traffic, grid)


def test_multiple_window_lengths_match_per_length_results(spark, traffic):
    lengths = (1, 7, 30)
    windows_df = explode_windows(
        compute_window_runs_by_length(create_events_df(spark, traffic), lengths)
    )
    expected = [
        (minutes, *row)
        for minutes in lengths
        for row in compute_expected_counts(traffic, SlidingGrid(minutes * 60))
    ]
    assert (
        collect_sorted_rows(windows_df, "window_minutes", *COLUMNS, "last_event")
        == expected
    )


def test_hour_grid_restarts_every_hour(spark):
    grid = HourGrid(14 * 60, 7 * 60)
    events_df = create_events_df(
        spark,
        [(MIDNIGHT - 120, 1, "before", "view"), (MIDNIGHT + 180, 1, "past", "view")],
    )
    keys = collect_sorted_rows(
        compute_window_activity(events_df, grid).select("ip", grid.key("window_start"))
    )
    expected_minutes = {"before": (-4, 3, 10), "past": (0, 7, 14)}
    assert keys == [
        (ip, at(60 * minute))
        for ip in expected_minutes
        for minute in expected_minutes[ip]
    ]


def test_legacy_label_is_599990_minutes_before_window_start(spark):
    windows_df = create_df(spark, [(at(0),)], "window_start timestamp")
    assert collect_sorted_rows(
        windows_df.select(HourGrid().legacy_label("window_start"))
    ) == [(at(-599_990 * 60),)]


@pytest.mark.parametrize(
    "grid", [SlidingGrid(), SlidingGrid(300, 140), SlidingGrid(1500, 60)], ids=str
)
def test_replay_evaluates_updated_windows_after_each_batch(spark, traffic, grid):
    rules = Rules(max_events=9, max_ratio=2, max_categories=3)
    num_batches = 7
    expected = Counter()
    for batch_id in range(num_batches):
        cumulative_events = [
            event
            for msg_id, event in enumerate(traffic)
            if msg_id % num_batches <= batch_id
        ]
        batch_events = traffic[batch_id::num_batches]
        updated_windows = {
            (ip, instant(start))
            for time, _, ip, _ in batch_events
            for start in get_window_starts(time, grid)
        }
        for ip, start, *counts, _ in compute_expected_counts(cumulative_events, grid):
            if (ip, start) in updated_windows and rules.is_bot(*counts):
                expected[ip, batch_id] += 1
    events_df = with_pane(create_events_df(spark, traffic), grid).withColumn(
        "moment", col("msg_id") % num_batches
    )
    assert collect_sorted_rows(
        count_flagged_windows(events_df, grid, "moment", rules)
    ) == sorted((*key, n) for key, n in expected.items())
