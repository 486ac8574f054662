"""Tests for ready times (the first arrival at which an IP violates a rule) and the replay that computes them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from clickguard import Rules, SlidingGrid
from clickguard.jobs.lateness import compute_ready_times
from clickguard.operators.activity import with_pane
from clickguard.operators.decode import to_events
from clickguard.operators.replay import count_flagged_windows
from clickguard.operators.sizing import ROWS_PER_TASK
from clickguard.sources.tables import SCHEMAS
from tests.support import MIDNIGHT, at, create_events_df, create_df, collect_sorted_rows


def test_events_are_sorted_once(spark, capsys):
    compute_ready_times(
        create_events_df(spark, [(MIDNIGHT, 1, "bot", "click")] * 6)
    ).explain()
    assert capsys.readouterr().out.count("Sort [") == 1


def test_ready_time_is_first_arrival_that_exceeds_event_limit(spark):
    arrivals = {
        "at once": [1.5] * 9,
        "within a second": [1.1, 1.2, 1.3, 1.4, 1.5],
        "last": [1, 2, 3, 4],
        "calm": [1],
    }
    events = [(ip, 0, arrival) for ip in arrivals for arrival in arrivals[ip]]
    events += [
        ("two minutes", -60, 0),
        *(("two minutes", 0, arrival) for arrival in range(1, 9)),
    ]
    rows = [
        (msg_id, MIDNIGHT + second, 1, ip, "view", "partner", at(arrival))
        for msg_id, (ip, second, arrival) in enumerate(events)
    ]
    ready_times_df = compute_ready_times(
        to_events(create_df(spark, rows, SCHEMAS["messages"])),
        rules=Rules(max_events=3),
    )
    assert dict(collect_sorted_rows(ready_times_df)) == {
        "at once": at(1.5),
        "within a second": at(1.4),
        "last": at(4),
        "two minutes": at(3),
    }


@pytest.mark.parametrize("moments", [2, 50])
def test_replay_result_is_independent_of_chunk_boundaries(spark, moments):
    rng = random.Random(1)
    grid = SlidingGrid()
    rules = Rules(max_events=25, max_ratio=2, max_categories=7)
    events = [
        (
            MIDNIGHT + rng.randrange(-2000, 2000),
            rng.randrange(8),
            rng.choice("aab"),
            rng.choice(["click", "view"]),
        )
        for _ in range(300)
    ]

    def run_replay(session):
        events_df = with_pane(create_events_df(session, events), grid).withColumn(
            "moment", col("msg_id") % moments
        )
        return collect_sorted_rows(
            count_flagged_windows(events_df, grid, "moment", rules, latest=["msg_id"])
        )

    chunked_session = spark.newSession()
    chunked_session.conf.set(ROWS_PER_TASK, 3)
    chunked_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    assert run_replay(chunked_session) == run_replay(spark) != []
