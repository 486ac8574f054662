"""Tests that the watermark delay sweep counts distinct categories per window without grouping windows by category."""

from __future__ import annotations

import re

from pyspark.sql.functions import col, timestamp_seconds

from clickguard import Rules
from clickguard.jobs.lateness import sweep_lateness
from tests.support import MIDNIGHT, create_events_df, collect_sorted_rows


def test_category_is_still_counted_when_its_latest_event_is_dropped(spark, capsys):
    event_rows = [
        (0, 1, "x"),
        (0, 2, "x"),
        (0, 1, "y"),
        (900, 1, "clock"),
        (60, 2, "x"),
        (60, 2, "y"),
    ]
    events_df = create_events_df(
        spark,
        [
            (MIDNIGHT + second, category_id, ip, "view")
            for second, category_id, ip in event_rows
        ],
    )
    staggered_events_df = events_df.withColumn(
        "arrived_at", timestamp_seconds(col("msg_id") * 60)
    )
    sweep_df = sweep_lateness(
        staggered_events_df, (0, 60), rules=Rules(max_categories=1)
    )
    sweep_df.explain("formatted")
    assert not re.search(
        r"Keys \[\d+\]: .*window_start.*category_id", capsys.readouterr().out
    )
    assert collect_sorted_rows(sweep_df) == [(0, 2, 2, 9, 0), (60, 0, 0, 0, 0)]
