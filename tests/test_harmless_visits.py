"""Tests that completed visits that cannot violate a rule are pruned before session merging."""

from __future__ import annotations

import pyarrow as pa

from clickguard import HourGrid, Rules
from clickguard.settings import MinuteDetection
from clickguard.sources.tables import stream_table
from clickguard.streaming.service import run_profiles
from clickguard.streaming.sessions import Sessionizer, _assign_visit_ids
from tests.support import burst, append_rows, collect_sorted_rows


def test_prunes_only_completed_visits_within_all_thresholds():
    retained_rows = [
        ("chain", 0, 600, 3, 0, [1], True),
        ("chain", 600, 1200, 3, 0, [1], True),
        ("chain", 1200, 1800, 0, 9, [1], True),
        ("spread", 0, 600, 0, 3, [1, 2, 3], True),
        ("spread", 60, 660, 0, 3, [4, 5, 6], True),
        ("flood", 0, 600, 0, 1001, [1], True),
        ("active", 0, 600, 1, 0, [1], False),
    ]
    pruned_rows = [
        ("chain", 1860, 2460, 5, 0, [1], True),
        ("person", 0, 600, 5, 500, [1, 2, 3, 4, 5], True),
        ("person", 60, 660, 0, 495, [1, 2, 3, 4, 5], True),
        (None, None, None, None, None, [], True),
    ]
    column_names = [
        "ip",
        "first_start",
        "last_start",
        "clicks",
        "views",
        "categories",
        "settled",
    ]
    spans = pa.table(
        [list(column) for column in zip(*pruned_rows, *retained_rows)],
        names=column_names,
    )
    filtered_spans = Sessionizer(
        600, bool, 60, may_matter=Rules().could_be_bots
    )._worth_merging(spans, _assign_visit_ids(spans))
    assert list(zip(*filtered_spans.to_pydict().values())) == retained_rows


def test_each_profile_detects_bots_at_its_window_boundary(spark, tmp_path):
    gap_by_ip = {"ten": 600, "eleven": 660, "twenty": 1200, "too slow": 1260}
    records = [
        record
        for ip, gap in gap_by_ip.items()
        for second in (0, gap)
        for record in burst(ip, second, 3, arrival=0)
    ]
    append_rows(tmp_path, "topic_records", records + burst("clock", 9000, 1))
    profiles = [
        ("usual", MinuteDetection()),
        ("seven", MinuteDetection(grid=HourGrid(840, 420))),
    ]
    flagged_df = run_profiles(
        stream_table(spark, str(tmp_path), "topic_records"),
        profiles,
        f"{tmp_path}/profiles",
    )
    expected = [
        ("seven", "eleven", 2),
        ("seven", "ten", 2),
        ("seven", "twenty", 1),
        ("usual", "ten", 1),
    ]
    assert collect_sorted_rows(flagged_df, "profile", "ip", "flags") == expected
