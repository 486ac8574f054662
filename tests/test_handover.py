"""Tests that a warm start merges saved and streaming counts without joining all windows."""

from __future__ import annotations

from clickguard.sources.tables import SCHEMAS, stream_events
from clickguard.storage.tables import DailyTable
from clickguard.streaming.window_detector import WarmStartDetector
from tests.support import MIDNIGHT, at, append_rows, create_df, collect_sorted_rows


def test_saved_counts_merge_into_matching_window_without_join(
    spark, tmp_path, monkeypatch, capsys
):
    original_upsert = DailyTable.upsert
    monkeypatch.setattr(
        DailyTable, "upsert", lambda *args: args[1].explain() or original_upsert(*args)
    )
    saved_partials = [
        ("x", (at(start), at(end)), 3, 0, [2], None)
        for start, end in ((0, 600), (-60, 600), (-59.5, 540.5))
    ]
    append_rows(
        tmp_path,
        "messages",
        [(msg_id, MIDNIGHT, 1, "x", "click", "p", at(0)) for msg_id in range(3)],
    )
    detector = WarmStartDetector(spark, f"{tmp_path}/handover")
    detector.job(
        create_df(spark, saved_partials, SCHEMAS["window_partials"]),
        stream_events(spark, str(tmp_path)),
    ).catch_up()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and "Join" not in plan
    assert collect_sorted_rows(detector.flagged()) == [
        ("x", at(0), at(600), 6, 0, 2, True)
    ]
