"""Tests for the initial load of a detection table."""

from __future__ import annotations

from clickguard.jobs.incremental import DetectionTable
from clickguard.storage.tables import KeyedTable
from tests.support import MIDNIGHT, create_events_df, collect_sorted_rows


def test_initial_load_computes_detections_without_join(
    spark, tmp_path, monkeypatch, capsys
):
    original_upsert = KeyedTable.upsert
    monkeypatch.setattr(
        KeyedTable, "upsert", lambda *args: args[1].explain() or original_upsert(*args)
    )
    table = DetectionTable(spark, str(tmp_path))
    table.add(create_events_df(spark, [(MIDNIGHT, 1, "x", "click")] * 6), 1)
    assert "Join" not in capsys.readouterr().out
    assert collect_sorted_rows(table.read(), "clicks") == [(6,)] * 10
