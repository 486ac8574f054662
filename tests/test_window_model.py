"""Tests for the selection of the window model's training data."""

from __future__ import annotations

from clickguard.learning import classifier
from clickguard.sources.tables import SCHEMAS
from tests.support import MIDNIGHT, create_events_df, create_df, collect_sorted_rows


def test_aggregates_windows_only_for_training_ips(spark, tmp_path, monkeypatch):
    captured_dfs = []
    original_window_runs = classifier.window_runs
    monkeypatch.setattr(
        classifier,
        "window_runs",
        lambda *args: captured_dfs.append(args[0]) or original_window_runs(*args),
    )
    events_df = create_events_df(
        spark,
        [(MIDNIGHT, 1, ip, "view") for ip in ("training", "held out", "unlabelled")],
    )
    labels_df = create_df(
        spark,
        [("training", True, False), ("held out", True, True)],
        SCHEMAS["ip_labels"],
    )
    classifier.train_window_model(events_df, labels_df, f"{tmp_path}/model")
    assert collect_sorted_rows(captured_dfs[0], "ip") == [("training",)]
