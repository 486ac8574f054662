"""Tests for predicate pushdown when a small micro-batch reads stored cells."""

from __future__ import annotations

from clickguard.storage.workspace import materialize
from clickguard.streaming import window_detector
from tests.support import at, create_df, collect_sorted_rows


def test_non_overlapping_cells_are_filtered_with_predicate_pushdown(spark, capsys):
    stored_cells = [
        ("a", 5340, False),
        ("a", 5400, False),
        ("a", 5940, True),
        ("b", 5400, False),
        ("b", 6000, True),
    ]
    rows = [
        (ip, last_start - 540, last_start, at(0), is_new)
        for ip, last_start, is_new in [*stored_cells, ("c", 6000, False)]
    ]
    schema = "ip string, first_start long, last_start long, batch_time timestamp, fresh boolean"
    cells_df = materialize(create_df(spark, rows, schema), "cells")
    overlapping_df = window_detector._filter_overlapping_cells(
        cells_df, cells_df.filter("fresh")
    )
    assert collect_sorted_rows(overlapping_df, "ip", "last_start") == [
        ("a", 5400),
        ("a", 5940),
        ("b", 6000),
    ]
    overlapping_df.explain("formatted")
    assert "GreaterThanOrEqual(last_start,5400)" in capsys.readouterr().out
