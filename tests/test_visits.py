"""Tests for visit sessionization across batches and the state persisted between them."""

from __future__ import annotations

from clickguard.sources.tables import stream_events
from clickguard.storage.tables import AppendTable
from clickguard.streaming.traffic import VISIT_SCHEMA, visits
from tests.support import MIDNIGHT, at, append_rows, collect_sorted_rows


def view(ip, second, category=1):
    return (second, MIDNIGHT + second, category, ip, "view", "p", at(second))


def test_batch_persists_state_only_for_updated_open_visits(spark, tmp_path):
    output_table = AppendTable(spark, f"{tmp_path}/visits", VISIT_SCHEMA)
    backlog = [
        view("gone", -9000),
        view("resting", 0),
        view("bridged", 0),
        view("bridged", 1200, 2),
    ]
    for batch in (backlog, [view("bridged", 600, 3)], [view("bridged", 1801)]):
        append_rows(tmp_path, "messages", batch)
        job = visits(stream_events(spark, str(tmp_path)), str(tmp_path), output_table)
        assert not job.catch_up().lastProgress.stateOperators
    state_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/open"), "ip", "views"
    )
    assert state_rows == [("bridged", 1)] * 3 + [("bridged", 3), ("resting", 1)]
    assert collect_sorted_rows(output_table.read(), "ip") == [("gone",), ("resting",)]
    job.run_to_end()
    assert collect_sorted_rows(output_table.read().filter("ip = 'bridged'")) == [
        ("bridged", at(0), at(1200), 0, 3, 3, False),
        ("bridged", at(1801), at(1801), 0, 1, 1, False),
    ]
