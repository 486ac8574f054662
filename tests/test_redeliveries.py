"""Tests for the deduplication state retained between micro-batches."""

from __future__ import annotations

from clickguard.sources.tables import stream_events
from clickguard.storage.tables import AppendTable
from clickguard.streaming.ingest import DEDUPLICATED_EVENT_SCHEMA, deduplicate_events
from tests.support import MIDNIGHT, at, append_rows, collect_sorted_rows


def test_state_retains_only_events_within_allowed_lateness(spark, tmp_path):
    output = AppendTable(spark, f"{tmp_path}/output", DEDUPLICATED_EVENT_SCHEMA)
    for seconds in ((-9000, -9000, 0, 1, 1200), (-9000, -1, 0, 1, 2, 1200)):
        append_rows(
            tmp_path,
            "messages",
            [
                (second, MIDNIGHT + second, 1, "x", "view", None, at(0))
                for second in seconds
            ],
        )
        query = deduplicate_events(
            stream_events(spark, str(tmp_path)), str(tmp_path), output
        ).catch_up()
        assert not query.lastProgress.stateOperators
    assert collect_sorted_rows(output.read(), "msg_id") == [
        (-9000,),
        (0,),
        (1,),
        (2,),
        (1200,),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/passed"), "event_time"
    ) == [(at(1),), (at(2),), (at(1200),)]
