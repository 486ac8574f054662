"""Tests that incremental jobs are idempotent and recover from interrupted runs."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from clickguard.jobs.backfill import Backfill
from clickguard.jobs.feed import ENVELOPE_SCHEMA, ConsumerGroups, FileFollower
from clickguard.jobs.incremental import (
    DetectionTable,
    EventArchive,
    MinuteTable,
    split_loads_at,
)
from clickguard.operators.activity import compute_window_activity
from clickguard.operators.decode import decode_events
from clickguard.sources.tables import SCHEMAS, read_events
from clickguard.storage.tables import AppendTable, KeyedTable
from tests.support import (
    MIDNIGHT,
    at,
    burst,
    create_events_df,
    create_df,
    collect_sorted_rows,
    encode_message,
)


def test_windows_from_minute_aggregates_match_raw_events(spark, odd_dir, tmp_path):
    events_df = read_events(spark, odd_dir)
    table = MinuteTable(spark, str(tmp_path))
    for load_id, load_df in 2 * split_loads_at(events_df, at(0)):
        table.add(load_df, load_id)
    table.compact()
    columns = ("ip", "window_start", "clicks", "views", "n_categories")
    assert collect_sorted_rows(table.windows(), *columns) == collect_sorted_rows(
        compute_window_activity(events_df), *columns
    )


def test_late_views_retract_only_affected_detections(spark, tmp_path):
    table = DetectionTable(spark, str(tmp_path), window_minutes=2)
    table.add(
        create_events_df(
            spark,
            [(MIDNIGHT - 1, 1, ip, "click") for ip in ("healed", "untouched")] * 6,
        ),
        1,
    )
    for _ in range(2):
        table.add(create_events_df(spark, [(MIDNIGHT, 1, "healed", "view")] * 2), 2)
    assert collect_sorted_rows(table.changes_since(1)) == [
        ("healed", at(-60), "delete", 6, 2, 1)
    ]
    expected = [("healed", at(-120)), ("untouched", at(-120)), ("untouched", at(-60))]
    assert collect_sorted_rows(table.read(), "ip", "window_start") == expected


def test_archive_deduplicates_by_topic_offset(spark, tmp_path):
    archive = EventArchive(spark, str(tmp_path))
    records = burst("a", -1, 5)
    for load_id, rows in ((1, records[:3]), (2, records[1:]), (1, records[:3])):
        archive.add(
            decode_events(create_df(spark, rows, SCHEMAS["topic_records"])), load_id
        )
    assert collect_sorted_rows(archive.read(), "record_offset", "load") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
    ]
    assert (tmp_path / "event_date=2025-03-08" / "event_hour=23").is_dir()


def test_backfill_is_idempotent(spark, tmp_path):
    # The truncated line is synthetic test data.
    texts = [encode_message(MIDNIGHT, 1, "bot", "click")] * 6 + ['{"unixTime": 1']
    lines_df = create_df(
        spark,
        [("f", n, "p", at(n), text) for n, text in enumerate(texts)],
        SCHEMAS["partner_lines"],
    )
    for _ in range(2):
        backfill = Backfill(spark, str(tmp_path))
        backfill.run(lines_df)
        assert collect_sorted_rows(backfill.rejects.read()) == [
            ("f", texts[-1], "malformed")
        ]
        assert collect_sorted_rows(backfill.summary()) == [
            ("bot", 10, at(-540), at(5), at(605))
        ]


def test_file_follower_publishes_exactly_once_after_offset_commit_failure(
    spark, tmp_path
):
    topic = AppendTable(spark, str(tmp_path / "topic"), ENVELOPE_SCHEMA)
    lines_df = create_df(
        spark,
        [("f", n, "same") for n in (1, 2, 3)],
        "file_name string, position long, line string",
    )

    def run_follower(max_position):
        FileFollower(spark, str(tmp_path / "state"), topic).run(
            lines_df.filter(col("position") <= max_position)
        )

    with patch.object(KeyedTable, "upsert", side_effect=OSError), pytest.raises(
        OSError
    ):
        run_follower(2)
    for _ in range(3):
        run_follower(3)
    assert collect_sorted_rows(topic.read(), "position", "run") == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]


def test_consumer_groups_read_each_record_once(spark, tmp_path):
    groups = ConsumerGroups(spark, str(tmp_path))
    commits = [
        ("rewound", 0, 1, 4, at(0)),
        ("rewound", 0, 2, 3, at(1)),
        ("elsewhere", 1, 1, 0, at(0)),
    ]
    groups.import_commits(create_df(spark, commits, SCHEMAS["offset_commits"]))

    def catch_up(record_count):
        report_df = groups.catch_up(
            create_df(spark, burst("a", 0, record_count), SCHEMAS["topic_records"])
        )
        return dict(collect_sorted_rows(report_df, "consumer_group", "records_read"))

    assert catch_up(5) == {"rewound": 2, "elsewhere": 0}
    assert catch_up(5) == {"rewound": 0, "elsewhere": 0}
    assert catch_up(6) == {"rewound": 1, "elsewhere": 1}
    assert groups.delivered.read().count() == 4
