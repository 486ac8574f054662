"""Batch-by-batch tests for streaming jobs: late files, late rows, and streams that advance at different rates."""

from __future__ import annotations

import gzip
import os

import pytest

from clickguard.sources.files import (
    find_changed_files,
    read_complete_lines,
    stream_lines,
)
from clickguard.sources.tables import stream_events, stream_table
from clickguard.sources.topic import FolderTopic
from clickguard.storage.tables import AppendTable
from clickguard.streaming import blocking, ingest
from clickguard.streaming.traffic import ClickRates, HeavyHitters
from tests.support import MIDNIGHT, at, append_rows, collect_sorted_rows


def clicks(ip, *seconds):
    return [
        (msg_id, MIDNIGHT + second, 1, ip, "click", "p", at(second))
        for msg_id, second in enumerate(seconds)
    ]


def block_writes(ip, *seconds):
    return [(ip, at(second), "manual") for second in seconds]


def test_reads_file_with_old_modification_time(spark, tmp_path):
    accepted = AppendTable(spark, f"{tmp_path}/accepted", ingest.ACCEPTED_SCHEMA)
    rejected = AppendTable(spark, f"{tmp_path}/rejected", ingest.REJECTED_SCHEMA)
    for offset in range(2):
        existing_files = set(tmp_path.glob("topic_records.parquet/*"))
        append_rows(tmp_path, "topic_records", [(0, offset, at(0), None)])
        if existing_files:
            os.utime(
                *set(tmp_path.glob("topic_records.parquet/*")) - existing_files, (1, 1)
            )
        records_df = stream_table(spark, str(tmp_path), "topic_records")
        ingest.quarantine(records_df, str(tmp_path), accepted, rejected).catch_up()
    assert collect_sorted_rows(rejected.read(), "record_offset") == [(0,), (1,)]


def test_relay_preserves_lines_without_duplicates_after_restart(spark, tmp_path):
    files = {
        "n" * 255: ("\ufeffabc\n\ufeffabc\nabc\n", ["\ufeffabc", "\ufeffabc", "abc"]),
        "marked without end": ("\ufeff\r\n x ", ["\ufeff", " x "]),
        "windows": ("a\r\na\r\n\r\n", ["a", "a", ""]),
        "packed.gz": ("Ünï\n" * 2, ["Ünï"] * 2),
    }
    (landing_dir := tmp_path / "drop").mkdir()
    topic = FolderTopic(f"{tmp_path}/topic")
    for names in ([*files][:1], [*files][1:]):
        for name in names:
            content = files[name][0].encode()
            (landing_dir / name).write_bytes(
                gzip.compress(content) if name.endswith(".gz") else content
            )
        ingest.relay(
            stream_lines(spark, str(landing_dir)), f"{tmp_path}/checkpoint", topic
        ).catch_up()
    expected = sorted(
        (name, line.encode()) for name, (_, lines) in files.items() for line in lines
    )
    assert collect_sorted_rows(topic.read(spark), "file_name", "value") == expected


def test_defers_incomplete_line_in_file_with_byte_order_mark(spark, tmp_path):
    (tmp_path / "growing").write_bytes("\ufeffone\ntwo\nth".encode())
    (tmp_path / "resting").write_bytes("\ufeffa\n".encode())
    actual = collect_sorted_rows(
        read_complete_lines(spark, str(tmp_path)), "file_name", "position", "line"
    )
    assert actual == [
        ("growing", 4, "\ufeffone"),
        ("growing", 8, "two"),
        ("resting", 2, "\ufeffa"),
    ]


def test_reads_only_new_or_appended_files(spark, tmp_path):
    for name in ("resting", "growing [1] 100%"):
        (tmp_path / name).write_text("a\n")
    positions_df = read_complete_lines(spark, str(tmp_path)).select(
        "file_uri", "position"
    )
    (tmp_path / "growing [1] 100%").write_text("a\nb\n")
    (tmp_path / "new").write_text("c\n")
    lines_df = read_complete_lines(
        spark, find_changed_files(str(tmp_path), positions_df)
    )
    assert collect_sorted_rows(lines_df, "line") == [("a",), ("b",), ("c",)]


def test_heavy_hitters_count_rows_that_are_hours_late(spark, tmp_path):
    heavy_hitters = HeavyHitters(spark, f"{tmp_path}/hitters")
    for batch in (
        clicks("punctual", 0, 10_800),
        clicks("late", *range(25)),
        clicks("late", *range(25)),
    ):
        append_rows(tmp_path, "messages", batch)
        heavy_hitters.job(stream_events(spark, str(tmp_path))).catch_up()
    expected = [
        (at(0), "late", 50, 51),
        (at(0), "punctual", 1, 51),
        (at(10_800), "punctual", 1, 1),
    ]
    assert collect_sorted_rows(heavy_hitters.read()) == expected


def test_renewal_exactly_at_expiry_in_later_batch_emits_no_notice(spark, tmp_path):
    notices = AppendTable(spark, f"{tmp_path}/notices", blocking.NOTICE_SCHEMA)
    first_batch = block_writes("bot", 0) + block_writes("clock", 600)
    for batch in (first_batch, block_writes("bot", 600), block_writes("clock", 1200)):
        append_rows(tmp_path, "block_writes", batch)
        job = blocking.change_feed(
            stream_table(spark, str(tmp_path), "block_writes"), str(tmp_path), notices
        )
        job.catch_up()
    assert collect_sorted_rows(notices.read()) == [
        ("bot", at(0), "block"),
        ("clock", at(600), "block"),
    ]
    job.run_to_end()
    assert collect_sorted_rows(notices.read().filter("notice = 'release'")) == [
        ("bot", at(1200), "release")
    ]


class EnforcementHarness:
    """Test harness that feeds an enforcement job one batch per call."""

    def __init__(self, spark, base_dir):
        self.home = base_dir
        self.counts = AppendTable(
            spark, f"{base_dir}/counts", blocking.ENFORCEMENT_SCHEMA
        )
        for table in ("messages", "block_writes"):
            append_rows(base_dir, table, [])
        streams = (
            stream_table(spark, str(base_dir), table)
            for table in ("messages", "block_writes")
        )
        self.job = blocking.enforcement(*streams, f"{base_dir}/checkpoint", self.counts)

    def batch(self, **rows_by_table):
        for table, rows in rows_by_table.items():
            append_rows(self.home, table, rows)
        self.job.catch_up()
        return collect_sorted_rows(
            blocking.enforcement_totals(self.counts.read()),
            "minute_start",
            "admitted",
            "blocked",
        )


@pytest.mark.parametrize(
    "order", [("messages", "block_writes"), ("block_writes", "messages")]
)
def test_enforcement_totals_are_independent_of_backlog_read_order(
    spark, tmp_path, order
):
    batches = {
        "messages": [clicks("bot", 0, 60, 659, 661, 86_400)],
        "block_writes": [block_writes("bot", 60), block_writes("bot", 61, 86_400)],
    }
    harness = EnforcementHarness(spark, tmp_path)
    *_, totals = (
        harness.batch(**{table: rows}) for table in order for rows in batches[table]
    )
    assert totals == [
        (at(0), 1, 0),
        (at(60), 0, 1),
        (at(600), 0, 1),
        (at(660), 1, 0),
        (at(86_400), 0, 1),
    ]


def test_messages_are_counted_and_evicted_while_block_write_stream_is_idle(
    spark, tmp_path
):
    harness = EnforcementHarness(spark, tmp_path)
    harness.batch(block_writes=block_writes("bot", 0), messages=clicks("bot", 0))
    for i in range(1, 5):
        assert harness.batch(messages=clicks("bot", 7200 * i))[-1] == (
            at(7200 * i),
            1,
            0,
        )
    assert spark.read.parquet(f"{tmp_path}/checkpoint/messages").count() == 3
    assert spark.read.parquet(f"{tmp_path}/checkpoint/writes").count() == 0


def test_click_rates_evict_events_outside_window(spark, tmp_path):
    rates = ClickRates(spark, f"{tmp_path}/rates")
    for batch in (clicks("gone", 0), clicks("edge", 1400, 1401), clicks("new", 2000)):
        append_rows(tmp_path, "messages", batch)
        rates.job(stream_events(spark, str(tmp_path))).catch_up()
    assert collect_sorted_rows(rates.read(), "ip", "clicks_per_minute") == [
        ("edge", 0.1),
        ("new", 0.1),
    ]
    assert spark.read.parquet(f"{tmp_path}/rates/events").count() == 3
