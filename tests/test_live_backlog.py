"""Tests for the minute detector's state when every IP in a backlog is still active."""

from __future__ import annotations

import time

from clickguard.operators.decode import validate_records
from clickguard.settings import MinuteDetection
from clickguard.sources.tables import stream_table
from clickguard.storage.block_list import BlockList
from clickguard.storage.tables import AppendTable
from clickguard.streaming import sessions
from clickguard.streaming.minute_detector import (
    WRITE_LOG_SCHEMA,
    build_minute_detector_job,
    aggregate_write_log,
)
from clickguard.streaming.service import live_detector
from tests.support import MIDNIGHT, at, burst, append_rows, collect_sorted_rows


def topic(spark, base_dir, records):
    append_rows(base_dir, "topic_records", records)
    return stream_table(spark, str(base_dir), "topic_records")


def test_backlog_ips_share_state_rows_that_are_restored_after_restart(spark, tmp_path):
    def run_detector(num_partitions, records):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        block_list = BlockList(session, f"{tmp_path}/blocks")
        job = live_detector(
            topic(session, tmp_path, records),
            f"{tmp_path}/checkpoint",
            block_list,
            MinuteDetection(),
        )
        return job.catch_up().lastProgress.stateOperators[
            0
        ].numRowsTotal, collect_sorted_rows(block_list.active(), "ip")

    backlog = [record for i in range(300) for record in burst(f"person {i}", 3600, 5)]
    assert run_detector(1, backlog) == (16, [])
    future_second = (int(time.time()) - MIDNIGHT) // 86_400 * 86_400 + 2 * 86_400 + 3600
    live_records = [
        record for i in range(40) for record in burst(f"visitor {i}", future_second, 1)
    ]
    assert run_detector(3, burst("person 7", 3601, 1) + live_records) == (
        16 + 40,
        [("person 7",)],
    )


def test_existing_checkpoint_without_state_buckets_stays_unbucketed(spark, tmp_path):
    (tmp_path / "stream").mkdir()
    assert sessions.Backlog.of_checkpoint(spark, str(tmp_path)) is None


def test_ips_in_same_state_bucket_time_out_independently(spark, tmp_path):
    write_log = AppendTable(spark, f"{tmp_path}/log", WRITE_LOG_SCHEMA)
    backlog = sessions.Backlog(MIDNIGHT, lots=1)

    def build_job(records):
        validated_df = validate_records(topic(spark, tmp_path, records))
        detection = MinuteDetection(rewrite_on_timeout=True)
        return build_minute_detector_job(
            validated_df,
            f"{tmp_path}/checkpoint",
            None,
            detection,
            write_log=write_log,
            backlog=backlog,
        )

    def collect_timeouts():
        return collect_sorted_rows(
            aggregate_write_log(write_log.read()).filter("cause = 'timeout'"),
            "ip",
            "date_create",
            "states",
        )

    initial_records = burst("early", -3600, 6, arrival=0) + burst(
        "idle", -3600, 5, arrival=0
    )
    build_job(initial_records + burst("late", -3600, 5, arrival=300)).catch_up()
    build_job(
        burst("idle", -3600, 1, arrival=601) + burst("late", -3600, 1, arrival=601)
    ).catch_up()
    assert collect_timeouts() == [("early", at(600), 11)]
    build_job(burst("live", 700, 6)).run_to_end()
    assert collect_timeouts() == [
        ("early", at(600), 11),
        ("late", at(1201), 11),
        ("live", at(1300), 11),
    ]
