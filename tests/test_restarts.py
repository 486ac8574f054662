"""Tests that streams produce the same result after restarts and a replayed batch as in one uninterrupted run."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.types import StructType

from clickguard.plans import detectors_sql, streams_sql
from clickguard.settings import MinuteDetection, WindowDetection
from clickguard.sources.tables import SCHEMAS, read_table, stream_events, stream_table
from clickguard.storage.block_list import BlockList
from clickguard.storage.tables import AppendTable
from clickguard.streaming import (
    blocking,
    ingest,
    minute_detector,
    traffic,
    window_detector,
)
from clickguard.streaming.rejects import Rejects
from clickguard.streaming.service import validating_detector
from tests.odd_tables import generate_edge_case_tables
from tests.support import crash_before_commit, append_rows, difference, open_duckdb

NUM_INPUT_BATCHES = 3
TIME_COLUMNS = {
    "messages": "arrived_at",
    "topic_records": "arrived_at",
    "block_writes": "date_create",
}

# Exceeds the maximum lateness of the edge-case rows.
LENIENT_WATERMARK_SECONDS = 3600


def quarantine(spark, home):
    accepted = AppendTable(spark, f"{home}/accepted", ingest.ACCEPTED_SCHEMA)
    rejected = AppendTable(spark, f"{home}/rejected", ingest.REJECTED_SCHEMA)
    return (
        ingest.quarantine(
            stream_table(spark, home, "topic_records"), home, accepted, rejected
        ),
        rejected.read,
    )


def first_deliveries(spark, home):
    output = AppendTable(spark, f"{home}/output", ingest.DEDUPLICATED_EVENT_SCHEMA)
    job = ingest.deduplicate_events(
        stream_events(spark, home), home, output, LENIENT_WATERMARK_SECONDS
    )
    return job, lambda: output.read().drop("msg_id")


def triggered_writes(spark, home):
    output = AppendTable(
        spark, f"{home}/output", window_detector.TRIGGERED_WRITE_SCHEMA
    )
    return (
        window_detector.log_triggered_writes(stream_events(spark, home), home, output),
        output.read,
    )


def handover(spark, home):
    detector = window_detector.WarmStartDetector(
        spark, home, WindowDetection(lateness_seconds=LENIENT_WATERMARK_SECONDS)
    )
    return (
        detector.job(
            read_table(spark, home, "window_partials"), stream_events(spark, home)
        ),
        detector.flagged,
    )


def evicted_states(spark, home):
    output = AppendTable(spark, f"{home}/output", minute_detector.EVICTED_SCHEMA)
    return (
        minute_detector.emit_evicted_states(
            stream_table(spark, home, "topic_records"), home, output
        ),
        output.read,
    )


def running_updates(spark, home):
    output = AppendTable(spark, f"{home}/output", minute_detector.UPDATE_SCHEMA)
    return (
        minute_detector.emit_running_updates(
            stream_table(spark, home, "topic_records"), home, output
        ),
        output.read,
    )


def change_feed(spark, home):
    output = AppendTable(spark, f"{home}/output", blocking.NOTICE_SCHEMA)
    return (
        blocking.change_feed(stream_table(spark, home, "block_writes"), home, output),
        output.read,
    )


def enforcement(spark, home):
    output = AppendTable(spark, f"{home}/output", blocking.ENFORCEMENT_SCHEMA)
    streams = (
        stream_table(spark, home, table) for table in ("messages", "block_writes")
    )
    return blocking.enforcement(
        *streams, home, output
    ), lambda: blocking.enforcement_totals(output.read())


def click_rates(spark, home):
    rates = traffic.ClickRates(spark, home)
    return rates.job(stream_events(spark, home)), rates.read


def visits(spark, home):
    output = AppendTable(spark, f"{home}/output", traffic.VISIT_SCHEMA)
    return (
        traffic.visits(
            stream_events(spark, home),
            home,
            output,
            lateness_seconds=LENIENT_WATERMARK_SECONDS,
        ),
        output.read,
    )


def silences(spark, home):
    output = traffic.silence_table(spark, f"{home}/output")
    return (
        traffic.detect_silences(stream_table(spark, home, "messages"), home, output),
        output.read,
    )


def reject_alerts(spark, home):
    reject_store = Rejects(spark, f"{home}/rejects")
    records_df = stream_table(spark, home, "topic_records")
    job = validating_detector(
        records_df,
        home,
        BlockList(spark, f"{home}/blocks"),
        MinuteDetection(),
        reject_store,
    )
    return job, reject_store.per_minute


REFERENCE_SQL = {
    reject_alerts: detectors_sql.LIVE_REJECT_ALERTS,
    triggered_writes: detectors_sql.STREAM_TRIGGERED_BLOCK_WRITES,
    running_updates: detectors_sql.STREAM_RUNNING_STATE_UPDATES,
    handover: detectors_sql.STREAM_DETECT_FROM_SAVED_STATE,
    evicted_states: detectors_sql.STREAM_IDLE_STATE_EVICTION,
    quarantine: streams_sql.QUARANTINE_REJECTED_RECORDS,
    first_deliveries: streams_sql.DISTINCT_EVENTS,
    change_feed: streams_sql.STREAM_BLOCK_CHANGE_FEED,
    enforcement: streams_sql.STREAM_ENFORCE_BLOCK_LIST,
    click_rates: streams_sql.STREAM_LIVE_CLICK_RATE,
    visits: streams_sql.STREAM_IP_SESSIONS,
    silences: streams_sql.STREAM_PARTNER_SILENCES,
}


def run_with_interruptions(spark, home, build):
    tables = generate_edge_case_tables()
    append_rows(home, "window_partials", tables["window_partials"])
    for batch_index in range(NUM_INPUT_BATCHES):
        for table, time_column in TIME_COLUMNS.items():
            column_index = StructType.fromDDL(SCHEMAS[table]).names.index(time_column)
            rows = sorted(tables[table], key=lambda row: row[column_index])
            append_rows(
                home,
                table,
                rows[
                    len(rows)
                    * batch_index
                    // NUM_INPUT_BATCHES : len(rows)
                    * (batch_index + 1)
                    // NUM_INPUT_BATCHES
                ],
            )
        if batch_index == 1:
            crash_before_commit(build(spark, home)[0])
        build(spark, home)[0].catch_up()
    job, read_output = build(spark, home)
    job.run_to_end()
    return read_output().toArrow()


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently and yield their futures."""
    builders = [
        item.callspec.params["build"]
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    job_dirs = {
        build: str(tmp_path_factory.mktemp(build.__name__)) for build in builders
    }
    pool = ThreadPoolExecutor(6)
    yield {
        build: pool.submit(run_with_interruptions, spark, job_dir, build)
        for build, job_dir in job_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("build", REFERENCE_SQL)
def test_interruptions_do_not_change_the_result(outcomes, odd_dir, build):
    assert (
        difference(outcomes[build].result(), open_duckdb(odd_dir), REFERENCE_SQL[build])
        is None
    )
