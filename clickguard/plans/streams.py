"""Run the streaming jobs that support the detectors over archived tables as a single backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickguard.sources.tables import stream_events, stream_table
from clickguard.storage.tables import AppendTable
from clickguard.storage.workspace import work_folder
from clickguard.streaming import blocking, ingest, traffic


def quarantine_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into valid events and rejected records, and return the rejects with their reasons."""
    accepted_sink = AppendTable(
        spark, work_folder(spark, "accepted"), ingest.ACCEPTED_SCHEMA
    )
    rejected_sink = AppendTable(
        spark, work_folder(spark, "rejected"), ingest.REJECTED_SCHEMA
    )
    records = stream_table(spark, data_dir, "topic_records")
    ingest.quarantine(
        records, work_folder(spark, "checkpoint"), accepted_sink, rejected_sink
    ).catch_up()
    return rejected_sink.read()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events that were delivered more than once."""
    sink = AppendTable(
        spark, work_folder(spark, "originals"), ingest.DEDUPLICATED_EVENT_SCHEMA
    )
    ingest.deduplicate_events(
        stream_events(spark, data_dir), work_folder(spark, "checkpoint"), sink
    ).catch_up()
    return sink.read()


def stream_block_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed for firewalls, with one record each time an IP is blocked or unblocked."""
    sink = AppendTable(spark, work_folder(spark, "notices"), blocking.NOTICE_SCHEMA)
    writes = stream_table(spark, data_dir, "block_writes")
    blocking.change_feed(writes, work_folder(spark, "checkpoint"), sink).run_to_end()
    return sink.read()


def stream_enforce_block_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the message stream against the block write stream and count blocked traffic per partner and minute."""
    sink = AppendTable(spark, work_folder(spark, "counts"), blocking.ENFORCEMENT_SCHEMA)
    messages = stream_table(spark, data_dir, "messages")
    writes = stream_table(spark, data_dir, "block_writes")
    blocking.enforcement(
        messages, writes, work_folder(spark, "checkpoint"), sink
    ).catch_up()
    return blocking.enforcement_totals(sink.read())


def stream_live_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each IP's click rate and category changes over the last ten minutes."""
    rates = traffic.ClickRates(spark, work_folder(spark, "rates"))
    rates.job(stream_events(spark, data_dir)).catch_up()
    return rates.read()


def stream_ip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events by IP with a 10-minute inactivity gap and evaluate each session as a whole."""
    sink = AppendTable(spark, work_folder(spark, "visits"), traffic.VISIT_SCHEMA)
    traffic.visits(
        stream_events(spark, data_dir), work_folder(spark, "checkpoint"), sink
    ).run_to_end()
    return sink.read()


def stream_partner_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partner feed gaps longer than one window, during which the detectors have no data from that partner."""
    alerts = traffic.silence_table(spark, work_folder(spark, "alerts"))
    traffic.detect_silences(
        stream_table(spark, data_dir, "messages"),
        work_folder(spark, "checkpoint"),
        alerts,
    ).catch_up()
    return alerts.read()


def approx_heavy_hitter_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that account for at least 1% of an hour's events, using fixed-size state."""
    heavy_hitters = traffic.HeavyHitters(spark, work_folder(spark, "heavy_hitters"))
    heavy_hitters.job(stream_events(spark, data_dir)).catch_up()
    return heavy_hitters.read()
