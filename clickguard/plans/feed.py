"""Ingestion and data quality checks for partner files and the message topic."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from clickguard.functions.clock import SECONDS_PER_MINUTE, floor_time
from clickguard.jobs import feed
from clickguard.jobs.incremental import EventArchive, split_loads_at
from clickguard.operators.decode import (
    decode_events,
    extract_envelope_payload,
    repair_records,
)
from clickguard.plans.windows import NIGHTLY_LOAD
from clickguard.sources.tables import read_table
from clickguard.storage.tables import AppendTable
from clickguard.storage.workspace import work_folder

FIRST_FOLLOWER_RUN = datetime(2025, 3, 8, 20, tzinfo=UTC)

_POSITION = ("partition_id", "record_offset")


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's raw bytes into typed click and view events."""
    return decode_events(read_table(spark, data_dir, "topic_records")).select(
        *_POSITION,
        "event_time",
        floor_time("event_time", SECONDS_PER_MINUTE).alias("event_minute"),
        "category_id",
        "ip",
        col("clicks").alias("click_event"),
        col("views").alias("view_event"),
    )


def recover_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events that the detectors reject due to an envelope, legacy field names or millisecond timestamps."""
    repaired = repair_records(read_table(spark, data_dir, "topic_records"))
    repair_columns = ("unwrapped", "renamed", "rescaled")
    return repaired.select(
        *_POSITION, "event_time", "category_id", "ip", "action_type", *repair_columns
    )


def relay_growing_files_with_envelope(
    spark: SparkSession, data_dir: str, first_run: datetime = FIRST_FOLLOWER_RUN
) -> DataFrame:
    """Tail the partner files at ``first_run`` and again once they are complete, and return the enveloped records."""
    lines = read_table(spark, data_dir, "partner_lines").withColumnRenamed(
        "line_no", "position"
    )
    state_dir = work_folder(spark, "follower")
    topic = AppendTable(spark, work_folder(spark, "topic"), feed.ENVELOPE_SCHEMA)
    for available_lines in (lines.filter(col("written_at") < lit(first_run)), lines):
        feed.FileFollower(spark, state_dir, topic).run(available_lines)
    return (
        topic.read()
        .withColumnRenamed("position", "line_no")
        .withColumn("payload", extract_envelope_payload(col("value")))
    )


def resume_topic_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each consumer group from its committed offsets and summarise the records it reads."""
    groups = feed.ConsumerGroups(spark, work_folder(spark, "consumers"))
    groups.import_commits(read_table(spark, data_dir, "offset_commits"))
    return groups.catch_up(read_table(spark, data_dir, "topic_records"))


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag at every committed batch."""
    commits = read_table(spark, data_dir, "offset_commits")
    return feed.compute_consumer_lag(
        read_table(spark, data_dir, "topic_records"), commits
    )


def relay_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile partner files with the topic to find lost or duplicated lines and records with no source line."""
    lines = read_table(spark, data_dir, "partner_lines")
    return feed.reconcile_delivery(lines, read_table(spark, data_dir, "topic_records"))


def partner_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each partner file."""
    return feed.compute_file_quality(read_table(spark, data_dir, "partner_lines"))


def reject_reasons_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines by partner, hour and reason to help spot faulty partner releases."""
    return feed.count_rejects(read_table(spark, data_dir, "partner_lines"))


def archive_events_by_hour(
    spark: SparkSession, data_dir: str, cutoff: datetime = NIGHTLY_LOAD
) -> DataFrame:
    """Archive events in two loads and return hourly totals, including the count added by the second load."""
    archive = EventArchive(spark, work_folder(spark, "archive"))
    for load, records in split_loads_at(
        read_table(spark, data_dir, "topic_records"), cutoff
    ):
        archive.add(decode_events(records), load)
    return (
        archive.read()
        .groupBy("event_date", "event_hour")
        .agg(
            count("*").alias("events"),
            F.sum("clicks").alias("clicks"),
            count_distinct("ip").alias("ips"),
            count_if(col("load") == 2).alias("second_load_events"),
        )
    )
