"""Readers for the archived tables in a data folder, each a Parquet file or folder named ``<table>.parquet``.

Reading a large table also adjusts the session's task sizing; see ``configure_task_sizing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickguard.operators.decode import to_events
from clickguard.operators.sizing import configure_task_sizing
from clickguard.sources.files import file_stream_reader
from clickguard.storage.folders import FolderManager

SCHEMAS = {
    "messages": (
        "msg_id bigint, unix_time bigint, category_id int, ip string, action_type string, "
        "partner string, arrived_at timestamp"
    ),
    "partner_lines": "file_name string, line_no bigint, partner string, written_at timestamp, line string",
    "topic_records": "partition_id bigint, record_offset bigint, arrived_at timestamp, value binary",
    "offset_commits": (
        "consumer_group string, partition_id bigint, batch_no bigint, next_offset bigint, committed_at timestamp"
    ),
    "block_writes": "ip string, date_create timestamp, source_stream string",
    "block_list": "ip string, date_create timestamp, source_stream string",
    "window_partials": (
        "ip string, wind struct<win_start: timestamp, win_end: timestamp>, clicks bigint, views bigint, "
        "categories array<int>, event_time timestamp"
    ),
    "ip_labels": "ip string, is_bot boolean, held_out boolean",
    "detector_settings": "profile string, line_no bigint, line string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    configure_task_sizing(
        spark, FolderManager(spark, data_dir).size(f"{table_name}.parquet")
    )
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream. Existing files form the first micro-batch, and new files arrive in later ones."""
    configure_task_sizing(
        spark, FolderManager(spark, data_dir).size(f"{table_name}.parquet")
    )
    # The file source treats a plain path as a directory, whereas a glob can also match a single file.
    return (
        file_stream_reader(spark)
        .schema(SCHEMAS[table_name])
        .parquet(f"{data_dir}/{{{table_name}.parquet}}")
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the message archive as events."""
    return to_events(read_table(spark, data_dir, "messages"))


def stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the valid rows of the message archive as events."""
    return to_events(stream_table(spark, data_dir, "messages"))
