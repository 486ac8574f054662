"""Queries over the block list and its write log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from clickguard.jobs import blocking
from clickguard.sources.tables import read_events, read_table
from clickguard.storage.block_list import BlockList, active_entries
from clickguard.storage.tables import Load
from clickguard.storage.workspace import save, work_folder

ACTIVE_VIEW = "active_block_list"
DEFAULT_AS_OF = datetime(2025, 3, 9, 0, 10, tzinfo=UTC)


def _read_block_list_and_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "block_list").unionByName(
        read_table(spark, data_dir, "block_writes")
    )


def block_list_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all logged writes into a copy of the block list and return each entry with its change type."""
    block_list = BlockList(spark, work_folder(spark, "block_list"))
    block_list.register(read_table(spark, data_dir, "block_list"), Load("import"))
    return blocking.upsert_block_list(
        block_list, read_table(spark, data_dir, "block_writes"), Load("log")
    )


def block_list_active(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the block list entries active at ``as_of`` and register them as the temp view ``active_block_list``."""
    active_entries(
        _read_block_list_and_writes(spark, data_dir), lit(as_of)
    ).createOrReplaceTempView(ACTIVE_VIEW)
    return spark.table(ACTIVE_VIEW)


def purge_expired_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge block list and log entries expired as of the latest write, and report each IP as kept or released."""
    entries = _read_block_list_and_writes(spark, data_dir)
    latest_write_time = entries.agg(F.max("date_create")).scalar()
    return blocking.purge(
        entries, latest_write_time, BlockList(spark, work_folder(spark, "purged"))
    )


def block_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the write log into continuous block periods, showing renewals and repeat blocks."""
    return blocking.periods(read_table(spark, data_dir, "block_writes"))


def block_list_size_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IPs blocked, added and released per minute."""
    return blocking.compute_size_timeline(read_table(spark, data_dir, "block_writes"))


def filter_blocked_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each message as allowed or blocked using the block list as of its arrival time, and save the result."""
    labelled = blocking.with_block_details(
        read_table(spark, data_dir, "messages"),
        read_table(spark, data_dir, "block_writes"),
    )
    saved = save(labelled, work_folder(spark, "screened"), partition_by=["blocked"])
    return saved.select("msg_id", "ip", "blocked", "date_create", "source_stream")


def block_ttl_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much bot and human traffic each candidate TTL would have blocked."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("messages", "block_writes", "ip_labels")
    )
    return blocking.sweep_ttls(*tables, ttls=(60, 300, 600, 1800, 3600))


def compare_logged_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each IP was blocked by both detectors and by each one alone."""
    return blocking.compare_detectors(read_table(spark, data_dir, "block_writes"))


def block_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flagged windows that were never blocked, and blocks with no supporting evidence in the archive."""
    return blocking.audit_block_writes(
        read_events(spark, data_dir), read_table(spark, data_dir, "block_writes")
    )
