"""Batch bot detection over archived traffic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickguard.functions.clock import SECONDS_PER_DAY, timestamp_to_ntz
from clickguard.functions.grids import SlidingGrid
from clickguard.functions.rules import Rules
from clickguard.jobs import detection
from clickguard.jobs.backfill import Backfill
from clickguard.jobs.backtest import simulate_blocks
from clickguard.jobs.incremental import DetectionTable, split_loads_at
from clickguard.operators.decode import TimeUnit, to_events
from clickguard.plans.windows import NIGHTLY_LOAD
from clickguard.sources.tables import read_events, read_table
from clickguard.storage.workspace import work_folder

_COUNTS = ("clicks", "views", "n_categories")
_VERDICTS = ("by_rate", "by_ratio", "by_categories")


def detect_bot_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP and 10-minute window that violates a rule, with one flag per rule."""
    flagged = detection.flagged_windows(read_events(spark, data_dir))
    return flagged.select("ip", "window_start", *_COUNTS, "last_event", *_VERDICTS)


def detect_with_millisecond_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged windows with event time parsed as epoch milliseconds, as in some deployments."""
    events = to_events(read_table(spark, data_dir, "messages"), TimeUnit.MILLISECONDS)
    return detection.flagged_windows(events).select(
        "ip", "window_start", *_COUNTS, "last_event"
    )


def detect_bots_in_site_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rules to a sparse site log, keyed by user ID, with 7-day windows and a rate limit of 10."""
    events = detection.parse_site_events(read_table(spark, data_dir, "events"))
    flagged = detection.flagged_windows(
        events,
        SlidingGrid(7 * SECONDS_PER_DAY, SECONDS_PER_DAY),
        Rules(max_events=10),
        key="user_id",
    )
    return flagged.select(
        "user_id",
        timestamp_to_ntz("window_start").alias("window_start"),
        *_COUNTS,
        *_VERDICTS,
    )


def rule_event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak window of each IP with more than 1000 events in ten minutes."""
    return detection.find_rate_offenders(read_events(spark, data_dir))


def rule_click_view_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak window of each IP with six or more clicks per view in ten minutes."""
    return detection.find_ratio_offenders(read_events(spark, data_dir))


def rule_category_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs with more than five distinct categories in ten minutes, and their peak window's categories."""
    return detection.find_category_offenders(read_events(spark, data_dir))


def bot_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping flagged windows into one episode per attack and aggregate its traffic."""
    return detection.summarise_episodes(read_events(spark, data_dir))


def subnet_distributed_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect attacks distributed across a subnet in which no single IP exceeds the thresholds."""
    return detection.find_subnet_attacks(read_events(spark, data_dir))


def incremental_redetection(
    spark: SparkSession, data_dir: str, cutoff: datetime = NIGHTLY_LOAD
) -> DataFrame:
    """Return the windows that a second incremental load inserts, updates or deletes in the detections table."""
    table = DetectionTable(spark, work_folder(spark, "detections"))
    for load, events in split_loads_at(read_events(spark, data_dir), cutoff):
        table.add(events, load)
    return table.changes_since(1)


def backtest_enforced_blocking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the blocks that would have been issued if events from blocked IPs had been dropped."""
    return simulate_blocks(read_events(spark, data_dir))


def files_to_block_list_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the block list from all partner files in one batch and return each entry with its evidence."""
    backfill = Backfill(spark, work_folder(spark, "backfill"))
    backfill.run(read_table(spark, data_dir, "partner_lines"))
    return backfill.summary()
