"""Event counts per IP address and window."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sort_array

from clickguard.functions.clock import SECONDS_PER_MINUTE, add_seconds
from clickguard.functions.grids import HourGrid, SlidingGrid
from clickguard.jobs.detection import with_trailing_counts
from clickguard.jobs.incremental import MinuteTable, split_loads_at, merge_partials
from clickguard.operators.activity import (
    explode_windows,
    compute_window_activity,
    window_runs,
)
from clickguard.sources.tables import read_events, read_table
from clickguard.storage.workspace import work_folder

# Cutoff for the incremental queries: events that arrived before it form load 1, and the rest form load 2.
NIGHTLY_LOAD = datetime(2025, 3, 9, tzinfo=UTC)


def sliding_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clicks, views and categories per IP over 10-minute windows with a 1-minute slide."""
    grid = SlidingGrid()
    return compute_window_activity(
        read_events(spark, data_dir), grid, latest=["event_time"]
    ).select(
        "ip",
        "window_start",
        add_seconds("window_start", grid.length).alias("window_end"),
        "clicks",
        "views",
        sort_array("categories").alias("categories"),
        col("event_time").alias("last_event"),
    )


def minute_fanout_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity over the minute-state detector's eleven windows per event, with legacy window labels."""
    grid = HourGrid()
    label = grid.legacy_label("window_start")
    return explode_windows(
        window_runs(read_events(spark, data_dir), grid.as_sliding()), grid
    ).select(
        "ip",
        "window_start",
        label.alias("label_start"),
        add_seconds(label, grid.length).alias("label_end"),
        "clicks",
        "views",
        "n_categories",
    )


def hour_aligned_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity over 14-minute windows with a 7-minute slide, realigned at the start of each hour."""
    grid = HourGrid(14 * SECONDS_PER_MINUTE, 7 * SECONDS_PER_MINUTE)
    windows = compute_window_activity(read_events(spark, data_dir), grid)
    return windows.select(
        "ip",
        grid.key("window_start").alias("window_key"),
        "clicks",
        "views",
        "n_categories",
    )


def trailing_ten_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules for each event over its IP's exact trailing ten minutes, without minute alignment."""
    evaluated_events = with_trailing_counts(read_events(spark, data_dir))
    return evaluated_events.select(
        "msg_id", "ip", "event_time", "clicks", "views", "n_categories", "flagged"
    )


def merge_window_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge another site's per-batch partial aggregates by IP and window, and evaluate the rules on the totals."""
    return merge_partials(read_table(spark, data_dir, "window_partials"))


def _build_minute_table(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> MinuteTable:
    table = MinuteTable(spark, work_folder(spark, "minutes"))
    for load, events in split_loads_at(read_events(spark, data_dir), cutoff):
        table.add(events, load)
    return table


def minute_pane_rollup(
    spark: SparkSession, data_dir: str, cutoff: datetime = NIGHTLY_LOAD
) -> DataFrame:
    """Return the counts per IP and minute after merging an incremental load into the initial load."""
    return (
        _build_minute_table(spark, data_dir, cutoff).read().select(*MinuteTable.COLUMNS)
    )


def windows_from_minute_table(
    spark: SparkSession, data_dir: str, cutoff: datetime = NIGHTLY_LOAD
) -> DataFrame:
    """Compute each IP's 10-minute windows from the stored per-minute counts instead of the raw events."""
    windows = _build_minute_table(spark, data_dir, cutoff).windows()
    return windows.select(
        "ip", "window_start", "clicks", "views", "n_categories", "last_event"
    )
