"""Tuning reports for thresholds, window length and watermark delay, and the impact of late and duplicate events."""

from __future__ import annotations

from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession

from clickguard.functions.rules import Rules
from clickguard.jobs import lateness, tuning
from clickguard.sources.tables import read_events, read_table


def rule_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IPs flagged by each combination of rules, and how many are labelled as bots or humans."""
    return tuning.compute_rule_overlap(
        read_events(spark, data_dir), read_table(spark, data_dir, "ip_labels")
    )


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the rules over a grid of 27 threshold combinations."""
    candidates = list(starmap(Rules, product((250, 500, 1000), (3, 4, 5), (5, 10, 20))))
    return tuning.sweep_limits(
        read_events(spark, data_dir),
        read_table(spark, data_dir, "ip_labels"),
        candidates,
    )


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules over windows of 1 to 60 minutes, to detect both bursty and slow bots."""
    return tuning.sweep_window_lengths(read_events(spark, data_dir), (1, 5, 10, 30, 60))


def duplicate_message_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows whose verdict depends on duplicate messages, which the detectors don't deduplicate."""
    return tuning.find_duplicate_sensitive_windows(read_events(spark, data_dir))


def watermark_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late events that the 20-minute watermark drops from some or all of their windows."""
    late_events = lateness.find_late_events(read_events(spark, data_dir))
    return late_events.select(
        "msg_id", "ip", "partner", "event_time", "watermark", "windows_lost"
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and detections that would be lost under each candidate watermark delay."""
    return lateness.sweep_lateness(read_events(spark, data_dir), (0, 1, 5, 20, 60))


def window_state_size_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows in the window detector's state each minute, for sizing its state store."""
    return lateness.compute_state_sizes(read_events(spark, data_dir))


def transient_ratio_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows that are flagged only until their delayed views arrive."""
    return lateness.find_transient_flags(read_events(spark, data_dir))


def detection_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each detector's latency from the triggering event's arrival to the block, against the 60-second SLA."""
    return lateness.compute_detection_latency(
        read_events(spark, data_dir), read_table(spark, data_dir, "block_writes")
    )


def partner_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery delays and out-of-order event counts per partner."""
    return lateness.compute_partner_delays(read_events(spark, data_dir))
