"""Sensitivity of verdicts to the rules, their limits, the window length and duplicate messages."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from clickguard.functions.clock import SECONDS_PER_MINUTE
from clickguard.functions.grids import SlidingGrid
from clickguard.functions.rules import Rules, click_ratio, event_count
from clickguard.functions.totals import sum_if
from clickguard.operators.activity import (
    explode_windows,
    max_aggs,
    sum_aggs,
    window_runs,
    compute_window_runs_by_length,
)
from clickguard.operators.decode import COPY_KEY


def compute_address_peaks(
    events: DataFrame, grid: SlidingGrid = SlidingGrid()
) -> DataFrame:
    """Compute the maximum of each rule's metric across all windows, per address.

    An address is flagged if and only if a peak exceeds its limit, so any limits can be evaluated from this table.
    """
    return (
        window_runs(events, grid)
        .groupBy("ip")
        .agg(
            F.max(event_count()).alias("peak_events"),
            F.max(click_ratio()).alias("peak_ratio"),
            F.max("n_categories").alias("peak_categories"),
        )
    )


def limit_exceeded_flags(rules: Rules) -> dict[str, Column]:
    """Return one boolean violation flag per rule for the output of ``compute_address_peaks``."""
    return rules.exceeded_by(
        col("peak_events"), col("peak_ratio"), col("peak_categories")
    )


def any_limit_exceeded(rules: Rules) -> Column:
    """Return a predicate for the rows of ``compute_address_peaks`` that exceed any limit."""
    return reduce(operator.or_, limit_exceeded_flags(rules).values())


def compute_rule_overlap(
    events: DataFrame,
    labels: DataFrame,
    grid: SlidingGrid = SlidingGrid(),
    rules: Rules = Rules(),
) -> DataFrame:
    """Count addresses, events, labelled bots and labelled people per combination of violated rules."""
    rule_flags = limit_exceeded_flags(rules)
    return (
        compute_address_peaks(events, grid)
        .withColumns(rule_flags)
        .join(events.groupBy("ip").agg(count("*").alias("events")), "ip")
        .join(labels, "ip", "left")
        .groupBy(*rule_flags)
        .agg(
            count("*").alias("ips"),
            *sum_aggs("events"),
            count_if("is_bot").alias("labelled_bots"),
            count_if(~col("is_bot")).alias("labelled_people"),
        )
    )


def sweep_limits(
    events: DataFrame,
    labels: DataFrame,
    candidates: Sequence[Rules],
    grid: SlidingGrid = SlidingGrid(),
) -> DataFrame:
    """Compute precision and recall against the labels for each candidate set of limits in a single pass."""
    is_bot = col("is_bot")

    def build_metrics_struct(rules: Rules) -> Column:
        flagged = any_limit_exceeded(rules)
        return struct(
            *[lit(limit).alias(name) for name, limit in asdict(rules).items()],
            count_if(flagged).alias("flagged_ips"),
            count_if(flagged & is_bot).alias("true_positives"),
            count_if(flagged & ~is_bot).alias("false_positives"),
            count_if(~flagged & is_bot).alias("false_negatives"),
        )

    labelled_peaks = compute_address_peaks(events, grid).join(labels, "ip", "left")
    metrics = labelled_peaks.agg(
        array(*map(build_metrics_struct, candidates)).alias("outcomes")
    ).select(inline("outcomes"))
    true_positives = col("true_positives")
    return metrics.withColumns(
        {
            "precision": try_divide(
                true_positives, true_positives + col("false_positives")
            ),
            "recall": try_divide(
                true_positives, true_positives + col("false_negatives")
            ),
        }
    )


def sweep_window_lengths(
    events: DataFrame, window_minutes: Sequence[int], rules: Rules = Rules()
) -> DataFrame:
    """Compute the flagged window count and the peaks across all windows, per window length and flagged address."""
    first_window_end = F.min(
        when(
            rules.broken,
            col("first_start") + col("window_minutes") * SECONDS_PER_MINUTE,
        )
    )
    return (
        compute_window_runs_by_length(events, window_minutes)
        .groupBy("window_minutes", "ip")
        .agg(
            sum_if(rules.broken, "windows").alias("flagged_windows"),
            timestamp_seconds(first_window_end).alias("first_window_end"),
            F.max(event_count()).alias("peak_events"),
            F.max("n_categories").alias("peak_categories"),
        )
        .filter("flagged_windows > 0")
    )


def find_duplicate_sensitive_windows(
    events: DataFrame, grid: SlidingGrid = SlidingGrid(), rules: Rules = Rules()
) -> DataFrame:
    """Return the windows whose verdict changes when messages are deduplicated."""
    distinct_cols = {"distinct_clicks": col("clicks"), "distinct_views": col("views")}
    duplicate_groups = events.withColumns(distinct_cols).groupBy(*COPY_KEY)
    deduplicated = duplicate_groups.agg(
        *sum_aggs("clicks", "views"), *max_aggs(*distinct_cols)
    )
    runs = window_runs(deduplicated, grid, counts=("clicks", "views", *distinct_cols))
    runs_with_flag = runs.withColumn("flagged_with_copies", rules.broken)
    flagged_after_dedup = rules.broken_by(
        col("distinct_clicks"), col("distinct_views"), col("n_categories")
    )
    return explode_windows(
        runs_with_flag.filter(col("flagged_with_copies") != flagged_after_dedup), grid
    ).select(
        "ip", "window_start", "clicks", "views", *distinct_cols, "flagged_with_copies"
    )
