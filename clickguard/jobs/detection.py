"""Batch bot detection over archived events: flagged windows, offenders per rule, and attack episodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    struct,
    substring_index,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
    xxhash64,
)

from clickguard.functions.clock import SECONDS_PER_MINUTE, floor_time, ntz_to_timestamp
from clickguard.functions.grids import SlidingGrid
from clickguard.functions.rules import Rules, click_ratio, event_count
from clickguard.functions.strict_json import as_integer, parse_object
from clickguard.operators.activity import (
    compute_count_runs,
    explode_windows,
    sum_aggs,
    window_runs,
)
from clickguard.operators.decode import CLICK, VIEW, action_counts
from clickguard.operators.sizing import find_split_points
from clickguard.operators.skew import join_lookup, salted_join
from clickguard.operators.spans import merge_spans


def find_flagged_runs(
    events: DataFrame, grid: SlidingGrid = SlidingGrid(), rules: Rules = Rules()
) -> DataFrame:
    """Return the runs (consecutive windows with identical counts) that violate a rule."""
    return window_runs(events, grid).filter(rules.broken)


def flagged_windows(
    events: DataFrame,
    grid: SlidingGrid = SlidingGrid(),
    rules: Rules = Rules(),
    key: str = "ip",
) -> DataFrame:
    """Return one row per visitor and window that violates a rule, with its counts and one boolean per rule."""
    return explode_windows(
        window_runs(events, grid, key).filter(rules.broken).withColumns(rules.verdicts),
        grid,
    )


def parse_site_events(log: DataFrame) -> DataFrame:
    """Parse events from a site log, where ``user_id`` identifies the visitor and ``props.k`` the category."""
    visits = log.filter(col("event_type").isin(CLICK, VIEW)).filter(
        "ts IS NOT NULL AND user_id IS NOT NULL"
    )
    events = visits.withColumn(
        "props", parse_object(col("props"), "k variant")
    ).withColumns(
        {
            "event_time": ntz_to_timestamp(col("ts")),
            "category_id": as_integer(col("props.k"), "int"),
            **action_counts(col("event_type")),
        }
    )
    return events.filter(col("category_id").isNotNull())


def _summarise_offenders(
    flagged_runs: DataFrame,
    metric: Column,
    *extra_aggs: Column,
    counts: Sequence[str] = ("clicks", "views"),
) -> DataFrame:
    """Count flagged windows per IP and select the ``peak`` run by ``metric``, breaking ties by earliest start."""
    peak = F.max(
        struct(metric.alias("value"), (-col("first_start")).alias("earliness"), *counts)
    )
    offenders = flagged_runs.groupBy("ip").agg(
        F.sum("windows").alias("broken_windows"), peak.alias("peak"), *extra_aggs
    )
    return offenders.withColumn(
        "peak_window_start", timestamp_seconds(-col("peak.earliness"))
    )


def find_rate_offenders(
    events: DataFrame, grid: SlidingGrid = SlidingGrid(), rules: Rules = Rules()
) -> DataFrame:
    """Return each IP that exceeds the rate limit in any window, with its peak window."""
    first_window_start = timestamp_seconds(F.min("first_start")).alias(
        "first_window_start"
    )
    runs = compute_count_runs(
        events.withColumn("events", event_count()), grid, ["events"]
    )
    offenders = _summarise_offenders(
        runs.filter(col("events") > rules.max_events),
        col("events"),
        first_window_start,
        counts=(),
    )
    return offenders.select(
        "ip",
        "broken_windows",
        "first_window_start",
        col("peak.value").alias("peak_events"),
        "peak_window_start",
    )


def find_ratio_offenders(
    events: DataFrame, grid: SlidingGrid = SlidingGrid(), rules: Rules = Rules()
) -> DataFrame:
    """Return each IP that exceeds the click-to-view ratio limit in any window, with its peak window."""
    zero_view_windows = F.sum(
        when(col("views") == 0, col("windows")).otherwise(0)
    ).alias("viewless_windows")
    offenders = _summarise_offenders(
        compute_count_runs(events, grid).filter(rules.verdicts["by_ratio"]),
        click_ratio(),
        zero_view_windows,
    )
    peak_ratio = col("peak.value").alias("peak_ratio")
    return offenders.select(
        "ip",
        "broken_windows",
        "viewless_windows",
        peak_ratio,
        "peak_window_start",
        "peak.clicks",
        "peak.views",
    )


def _minutes_in_range(start: Column, end: Column) -> Column:
    """Explode ``[start, end)`` (epoch seconds) into minutes, so a range join can run as an equi-join."""
    return explode(
        transform(
            sequence(start, end - SECONDS_PER_MINUTE, lit(SECONDS_PER_MINUTE)),
            lambda x: timestamp_seconds(x),
        )
    )


def join_on_ip_and_minute(
    events: DataFrame, minutes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join events to ``minutes`` on ``ip`` and event time truncated to the ``minute``."""
    keyed_events = events.withColumn(
        "minute", floor_time("event_time", SECONDS_PER_MINUTE)
    )
    return join_lookup(
        keyed_events, minutes, ["minute", "ip"], spread_by=["msg_id"], how=how
    )


def find_category_offenders(
    events: DataFrame, window_minutes: int = 10, rules: Rules = Rules()
) -> DataFrame:
    """Return each IP that exceeds the category limit in any window, with the categories of its peak window."""
    grid = SlidingGrid(window_minutes * SECONDS_PER_MINUTE)
    flagged_runs = window_runs(events, grid).filter(rules.verdicts["by_categories"])
    offenders = _summarise_offenders(flagged_runs, col("n_categories")).select(
        "ip",
        "broken_windows",
        col("peak.value").alias("peak_categories"),
        "peak_window_start",
    )
    start = unix_seconds("peak_window_start")
    return (
        join_on_ip_and_minute(
            events,
            offenders.withColumn(
                "minute", _minutes_in_range(start, start + grid.length)
            ),
        )
        .groupBy(*offenders.columns)
        .agg(sort_array(collect_set("category_id")).alias("categories"))
    )


def find_episode_minutes(
    events: DataFrame, window_minutes: int = 10, rules: Rules = Rules()
) -> DataFrame:
    """Return one row per IP and ``minute`` within a flagged window, with the episode it belongs to.

    An episode is a sequence of overlapping or adjacent flagged windows.
    """
    grid = SlidingGrid(window_minutes * SECONDS_PER_MINUTE)
    spans = find_flagged_runs(events, grid, rules).withColumns(
        {
            "span_start": timestamp_seconds("first_start"),
            "span_end": timestamp_seconds(col("last_start") + grid.length),
        }
    )
    return merge_spans(
        spans, ["ip"], 0, F.sum("windows").alias("flagged_windows")
    ).select(
        "ip",
        col("span_start").alias("episode_start"),
        col("span_end").alias("episode_end"),
        "flagged_windows",
        _minutes_in_range(unix_seconds("span_start"), unix_seconds("span_end")).alias(
            "minute"
        ),
    )


def summarise_episodes(
    events: DataFrame, window_minutes: int = 10, rules: Rules = Rules()
) -> DataFrame:
    """Aggregate traffic into one row per attack episode, counting each event once."""
    return (
        join_on_ip_and_minute(
            events, find_episode_minutes(events, window_minutes, rules)
        )
        .groupBy("ip", "episode_start", "episode_end", "flagged_windows")
        .agg(
            *sum_aggs("clicks", "views"),
            count_distinct("category_id").alias("n_categories"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def _trailing_by_runs(events: DataFrame, seconds: int) -> DataFrame:
    """Compute trailing counts for skewed IPs in four shuffles, none of which sends all of an IP's events to one task."""
    # Every second with events changes the counts, so the window ending with that second always starts a run.
    runs = window_runs(events, SlidingGrid(seconds, slide=1)).withColumn(
        "_second", unix_seconds("last_event")
    )
    totals = runs.filter(col("_second") == col("first_start") + seconds - 1).select(
        "ip", "_second", "clicks", "views", "n_categories"
    )
    keyed_events = events.drop("clicks", "views").withColumn(
        "_second", unix_seconds("event_time")
    )
    return salted_join(
        keyed_events, totals, ["_second", "ip"], spread_by=["msg_id"]
    ).drop("_second")


def _trailing_by_sorting(events: DataFrame, seconds: int) -> DataFrame:
    """Compute trailing counts in one shuffle by IP: running sums add each event and subtract it ``seconds`` later."""
    ip_keys = (xxhash64("ip"), "ip")
    second = col("_second")
    sign = col("_sign")
    category_window = Window.partitionBy(*ip_keys, "category_id").orderBy(second)
    category_increment = when(
        lag(second).over(category_window) > second - seconds, 0
    ).otherwise(1)
    category_decrement = when(
        lead(second).over(category_window) < second + seconds, 0
    ).otherwise(1)
    cumulative_window = Window.partitionBy(*ip_keys).orderBy(second)
    return (
        events.repartition("ip")
        .withColumn("_second", unix_seconds("event_time"))
        .withColumns({"_opens": category_increment, "_closes": category_decrement})
        .withColumn("_sign", explode(lit([1, -1])))
        .withColumn("_second", when(sign > 0, second).otherwise(second + seconds))
        .withColumn(
            "n_categories", when(sign > 0, col("_opens")).otherwise(col("_closes"))
        )
        .withColumns(
            {
                name: F.sum(sign * col(name)).over(cumulative_window)
                for name in ("clicks", "views", "n_categories")
            }
        )
        .filter(sign > 0)
        .select(
            "ip",
            *events.drop("ip", "clicks", "views").columns,
            "clicks",
            "views",
            "n_categories",
        )
    )


def with_trailing_counts(
    events: DataFrame, seconds: int = 10 * SECONDS_PER_MINUTE, rules: Rules = Rules()
) -> DataFrame:
    """Replace each event's counts with its IP's totals over the trailing ``seconds``, including its own second."""
    key = xxhash64("ip")
    hot_keys = sorted(
        {
            split_point.key
            for split_point in find_split_points(events.select(key.alias("key")))
        }
    )
    counts = _trailing_by_sorting(events.filter(~key.isin(hot_keys)), seconds)
    if hot_keys:
        counts = counts.unionByName(
            _trailing_by_runs(events.filter(key.isin(hot_keys)), seconds)
        )
    return counts.withColumn("flagged", rules.broken)


def find_subnet_attacks(
    events: DataFrame, grid: SlidingGrid = SlidingGrid(), rules: Rules = Rules()
) -> DataFrame:
    """Return windows where an IPv4 /24 subnet violates the rate or ratio rule but none of its IPs is flagged.

    The category rule is skipped because different users on a subnet naturally browse different categories.
    """
    runs = window_runs(
        events.filter(col("ip").rlike(r"\A[0-9]{1,3}(\.[0-9]{1,3}){3}\z")), grid
    )
    runs_with_subnet = runs.withColumns(
        {"subnet": substring_index("ip", ".", 3), "flagged": rules.broken}
    )
    subnet_totals = (
        explode_windows(runs_with_subnet, grid)
        .groupBy("subnet", "window_start")
        .agg(
            count("*").alias("ips"),
            *sum_aggs("clicks", "views"),
            bool_or("flagged").alias("flagged"),
        )
    )
    exceeds_limits = rules.verdicts["by_rate"] | rules.verdicts["by_ratio"]
    return subnet_totals.filter(exceeds_limits & ~col("flagged")).drop("flagged")
