"""Traffic reports: inbound volume, top addresses, bot share and category transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    grouping_id,
    lit,
    row_number,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from clickguard.functions.clock import SECONDS_PER_MINUTE, floor_time, seconds_between
from clickguard.functions.grids import SlidingGrid
from clickguard.functions.rules import Rules, event_count
from clickguard.functions.totals import sum_if
from clickguard.jobs.detection import (
    find_episode_minutes,
    find_flagged_runs,
    join_on_ip_and_minute,
)
from clickguard.operators.activity import (
    PANE_KEY,
    WINDOW_KEY,
    explode_windows,
    fan_out,
    sum_aggs,
    with_pane,
)
from clickguard.operators.decode import to_events
from clickguard.operators.ordered import with_predecessor
from clickguard.operators.skew import join_materialized_lookup
from clickguard.storage.workspace import materialize

# The load that the detectors are designed for.
TARGET_EVENTS_PER_MINUTE = 200_000

# Inactivity timeout: a gap this long between an address's events starts a new visit.
VISIT_GAP_SECONDS = 600

_PANE = ("last_start", "first_start")


def compute_inbound_volume(
    messages: DataFrame, target_per_minute: int = TARGET_EVENTS_PER_MINUTE
) -> DataFrame:
    """Compute received messages, valid events and the share of the target load per arrival minute."""
    minute = floor_time("arrived_at", SECONDS_PER_MINUTE).alias("minute_start")
    # For the rolling sum, each minute is also exploded into the next nine. Age 0 marks the original row.
    current_minute_aggs = [
        F.max(when(col("age") == 0, col(name))).alias(name)
        for name in ("received", "peak_second")
    ]
    received_counts = (
        messages.groupBy(floor_time("arrived_at", 1).alias("arrived_at"))
        .count()
        .groupBy(minute)
        .agg(F.sum("count").alias("received"), F.max("count").alias("peak_second"))
        .withColumn("age", explode(sequence(lit(0), lit(9))))
        .groupBy(
            timestamp_seconds(
                unix_seconds("minute_start") + col("age") * SECONDS_PER_MINUTE
            ).alias("minute_start")
        )
        .agg(*current_minute_aggs, F.sum("received").alias("received_last_ten"))
        .dropna()
    )
    valid_counts = (
        to_events(messages)
        .groupBy(minute)
        .agg(
            count("*").alias("events"),
            *sum_aggs("clicks", "views"),
            count_distinct("ip").alias("ips"),
        )
    )
    load_share = (col("received") / target_per_minute).alias("load_share")
    return (
        received_counts.join(valid_counts, "minute_start", "left")
        .fillna(0)
        .select(
            "minute_start",
            "received",
            *valid_counts.columns[1:],
            "peak_second",
            "received_last_ten",
            load_share,
        )
    )


def _compute_pane_stats(panes: DataFrame, top: int) -> DataFrame:
    """Compute each pane's ``total`` events and its threshold ``bar``: the event count at rank ``top``, or 0 if none."""
    position = row_number().over(Window.partitionBy(*_PANE).orderBy(desc("events")))
    cutoff_rows = panes.withColumn("position", position).filter(col("position") == top)
    thresholds = cutoff_rows.select(*_PANE, col("events").alias("bar"))
    combined = panes.select(*_PANE, "events").unionByName(
        thresholds, allowMissingColumns=True
    )
    return combined.groupBy(*_PANE).agg(
        F.sum("events").alias("total"), zeroifnull(F.max("bar")).alias("bar")
    )


def find_top_addresses(
    events: DataFrame, top: int = 10, grid: SlidingGrid = SlidingGrid()
) -> DataFrame:
    """Return the ``top`` addresses by event count in each window, with their share of the window's traffic.

    An address whose block total is below a pane's threshold cannot make the top N in any of that pane's windows, so
    it is pruned before the fan-out. Spark applies the limit within each task before shuffling by window, so windows
    with many addresses stay cheap.
    """
    panes = (
        with_pane(events, grid)
        .groupBy(*PANE_KEY)
        .agg(F.sum(event_count()).alias("events"), *sum_aggs("clicks"))
    )
    pane_stats = materialize(_compute_pane_stats(panes, top), "panes")
    panes_with_threshold = join_materialized_lookup(
        panes, pane_stats.drop("total"), _PANE, spread_by=["ip"]
    )
    is_candidate = F.sum("events").over(Window.partitionBy("block", "ip")) >= col("bar")
    position = row_number().over(
        Window.partitionBy("window_start").orderBy(desc("events"), "ip")
    )
    top_addresses = (
        fan_out(panes_with_threshold, grid, having=is_candidate)
        .groupBy(*WINDOW_KEY)
        .agg(*sum_aggs("events", "clicks"))
        .withColumn("position", position)
        .filter(col("position") <= top)
    )
    totals = (
        explode_windows(pane_stats, grid)
        .groupBy("window_start")
        .agg(*sum_aggs("total"))
    )
    share = (col("events") / col("total")).alias("share")
    return top_addresses.join(totals, "window_start").select(
        "window_start", "position", "ip", "events", "clicks", share
    )


def compute_bot_share(
    events: DataFrame, window_minutes: int = 10, rules: Rules = Rules()
) -> DataFrame:
    """Compare traffic in flagged windows with total traffic by partner and category, including subtotals."""
    flagged_minutes = find_episode_minutes(events, window_minutes, rules).select(
        "ip", "minute", col("ip").alias("bot_ip")
    )
    counts_by_bot_ip = (
        join_on_ip_and_minute(events, flagged_minutes, how="left")
        .groupBy("partner", "category_id", "bot_ip")
        .agg(*sum_aggs("clicks", "views"))
    )
    is_bot = col("bot_ip").isNotNull()
    levels = lit(["partner_category", "partner", "category", "total"])
    totals = counts_by_bot_ip.cube("partner", "category_id").agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        *sum_aggs("clicks", "views"),
        sum_if(is_bot, "clicks").alias("bot_clicks"),
        sum_if(is_bot, "views").alias("bot_views"),
        count_distinct("bot_ip").alias("bot_ips"),
    )
    share = try_divide("bot_clicks", "clicks").alias("bot_click_share")
    return totals.select("level", *totals.drop("level").columns, share)


def pair_consecutive_events(events: DataFrame) -> DataFrame:
    """Return each address's events after its first, with ``previous_event_time`` and ``previous_category_id``."""
    order = [unix_micros("event_time"), col("msg_id")]
    return with_predecessor(
        events, ["event_time", "category_id"], keys=["ip"], order=order
    )


def count_address_transitions(
    events: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Count within-visit ``transitions`` per address and pair of consecutive categories."""
    return (
        pair_consecutive_events(events)
        .filter(seconds_between("previous_event_time", "event_time") < gap_seconds)
        .groupBy(
            "ip",
            col("previous_category_id").alias("from_category"),
            col("category_id").alias("to_category"),
        )
        .agg(count("*").alias("transitions"))
    )


def count_transitions_by_verdict(
    events: DataFrame, grid: SlidingGrid = SlidingGrid(), rules: Rules = Rules()
) -> DataFrame:
    """Count category transitions, grouped by whether the address was ever flagged."""
    flagged_ips = (
        find_flagged_runs(events, grid, rules)
        .select("ip")
        .distinct()
        .withColumn("flagged", lit(True))
    )
    transitions = (
        count_address_transitions(events)
        .join(flagged_ips, "ip", "left")
        .fillna({"flagged": False})
        .groupBy("flagged", "from_category", "to_category")
        .agg(*sum_aggs("transitions"), count("*").alias("ips"))
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("flagged", "from_category")
    )
    return transitions.withColumn("share", col("transitions") / outgoing_total)
