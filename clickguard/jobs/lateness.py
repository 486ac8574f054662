"""Analysis of how late and out-of-order events affect a streaming detector's results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from clickguard.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_div,
    floor_time,
    micros_between,
    add_seconds,
    time_bucket_end,
)
from clickguard.functions.grids import SlidingGrid
from clickguard.functions.rules import Rules, event_count
from clickguard.functions.totals import sum_if, aggregate_per_candidate
from clickguard.operators.activity import (
    CELL_KEY,
    PANE_KEY,
    WINDOW_KEY,
    explode_windows,
    max_aggs,
    sum_aggs,
    window_runs,
    with_pane,
    split_panes_by_block,
)
from clickguard.operators.ordered import exact_quantiles, with_running
from clickguard.operators.replay import find_flagged_rows
from clickguard.operators.skew import join_lookup, join_materialized_lookup
from clickguard.settings import LATENESS_SECONDS, WINDOW_TRIGGER_SECONDS
from clickguard.storage.workspace import materialize

# SLA for adding a bot to the blocklist, measured from the arrival of the event that triggers detection.
LATENCY_TARGET_SECONDS = 60


def with_horizon(batched: DataFrame) -> DataFrame:
    """Add ``horizon``, the maximum ``event_time`` of all rows with an earlier ``batch_time``.

    It is null in the first batch. A detector's watermark is the horizon minus its allowed lateness.
    """
    batches = materialize(
        batched.groupBy("batch_time").agg(F.max("event_time").alias("newest")),
        "batches",
    )
    horizons = with_running(
        batches, "horizon", F.max, "newest", keys=[], order=[unix_seconds("batch_time")]
    )
    return join_lookup(
        batched, horizons.drop("newest"), ["batch_time"], spread_by=batched.columns
    )


def _simulate_triggers(
    events: DataFrame, trigger_seconds: int, grid: SlidingGrid
) -> DataFrame:
    """Assign events to simulated micro-batches, adding each event's pane and its batch's horizon."""
    return with_pane(
        with_horizon(
            events.withColumn(
                "batch_time", time_bucket_end("arrived_at", trigger_seconds)
            )
        ),
        grid,
    )


def first_open_window_start(lateness_seconds: int, grid: SlidingGrid) -> Column:
    """Return the start of an event's first window ending after the watermark, or one slide past its last if none does."""
    first_open = grid.pane(add_seconds("horizon", -lateness_seconds))["first_start"]
    return least(greatest("first_start", first_open), col("last_start") + grid.slide)


def find_late_events(
    events: DataFrame,
    lateness_seconds: int = LATENESS_SECONDS,
    trigger_seconds: int = WINDOW_TRIGGER_SECONDS,
    grid: SlidingGrid = SlidingGrid(),
) -> DataFrame:
    """Return events that arrive after any of their windows has closed, with ``watermark`` and ``windows_lost``."""
    batched = _simulate_triggers(events, trigger_seconds, grid)
    windows_lost = (
        (first_open_window_start(lateness_seconds, grid) - col("first_start"))
        / grid.slide
    ).cast("int")
    annotated = batched.withColumns(
        {
            "watermark": add_seconds("horizon", -lateness_seconds),
            "windows_lost": windows_lost,
        }
    )
    return annotated.filter("windows_lost > 0").select(
        *events.columns, "watermark", "windows_lost"
    )


def _flag_windows_by_delay(
    cells: DataFrame, delays: Sequence[int], grid: SlidingGrid, rules: Rules
) -> DataFrame:
    """Evaluate each window on all events (``flagged``) and on those each watermark delay accepts (``flagged_<delay>``).

    Each category is counted at its latest accepted cell, which avoids keeping a row per window and category.
    """
    open_col_by_flag = {
        "flagged": "open",
        **{f"flagged_{delay}": f"open_{delay}" for delay in delays},
    }
    newest_first = Window.partitionBy("block", "ip", "category_id").orderBy(
        desc("last_start")
    )
    later_cells_frame = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    start = unix_seconds("window_start")

    def evaluate_rules(open_col: str) -> Column:
        is_accepted = start >= col(open_col)
        is_latest_in_category = is_accepted & coalesce(
            start < col(f"later_{open_col}"), lit(True)
        )
        return rules.broken_by(
            sum_if(is_accepted, "clicks"),
            sum_if(is_accepted, "views"),
            count_if(is_latest_in_category),
        )

    later_open_starts = {
        f"later_{open_col}": F.min(open_col).over(later_cells_frame)
        for open_col in open_col_by_flag.values()
    }
    block_cells = (
        split_panes_by_block(cells, grid)
        .withColumn("open", col("first_start"))
        .withColumns(later_open_starts)
    )
    windows = explode_windows(block_cells, grid).groupBy(*WINDOW_KEY)
    return windows.agg(
        *[
            evaluate_rules(open_col).alias(name)
            for name, open_col in open_col_by_flag.items()
        ]
    )


def sweep_lateness(
    events: DataFrame,
    delay_minutes: Sequence[int],
    trigger_seconds: int = WINDOW_TRIGGER_SECONDS,
    grid: SlidingGrid = SlidingGrid(),
    rules: Rules = Rules(),
) -> DataFrame:
    """For each candidate watermark delay, count events dropped from any or all windows, and flags lost or gained."""
    open_starts = {
        f"open_{delay}": first_open_window_start(delay * SECONDS_PER_MINUTE, grid)
        for delay in delay_minutes
    }
    cells = (
        _simulate_triggers(events, trigger_seconds, grid)
        .withColumns(open_starts)
        .groupBy(*CELL_KEY, *open_starts)
        .agg(*sum_aggs("clicks", "views"))
    )

    def event_loss_aggs(delay: int) -> list[Column]:
        first_open = col(f"open_{delay}")
        return [
            sum_if(first_open > col("first_start"), event_count()).alias("events_hit"),
            sum_if(first_open > col("last_start"), event_count()).alias("events_lost"),
        ]

    def flag_change_aggs(delay: int) -> list[Column]:
        baseline_flag = col("flagged")
        watermarked_flag = col(f"flagged_{delay}")
        return [
            count_if(baseline_flag & ~watermarked_flag).alias("flags_lost"),
            count_if(watermarked_flag & ~baseline_flag).alias("flags_gained"),
        ]

    event_losses = aggregate_per_candidate(
        cells, "delay_minutes", delay_minutes, event_loss_aggs
    )
    window_flags = _flag_windows_by_delay(cells, delay_minutes, grid, rules)
    return event_losses.join(
        aggregate_per_candidate(
            window_flags, "delay_minutes", delay_minutes, flag_change_aggs
        ),
        "delay_minutes",
    )


def compute_state_sizes(
    events: DataFrame,
    window_minutes: int = 10,
    lateness_minutes: int = LATENESS_SECONDS // SECONDS_PER_MINUTE,
) -> DataFrame:
    """Count the windows a detector opens and holds in state per minute, assuming no late events.

    A window stays in state from its first event until its end plus the allowed lateness. An active minute opens
    only the windows that don't contain the IP's previous active minute, so per-IP windows are never enumerated.
    """
    minute, start = col("minute"), col("start")
    active_minutes = events.select(
        "ip", floor_div(unix_seconds("event_time"), SECONDS_PER_MINUTE).alias("minute")
    ).distinct()
    exclusive_lower_bound = greatest(
        lag(minute).over(Window.partitionBy("ip").orderBy(minute)),
        minute - window_minutes,
    )
    return (
        active_minutes.withColumn("reached", exclusive_lower_bound)
        .groupBy("minute", "reached")
        .count()
        .withColumn("start", explode(sequence(col("reached") + 1, minute)))
        .withColumn(
            "held_in",
            explode(sequence(minute, start + window_minutes + lateness_minutes - 1)),
        )
        .groupBy(
            timestamp_seconds(col("held_in") * SECONDS_PER_MINUTE).alias("minute_start")
        )
        .agg(
            sum_if(col("held_in") == minute, "count").alias("opened"),
            F.sum("count").alias("held"),
        )
    )


def _join_events_to_windows(
    events: DataFrame, runs: DataFrame, grid: SlidingGrid
) -> DataFrame:
    """Return one row per event and window in ``runs`` that contains it, identified by ``window_start``.

    Window starts are grouped by pane before the join, so events outside these windows are never exploded.
    """
    start = unix_seconds("window_start")
    starts_by_pane = (
        explode_windows(runs, grid)
        .withColumn(
            "last_start",
            explode(sequence(start, start + grid.length - 1, lit(grid.slide))),
        )
        .groupBy("ip", "last_start")
        .agg(collect_list("window_start").alias("_starts"))
    )
    matched = join_lookup(
        with_pane(events, grid),
        starts_by_pane,
        ["last_start", "ip"],
        spread_by=["msg_id"],
    )
    return matched.withColumn("window_start", explode("_starts")).filter(
        start >= col("first_start")
    )


def find_transient_flags(
    events: DataFrame, grid: SlidingGrid = SlidingGrid(), rules: Rules = Rules()
) -> DataFrame:
    """Find streaming false positives: windows flagged on partial data but not once all their events have arrived.

    Only a ratio violation can be cleared by later events. Only windows that finish within the rate limit are
    therefore replayed, so that limit bounds the number of rows sorted per window.
    """
    candidate_runs = window_runs(events, grid).filter(rules.breakable & ~rules.broken)
    by_arrival = Window.partitionBy("window_start", "ip").orderBy("arrived_at")
    replayed = _join_events_to_windows(events, candidate_runs, grid).select(
        "ip",
        "window_start",
        "arrived_at",
        lead("arrived_at").over(by_arrival).alias("next_arrival"),
        *[F.sum(name).over(by_arrival).alias(name) for name in ("clicks", "views")],
    )
    is_flagged = rules.verdicts["by_ratio"]
    return (
        replayed.groupBy("ip", "window_start")
        .agg(
            F.min(when(is_flagged, col("arrived_at"))).alias("flagged_at"),
            F.max(when(is_flagged, col("next_arrival"))).alias("cleared_at"),
            *max_aggs("clicks", "views"),
        )
        .filter(col("flagged_at").isNotNull())
    )


def _find_rate_breach_times(
    events: DataFrame, grid: SlidingGrid, rules: Rules
) -> DataFrame:
    """For each IP that exceeds the rate limit within one pane, return ``ready_by``, an arrival time by which it has.

    ``ready_by`` falls in the same second as the first breach. Only hours whose total exceeds the limit are
    aggregated per second.
    """
    events_with_hour = events.withColumn(
        "hour", floor_time("event_time", SECONDS_PER_HOUR)
    )
    candidate_hours = (
        events_with_hour.groupBy("hour", "ip")
        .agg(*sum_aggs("clicks", "views"))
        .filter(rules.verdicts["by_rate"])
    )
    cumulative_window = Window.partitionBy(*PANE_KEY).orderBy("second")
    return (
        with_pane(
            join_lookup(
                events_with_hour,
                candidate_hours.select("hour", "ip"),
                ["hour", "ip"],
                spread_by=["msg_id"],
            ),
            grid,
        )
        .groupBy(*PANE_KEY, unix_seconds("arrived_at").alias("second"))
        .agg(*sum_aggs("clicks", "views"), *max_aggs("arrived_at"))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ("clicks", "views")}
        )
        .filter(rules.verdicts["by_rate"])
        .groupBy("ip")
        .agg(F.min("arrived_at").alias("ready_by"))
    )


def compute_ready_times(
    events: DataFrame, window_minutes: int = 10, rules: Rules = Rules()
) -> DataFrame:
    """Compute ``ready_at`` per IP: the earliest arrival time at which one of its windows violates a rule.

    Once a single minute exceeds the rate limit, the IP's later arrivals can't change the result and are skipped.
    This caps the replay at about ``max_events`` rows per IP and minute.
    """
    grid = SlidingGrid(window_minutes * SECONDS_PER_MINUTE)
    rate_breaches = materialize(_find_rate_breach_times(events, grid, rules), "floods")
    joined = join_materialized_lookup(
        with_pane(events, grid), rate_breaches, ["ip"], spread_by=["msg_id"], how="left"
    )
    flagged = find_flagged_rows(
        joined.filter("ready_by IS NULL OR arrived_at < ready_by"),
        grid,
        "arrived_at",
        rules,
    )
    return (
        flagged.select("ip", "arrived_at")
        .union(rate_breaches)
        .groupBy("ip")
        .agg(F.min("arrived_at").alias("ready_at"))
    )


def compute_detection_latency(
    events: DataFrame,
    writes: DataFrame,
    target_seconds: int = LATENCY_TARGET_SECONDS,
    rules: Rules = Rules(),
) -> DataFrame:
    """Summarise, per source stream, the latency from a bot becoming detectable to its blocklist write."""
    ready_times = materialize(compute_ready_times(events, rules=rules), "ready")
    latencies = (
        join_lookup(writes.distinct(), ready_times, ["ip"], spread_by=["date_create"])
        .filter("date_create >= ready_at")
        .groupBy("source_stream", "ip")
        .agg(F.min(micros_between("ready_at", "date_create")).alias("value"))
    )
    histogram = materialize(
        latencies.groupBy("source_stream", "value").agg(count("*").alias("weight")),
        "latencies",
    )
    within_sla = col("value") <= target_seconds * MICROS_PER_SECOND
    counts = (
        histogram.unionByName(
            writes.select("source_stream", lit(0).alias("weight")),
            allowMissingColumns=True,
        )
        .groupBy("source_stream")
        .agg(
            F.sum("weight").alias("registered_ips"),
            sum_if(within_sla, "weight").alias("within_sla"),
        )
    )
    quantile_names = {500: "p50_seconds", 990: "p99_seconds", 1000: "max_seconds"}
    return counts.join(
        _pivot_quantiles(histogram, "source_stream", quantile_names),
        "source_stream",
        "left",
    ).select(
        "source_stream",
        ready_times.agg(count("*")).scalar().alias("ready_ips"),
        "registered_ips",
        "within_sla",
        *quantile_names.values(),
    )


def _pivot_quantiles(
    histogram: DataFrame, key: str, quantile_names: dict[int, str]
) -> DataFrame:
    """Return exact quantiles of a microsecond histogram in seconds, one column per per-mille in ``quantile_names``."""
    quantiles = exact_quantiles(
        histogram, [key], list(quantile_names), bucket_width=MICROS_PER_SECOND
    )
    seconds = col("value") / MICROS_PER_SECOND
    return quantiles.groupBy(key).agg(
        *[
            F.max(when(col("per_mille") == per_mille, seconds)).alias(name)
            for per_mille, name in quantile_names.items()
        ]
    )


def compute_partner_delays(events: DataFrame) -> DataFrame:
    """Count each partner's early, late and out-of-order (per IP) events, and compute exact delay quantiles."""
    # Break arrival time ties by event time, so simultaneous arrivals are never out of order relative to each other.
    order = [unix_micros("arrived_at"), unix_micros("event_time"), col("msg_id")]
    ordered = with_running(
        events, "newest_before", F.max, "event_time", keys=["ip"], order=order
    )
    delays = ordered.groupBy(
        "partner", micros_between("event_time", "arrived_at").alias("value")
    ).agg(
        count("*").alias("weight"),
        count_if(col("newest_before") > col("event_time")).alias("out_of_order"),
    )
    histogram = materialize(delays, "delays")
    counts = histogram.groupBy("partner").agg(
        F.sum("weight").alias("events"),
        *sum_aggs("out_of_order"),
        sum_if(col("value") < 0, "weight").alias("early"),
        sum_if(col("value") > SECONDS_PER_MINUTE * MICROS_PER_SECOND, "weight").alias(
            "over_minute"
        ),
    )
    quantile_names = {500: "p50_seconds", 950: "p95_seconds", 990: "p99_seconds"}
    return counts.join(
        _pivot_quantiles(histogram, "partner", quantile_names), "partner"
    )
