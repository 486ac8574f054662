"""The window detector: a watermarked aggregation over sliding event-time windows, and its variants."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, lit, size, unix_seconds, zeroifnull

from clickguard.functions.clock import (
    MIN_TIMESTAMP_MICROS,
    MICROS_PER_SECOND,
    timestamp_literal,
    floor_time,
    add_seconds,
    time_bucket_end,
)
from clickguard.functions.grids import SlidingGrid
from clickguard.jobs.incremental import merge_partials
from clickguard.jobs.lateness import first_open_window_start, with_horizon
from clickguard.operators.activity import (
    CELL_KEY,
    PANE_KEY,
    count_aggs,
    max_aggs,
    merge_count_aggs,
    pane_totals,
    collect_panes_by_window,
    sum_aggs,
    with_category_count,
    with_pane,
    with_pane_totals,
)
from clickguard.operators.decode import decode_events
from clickguard.operators.replay import count_flagged_windows
from clickguard.operators.skew import join_materialized_lookup
from clickguard.settings import WINDOW_TRIGGER_SECONDS, WindowDetection
from clickguard.storage.block_list import BlockStore, to_block_writes
from clickguard.storage.tables import AppendTable, DailyTable, Load, RollingTable, Sink
from clickguard.storage.workspace import cached, materialize
from clickguard.streaming.findings import Findings
from clickguard.streaming.job import MicroBatch, StreamJob

_BATCHES_PER_PREAGGREGATION = 20
_CELL_COLUMNS = ("ip", "category_id", "clicks", "views", "event_time", "arrived_at")

_PANE_SCHEMA = "last_start bigint, first_start bigint, ip string, clicks bigint, views bigint, event_time timestamp"
CLOSED_WINDOW_SCHEMA = "ip string, window_start timestamp, window_end timestamp, clicks bigint, views bigint, n_categories bigint"
TRIGGERED_WRITE_SCHEMA = (
    "ip string, date_create timestamp, source_stream string, flagged_windows bigint"
)


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    aggs = [
        ("clicks", "sum"),
        ("views", "sum"),
        ("event_time", "max"),
        ("arrived_at", "max"),
    ]
    for chunk in batched(batches, _BATCHES_PER_PREAGGREGATION):
        grouped = pa.Table.from_batches(chunk).group_by(
            ["pane", "ip", "category_id"], use_threads=False
        )
        yield from grouped.aggregate(aggs).drop_columns("pane").rename_columns(
            _CELL_COLUMNS
        ).to_batches()


def _preaggregate_events(events: DataFrame, grid: SlidingGrid) -> DataFrame:
    """Pre-aggregate events by IP, pane and category within each partition, keeping the latest timestamps.

    Each resulting cell falls in the same windows as its events and advances the watermark equally. Without this
    step, Spark would expand every event into one row per window and then sort those rows.
    """
    pane = floor_time("event_time", math.gcd(grid.length, grid.slide))
    projected = events.select(*_CELL_COLUMNS)
    return projected.withColumn("pane", pane).mapInArrow(
        _preaggregate_batches, projected.schema.toNullable()
    )


def _assign_windows(events: DataFrame, detection: WindowDetection) -> DataFrame:
    """Return one row per event and window. The added ``window`` column carries the watermark."""
    grid = detection.grid
    watermarked = events.withWatermark(
        "event_time", f"{detection.lateness_seconds} seconds"
    )
    if grid.slide > grid.length:
        # Spark doesn't support gaps between windows. Dropping events in the gaps makes tumbling windows equivalent.
        watermarked = with_pane(watermarked, grid)
    window = F.window(
        "event_time", f"{max(grid.length, grid.slide)} seconds", f"{grid.slide} seconds"
    )
    return watermarked.withColumn("window", window)


def windowed_counts(
    events: DataFrame, detection: WindowDetection = WindowDetection()
) -> DataFrame:
    """Aggregate the stream into counts per IP and window, including each window's ``last_arrival``.

    A window accepts events until the watermark passes its end, after which its state is evicted.
    """
    grouped = _assign_windows(
        _preaggregate_events(events, detection.grid), detection
    ).groupBy("ip", "window")
    counts = with_category_count(
        grouped.agg(*count_aggs(), F.max("arrived_at").alias("last_arrival"))
    )
    start = col("window.start")
    bounds = {
        "window_start": start,
        "window_end": add_seconds(start, detection.grid.length),
    }
    return counts.withColumns(bounds).drop("window", "categories")


def build_window_detector_job(
    events: DataFrame,
    checkpoint: str,
    block_list: BlockStore | None,
    detection: WindowDetection = WindowDetection(),
    findings: Findings | None = None,
) -> StreamJob:
    """Build the ``window_detector`` job from already decoded events."""
    counts = windowed_counts(events, detection)

    def process_batch(flagged: DataFrame, micro_batch: MicroBatch) -> None:
        with cached(flagged):
            if block_list:
                writes = to_block_writes(flagged, "last_arrival", detection.SOURCE)
                block_list.register(writes, micro_batch.load, detection.ttl_seconds)
            if findings:
                findings.record(flagged, micro_batch.load)

    return StreamJob(
        counts.filter(detection.rules.broken),
        checkpoint,
        process_batch,
        "update",
        large_state=True,
    )


def window_detector(
    records: DataFrame,
    checkpoint: str,
    block_list: BlockStore | None,
    detection: WindowDetection = WindowDetection(),
    findings: Findings | None = None,
) -> StreamJob:
    """Evaluate the windows each micro-batch updates and register detected bots, timestamped by last arrival."""
    return build_window_detector_job(
        decode_events(records, detection.time_unit),
        checkpoint,
        block_list,
        detection,
        findings,
    )


def emit_closed_windows(
    records: DataFrame,
    checkpoint: str,
    sink: Sink,
    detection: WindowDetection = WindowDetection(),
) -> StreamJob:
    """Append each flagged window to the sink once, after the watermark has finalized it."""
    flagged = windowed_counts(
        decode_events(records, detection.time_unit), detection
    ).filter(detection.rules.broken)
    return StreamJob(
        flagged,
        checkpoint,
        lambda batch_df, micro_batch: sink.append(batch_df, micro_batch.load),
        "append",
        large_state=True,
    )


class WarmStartDetector:
    """A window detector seeded with another detector's counts, to catch bots whose activity spans the cutover."""

    _KEYS = ("ip", "window_start", "window_end")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        detection: WindowDetection = WindowDetection(),
    ) -> None:
        self._checkpoint = f"{path}/checkpoint"
        self._detection = detection
        self._saved = AppendTable(
            spark, f"{path}/saved", f"{CLOSED_WINDOW_SCHEMA}, categories array<int>"
        )
        self._panes = RollingTable(
            spark, f"{path}/panes", f"{_PANE_SCHEMA}, categories array<int>"
        )
        schema = f"{CLOSED_WINDOW_SCHEMA}, needs_both boolean"
        self._totals = DailyTable(
            spark, f"{path}/totals", schema, self._KEYS, time="window_start"
        )

    def job(self, partials: DataFrame, events: DataFrame) -> StreamJob:
        """Merge and save ``partials`` as the initial state, unless already saved, and build the job for ``events``."""
        saved_totals = self._saved.append(
            with_category_count(merge_partials(partials)), Load("handover")
        )
        rules = self._detection.rules

        def violates_rules_alone(is_saved: bool) -> Column:
            clicks, views, categories = pane_totals(
                F.filter("held", lambda pane: pane["saved"] == is_saved)
            )
            return rules.broken_by(clicks, views, size(categories))

        def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
            windows, active_loads = self._touched_windows(
                batch_df, saved_totals, micro_batch.load
            )
            totals = with_pane_totals(windows, "held")
            needs_both = (
                array_max("held.saved")
                & ~violates_rules_alone(True)
                & ~violates_rules_alone(False)
            )
            # Previously flagged windows still match ``breakable``, so they are overwritten if their ratio recovers.
            self._totals.upsert(
                totals.filter(rules.breakable).withColumn("needs_both", needs_both),
                micro_batch.load,
            )
            self._panes.keep_only([*active_loads, micro_batch.load])

        projected = events.select("ip", "event_time", "category_id", "clicks", "views")
        return StreamJob(projected, self._checkpoint, process_batch)

    def _as_panes(self, saved_totals: DataFrame) -> DataFrame:
        """Convert grid-aligned saved totals to single-window panes, which avoids a join on the window."""
        grid = self._detection.grid
        start = col("window_start")
        is_aligned = (floor_time(start, grid.slide) == start) & (
            add_seconds(start, grid.length) == col("window_end")
        )
        bounds = [
            unix_seconds(start).alias(name) for name in ("first_start", "last_start")
        ]
        counts = [zeroifnull(name).alias(name) for name in ("clicks", "views")]
        panes = saved_totals.filter(is_aligned).select(
            "ip", *bounds, *counts, "categories"
        )
        return panes.withColumns({"fresh": lit(False), "saved": lit(True)})

    def _touched_windows(
        self, events: DataFrame, saved_totals: DataFrame, load: Load
    ) -> tuple[DataFrame, list[Load]]:
        """Store a batch's panes and return the open windows they update, plus prior loads any open window needs."""
        grid = self._detection.grid
        max_event_time_by_load = self._panes.newest("event_time", without=load)
        last_closed_start = (
            max(max_event_time_by_load.values(), default=MIN_TIMESTAMP_MICROS)
            // MICROS_PER_SECOND
            - self._detection.lateness_seconds
            - grid.length
        )
        active_loads = [
            prior_load
            for prior_load, max_event_time in max_event_time_by_load.items()
            if max_event_time > last_closed_start * MICROS_PER_SECOND
        ]
        counts = (
            with_pane(events, grid)
            .groupBy(*PANE_KEY)
            .agg(*count_aggs(), *max_aggs("event_time"))
        )
        panes = self._panes.append(counts, load).withColumn("fresh", lit(True))
        saved_panes = self._as_panes(saved_totals).filter(
            col("last_start") > last_closed_start
        )
        if active_loads:
            batch_ips = panes.select("ip").distinct()
            prior_panes = self._panes.read_loads(active_loads).filter(
                col("last_start") > last_closed_start
            )
            matched_panes = prior_panes.join(batch_ips, "ip").withColumn(
                "fresh", lit(False)
            )
            panes = (
                panes.unionByName(matched_panes)
                .groupBy(*PANE_KEY)
                .agg(*merge_count_aggs(), *max_aggs("fresh"))
            )
            saved_panes = saved_panes.join(batch_ips, "ip")
        all_panes = (
            panes.withColumn("saved", lit(False))
            .select(*saved_panes.columns)
            .union(saved_panes)
        )
        is_candidate = self._detection.rules.breakable | array_max("panes.saved")
        windows = collect_panes_by_window(
            all_panes, grid, ["fresh", "saved"], having=is_candidate
        )
        updated_windows = windows.filter(
            array_max("held.fresh") & (unix_seconds("window_start") > last_closed_start)
        )
        return (
            updated_windows.withColumn(
                "window_end", add_seconds("window_start", grid.length)
            ),
            active_loads,
        )

    def flagged(self) -> DataFrame:
        """Return the window totals that currently violate a rule.

        ``needs_both`` is true when neither the saved nor the streamed counts would violate one on their own.
        """
        violates_rules = self._detection.rules.broken
        totals = self._totals.read()
        saved_only = (
            self._saved.read()
            .filter(violates_rules)
            .join(totals, list(self._KEYS), "left_anti")
            .drop("categories")
        )
        return totals.filter(violates_rules).unionByName(
            saved_only.withColumn("needs_both", lit(False))
        )


def _filter_overlapping_cells(cells: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Keep the cells whose windows extend to or past the earliest window in ``new_cells`` for the same IP.

    Cells too old for every IP are filtered at the scan, so a small batch after a backlog joins little of that backlog.
    """
    min_start_by_ip = materialize(
        new_cells.groupBy("ip").agg(F.min("first_start").alias("first_touched")),
        "touched",
    )
    (min_start,) = min_start_by_ip.agg(F.min("first_touched")).first()
    candidates = cells.filter(col("last_start") >= lit(min_start))
    return join_materialized_lookup(
        candidates, min_start_by_ip, ["ip"], spread_by=["batch_time"]
    ).filter("last_start >= first_touched")


def log_triggered_writes(
    events: DataFrame,
    checkpoint: str,
    sink: Sink,
    detection: WindowDetection = WindowDetection(),
    trigger_seconds: int = WINDOW_TRIGGER_SECONDS,
) -> StreamJob:
    """Log the writes of a detector that triggers every ``trigger_seconds`` of arrival time.

    A day has 7,855 such triggers. Each micro-batch evaluates all the triggers it spans using running sums, so the
    log is the same for live traffic and for a backlog. The latest trigger may still receive events, so it is deferred
    until a later one begins. Each micro-batch stores only its own counts and evaluates only its own IPs.
    """
    grid = detection.grid
    trigger_time = col("batch_time")
    retention_micros = (grid.length + detection.lateness_seconds) * MICROS_PER_SECOND
    schema = f"{_PANE_SCHEMA}, category_id int, batch_time timestamp"
    history = RollingTable(events.sparkSession, f"{checkpoint}/cells", schema)

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        max_trigger_by_load, max_event_time_by_load = (
            history.newest(time_col, without=micro_batch.load)
            for time_col in ("batch_time", "event_time")
        )
        pending_trigger = max(
            max_trigger_by_load.values(), default=MIN_TIMESTAMP_MICROS
        )
        max_processed_event_time = max(
            (
                max_event_time_by_load[load]
                for load in max_trigger_by_load
                if max_trigger_by_load[load] < pending_trigger
            ),
            default=MIN_TIMESTAMP_MICROS,
        )
        active_loads = [
            load
            for load in max_trigger_by_load
            if max_trigger_by_load[load] == pending_trigger
            or max_event_time_by_load[load] + retention_micros
            > max_processed_event_time
        ]

        grouped = with_pane(batch_df, grid).groupBy(
            *CELL_KEY,
            time_bucket_end("arrived_at", trigger_seconds).alias("batch_time"),
        )
        new_cells = history.append(
            grouped.agg(*sum_aggs("clicks", "views"), *max_aggs("event_time")),
            micro_batch.load,
        )
        prior_cells = history.read_loads(active_loads).withColumn(
            "fresh", trigger_time == timestamp_literal(pending_trigger)
        )
        cells = new_cells.withColumn("fresh", lit(True)).union(prior_cells)
        if not micro_batch.final:
            cells = cells.filter(
                trigger_time
                < timestamp_literal(
                    max(
                        history.newest("batch_time").values(),
                        default=MIN_TIMESTAMP_MICROS,
                    )
                )
            )
        cells_with_horizon = with_horizon(cells)
        if active_loads:
            cells_with_horizon = _filter_overlapping_cells(
                cells_with_horizon, cells.filter("fresh")
            )

        clipped_cells = cells_with_horizon.withColumn(
            "first_start", first_open_window_start(detection.lateness_seconds, grid)
        )
        on_time_cells = clipped_cells.filter("first_start <= last_start")
        writes = count_flagged_windows(
            on_time_cells, grid, "batch_time", detection.rules, latest=["fresh"]
        ).filter("fresh")
        metadata_cols = {
            "date_create": col("batch_time"),
            "source_stream": lit(detection.SOURCE),
        }
        sink.append(writes.withColumns(metadata_cols), micro_batch.load)
        history.keep_only([*active_loads, micro_batch.load])

    projected = events.select(
        "ip", "event_time", "arrived_at", "category_id", "clicks", "views"
    )
    return StreamJob(projected, checkpoint, process_batch)
