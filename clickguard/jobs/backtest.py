"""Backtest that replays history with blocks enforced, excluding suppressed events from later detections."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from clickguard.functions.clock import SECONDS_PER_MINUTE, floor_div
from clickguard.functions.grids import SlidingGrid
from clickguard.functions.rules import Rules
from clickguard.jobs.detection import find_flagged_runs
from clickguard.operators.activity import count_aggs
from clickguard.storage.block_list import TTL_SECONDS

_COUNT_COLUMNS = ("clicks", "views", "n_categories", "suppressed_events")
_ROWS_PER_BATCH = 10_000


class _MinuteCounts(NamedTuple):
    ip: str
    minute: int
    clicks: int
    views: int
    categories: list[int]


def _iter_minute_counts(batch: pa.RecordBatch) -> Iterator[_MinuteCounts]:
    *scalars, categories = (
        column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
    )
    return map(_MinuteCounts, *scalars, (values.tolist() for values in categories))


def _simulate_address_blocks(
    rows: Iterator[_MinuteCounts], window_minutes: int, ttl_minutes: int, rules: Rules
) -> Iterator[tuple]:
    """Yield the blocks for one IP from its sorted per-minute counts, skipping minutes in which nothing changes."""
    window_rows: deque[_MinuteCounts] = deque()
    next_row = next(rows)
    ip = next_row.ip
    now = next_row.minute + 1
    clicks = 0
    views = 0
    while window_rows or next_row:
        if next_row and next_row.minute < now:
            window_rows.append(next_row)
            clicks = clicks + next_row.clicks
            views = views + next_row.views
            next_row = next(rows, None)
        while window_rows and window_rows[0].minute < now - window_minutes:
            evicted_row = window_rows.popleft()
            clicks = clicks - evicted_row.clicks
            views = views - evicted_row.views
        n_categories = len(set().union(*[row.categories for row in window_rows]))
        if rules.is_bot(clicks, views, n_categories):
            n_suppressed = 0
            while next_row and next_row.minute < now + ttl_minutes:
                n_suppressed += next_row.clicks + next_row.views
                next_row = next(rows, None)
            yield ip, now, clicks, views, n_categories, n_suppressed
            now += ttl_minutes
        else:
            next_arrival = next_row.minute + 1 if next_row else math.inf
            next_eviction = (
                window_rows[0].minute + window_minutes + 1 if window_rows else math.inf
            )
            now = min(next_arrival, next_eviction)


def simulate_blocks(
    events: DataFrame,
    window_minutes: int = 10,
    ttl_minutes: int = TTL_SECONDS // SECONDS_PER_MINUTE,
    rules: Rules = Rules(),
) -> DataFrame:
    """Return one row per simulated block, evaluating every unblocked IP at each minute boundary.

    Each decision depends on earlier blocks, so it can't be expressed as an aggregate. Spark therefore reduces
    the events to one row per IP and minute, at most 1,440 a day for the busiest IP, and sorts them.
    Each task then iterates over its partition, buffering one window of rows at a time. An IP's first block
    requires a flagged window, so IPs without one are filtered out before reaching Python.
    """

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _iter_minute_counts(batch))
        ip_groups = (ip_rows for _, ip_rows in groupby(rows, attrgetter("ip")))
        blocks = (
            block
            for ip_rows in ip_groups
            for block in _simulate_address_blocks(
                ip_rows, window_minutes, ttl_minutes, rules
            )
        )
        for chunk in batched(blocks, _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(zip(*chunk)), names=["ip", "minute", *_COUNT_COLUMNS]
            )

    minute = floor_div(unix_seconds("event_time"), SECONDS_PER_MINUTE).alias("minute")
    minute_counts_df = (
        events.groupBy(minute, "ip").agg(*count_aggs()).select(*_MinuteCounts._fields)
    )
    flagged_ips_df = (
        find_flagged_runs(
            events, SlidingGrid(window_minutes * SECONDS_PER_MINUTE), rules
        )
        .select("ip")
        .distinct()
    )
    sorted_df = (
        minute_counts_df.join(flagged_ips_df, "ip")
        .repartition("ip")
        .sortWithinPartitions("ip", "minute")
    )
    blocks_df = sorted_df.mapInArrow(
        simulate_partition,
        "ip string, "
        + ", ".join(f"{name} bigint" for name in ("minute", *_COUNT_COLUMNS)),
    )
    return blocks_df.select(
        "ip",
        timestamp_seconds(col("minute") * SECONDS_PER_MINUTE).alias("blocked_at"),
        *_COUNT_COLUMNS,
    )
