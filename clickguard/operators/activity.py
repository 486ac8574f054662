"""Clicks, views and distinct categories per IP address and window.

Replicating every event to each of its windows would increase shuffle volume tenfold. Instead, events are
pre-aggregated per pane on the map side. The panes are then repartitioned by IP and *block*, a range
of consecutive windows, and all later steps are local to a block. This spreads a hot IP across partitions by
time, so its data per task depends on the block length rather than on its traffic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    stack,
    struct,
    timestamp_seconds,
    transform,
    when,
    xxhash64,
)

from clickguard.functions.clock import SECONDS_PER_MINUTE, floor_time, floor_to
from clickguard.functions.grids import WindowGrid, SlidingGrid
from clickguard.functions.totals import array_sum

# A block spans this many window lengths. Panes near a block boundary (one in six) are replicated to two blocks.
WINDOW_LENGTHS_PER_BLOCK = 6

# Grouping keys for a pane, a category within a pane, and a window in the output of ``fan_out``.
PANE_KEY = ("last_start", "first_start", "ip")
CELL_KEY = (*PANE_KEY, "category_id")
WINDOW_KEY = ("block", "window_start", "ip")


def sum_aggs(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def max_aggs(*names: str) -> list[Column]:
    """Return a max aggregate for each column, aliased to the column's name."""
    return [F.max(name).alias(name) for name in names]


def count_aggs() -> list[Column]:
    """Return aggregates that compute ``clicks``, ``views`` and the set of ``categories`` from events."""
    return [
        *sum_aggs("clicks", "views"),
        collect_set("category_id").alias("categories"),
    ]


def merge_count_aggs() -> list[Column]:
    """Return aggregates that merge the results of ``count_aggs``, for small groups such as a window's panes."""
    return [
        *sum_aggs("clicks", "views"),
        array_distinct(flatten(collect_list("categories"))).alias("categories"),
    ]


def with_category_count(counts: DataFrame) -> DataFrame:
    """Add ``n_categories``, the size of the ``categories`` set, for use by the rules."""
    return counts.withColumn("n_categories", size("categories").cast("long"))


def explode_categories(counts: DataFrame) -> DataFrame:
    """Explode ``categories`` into rows that can be aggregated like events.

    Only the first category's row keeps the clicks and views, and it is flagged as ``leading``.
    """
    exploded = counts.select(
        "*", posexplode_outer("categories").alias("_position", "category_id")
    )
    is_first = coalesce("_position", lit(0)) == 0
    first_row_counts = {
        name: when(is_first, col(name)).otherwise(0) for name in ("clicks", "views")
    }
    return exploded.withColumns({"leading": is_first, **first_row_counts}).drop(
        "_position", "categories"
    )


def _block_seconds(
    grid: WindowGrid, block_lengths: int = WINDOW_LENGTHS_PER_BLOCK
) -> int:
    return block_lengths * math.ceil(grid.length / grid.slide) * grid.slide


def _repartition_by_block(panes: DataFrame, block_size: int, key: str) -> DataFrame:
    """Shuffle each pane to the one or two blocks of ``block_size`` seconds that its windows start in.

    ``block`` is a hash of the key and ``block_start``. As the leading sort column, it resolves most comparisons.
    """
    block = xxhash64(key, "block_start")
    block_starts = sequence(
        floor_to(col("first_start"), block_size),
        floor_to(col("last_start"), block_size),
        lit(block_size),
    )
    return (
        panes.withColumn("block_start", explode(block_starts))
        .repartition(block)
        .withColumn("block", block)
    )


def _starts_in_block(start: Column, block_size: int) -> Column:
    return floor_to(start, block_size) == col("block_start")


def with_pane(
    events: DataFrame, grid: WindowGrid, time_col: str = "event_time"
) -> DataFrame:
    """Add each row's range of window starts, and drop rows that fall in a gap between windows."""
    panes = events.withColumns(grid.pane(time_col))
    return (
        panes.filter("first_start <= last_start") if grid.slide > grid.length else panes
    )


def split_panes_by_block(panes: DataFrame, grid: SlidingGrid) -> DataFrame:
    """Replicate each row to every ``block`` it overlaps, repartition by block, and clip its range to that block."""
    block_start = col("block_start")
    block_size = _block_seconds(grid)
    return _repartition_by_block(panes, block_size, "ip").withColumns(
        {
            "first_start": greatest("first_start", block_start),
            "last_start": least("last_start", block_start + block_size - grid.slide),
        }
    )


def fan_out(
    panes: DataFrame,
    grid: WindowGrid,
    block_lengths: int = WINDOW_LENGTHS_PER_BLOCK,
    having: Column | None = None,
) -> DataFrame:
    """Repartition by block, then explode each row into one row per ``window_start`` in its range.

    Grouping the result by ``WINDOW_KEY`` plus any other columns needs no further shuffle. Shorter blocks shuffle
    more rows twice, but spread a hot IP over more partitions, which helps when its panes have many rows each.
    ``having`` filters rows before the explode; it may aggregate over ``block`` and ``ip``, also without a shuffle.
    """
    block_size = _block_seconds(grid, block_lengths)
    blocks = _repartition_by_block(panes, block_size, "ip")
    if having is not None:
        blocks = blocks.withColumn("_wanted", having).filter("_wanted").drop("_wanted")
    return (
        blocks.withColumn(
            "_start", explode(sequence("first_start", "last_start", lit(grid.slide)))
        )
        .filter(_starts_in_block(col("_start"), block_size))
        .withColumn("window_start", timestamp_seconds("_start"))
        .drop("first_start", "last_start", "block_start", "_start")
    )


def collect_panes_by_window(
    panes: DataFrame,
    grid: WindowGrid,
    extra_cols: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Collect the aggregated panes of each IP and window, including ``extra_cols``, into the array ``held``.

    The input must have at most one row per IP and pane. This bounds the panes per block, so they can be
    collected into one row and the block's windows derived from it without replicating or sorting panes.
    ``having`` filters whole blocks before windows are derived, using their totals or their ``panes`` array.
    """

    def get_window_starts(pane: Column) -> Column:
        return sequence(pane["first_start"], pane["last_start"], lit(grid.slide))

    def is_in_window(pane: Column, start: Column) -> Column:
        return start.between(pane["first_start"], pane["last_start"]) & (
            (pane["last_start"] - start) % grid.slide == 0
        )

    def build_window(start: Column) -> Column:
        window_panes = F.filter("panes", lambda pane: is_in_window(pane, start))
        return struct(
            timestamp_seconds(start).alias("window_start"), window_panes.alias("held")
        )

    block_size = _block_seconds(grid)
    pane_list = collect_list(
        struct(
            "first_start", "last_start", "clicks", "views", "categories", *extra_cols
        )
    )
    blocks = (
        _repartition_by_block(panes, block_size, "ip")
        .groupBy("block", "ip", "block_start")
        .agg(pane_list.alias("panes"))
    )
    if having is not None:
        blocks = with_pane_totals(blocks, "panes").filter(having)
    starts = array_distinct(flatten(transform("panes", get_window_starts)))
    windows = transform(
        F.filter(starts, lambda start: _starts_in_block(start, block_size)),
        build_window,
    )
    return blocks.select("ip", inline(windows))


def pane_totals(panes: Column) -> list[Column]:
    """Return the total ``clicks`` and ``views`` and the distinct ``categories`` of an array of aggregated panes."""
    categories = array_distinct(flatten(panes["categories"])).alias("categories")
    return [
        *(array_sum(panes[name]).alias(name) for name in ("clicks", "views")),
        categories,
    ]


def with_pane_totals(df: DataFrame, panes_col: str) -> DataFrame:
    """Add ``pane_totals`` and ``n_categories``. A one-row generator stops filters from recomputing the totals."""
    return with_category_count(
        df.select("*", inline(array(struct(*pane_totals(col(panes_col))))))
    )


def combine_panes(
    panes: DataFrame, grid: WindowGrid, latest: Sequence[str] = ()
) -> DataFrame:
    """Combine one row per IP and pane into windows with counts, ``categories`` and the maxima of ``latest``."""
    maxima = [array_max(f"held.{name}").alias(name) for name in latest]
    windows = collect_panes_by_window(panes, grid, latest)
    return with_category_count(
        windows.select("ip", "window_start", *pane_totals(col("held")), *maxima)
    )


def compute_window_activity(
    events: DataFrame, grid: WindowGrid = SlidingGrid(), latest: Sequence[str] = ()
) -> DataFrame:
    """Return one row per IP and window with its counts, its ``categories`` and the max of each ``latest`` column.

    Works on any grid. ``window_runs`` is cheaper when only the number of categories is needed.
    """
    panes = with_pane(events, grid).groupBy(*PANE_KEY)
    return combine_panes(panes.agg(*count_aggs(), *max_aggs(*latest)), grid, latest)


def window_runs(
    events: DataFrame,
    grid: SlidingGrid = SlidingGrid(),
    key: str = "ip",
    counts: Sequence[str] = ("clicks", "views"),
) -> DataFrame:
    """Compute exact window counts with a sweep line, at a cost independent of how many windows overlap.

    Each row represents a *run* of ``windows`` consecutive windows, from ``first_start`` to ``last_start`` in
    epoch seconds, with equal ``counts``, ``n_categories`` and ``last_event``.
    """
    return _sweep_window_runs(
        _aggregate_cells(events, grid, key, counts), grid, [key], counts
    )


def compute_count_runs(
    events: DataFrame, grid: SlidingGrid, counts: Sequence[str] = ("clicks", "views")
) -> DataFrame:
    """Compute ``window_runs`` for ``counts`` only. Without categories, a task only buffers one sort of the panes."""
    panes = split_panes_by_block(
        with_pane(events, grid).groupBy(*PANE_KEY).agg(*sum_aggs(*counts)), grid
    )
    entry_delta = ["first_start", lit(1), *counts]
    exit_delta = [
        col("last_start") + grid.slide,
        lit(-1),
        *[-col(name) for name in counts],
    ]
    deltas = panes.select(
        "block",
        "ip",
        stack(lit(2), *entry_delta, *exit_delta).alias("first_start", "panes", *counts),
    )
    ordered_spec = Window.partitionBy("block", "ip").orderBy("first_start")
    cumulative_spec = ordered_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = deltas.select(
        "ip",
        "first_start",
        (lead("first_start").over(ordered_spec) - grid.slide).alias("last_start"),
        *[F.sum(name).over(cumulative_spec).alias(name) for name in ("panes", *counts)],
    )
    # When several deltas share a start, only the last one produces a non-empty run.
    n_windows = expr(f"(last_start - first_start) div {grid.slide} + 1")
    return (
        runs.withColumn("windows", n_windows)
        .filter("windows > 0 AND panes > 0")
        .drop("panes")
    )


def compute_window_runs_by_length(
    events: DataFrame, window_minutes: Sequence[int]
) -> DataFrame:
    """Compute ``window_runs`` for several window lengths with a one-minute slide, sharing the same two shuffles."""
    longest_grid = SlidingGrid(max(window_minutes) * SECONDS_PER_MINUTE)
    counts = ("clicks", "views")
    length_diff = longest_grid.length - col("window_minutes") * SECONDS_PER_MINUTE
    cells = (
        _aggregate_cells(events, longest_grid, "ip", counts)
        .withColumn("window_minutes", explode(lit(list(window_minutes))))
        .withColumns(
            {
                name: col(name) + length_diff
                for name in ("first_start", "next_first_start")
            }
        )
        .filter(col("first_start") < col("block_start") + _block_seconds(longest_grid))
    )
    return _sweep_window_runs(cells, longest_grid, ["window_minutes", "ip"], counts)


def _aggregate_cells(
    events: DataFrame, grid: SlidingGrid, key: str, counts: Sequence[str]
) -> DataFrame:
    """Aggregate events by key, pane and category, partition by block, and add adjacent cells' nearest window starts.

    All aggregates are fixed-width, so map-side partial aggregation is efficient.
    """
    pane_start = floor_time("event_time", math.gcd(grid.length, grid.slide)).alias(
        "pane_start"
    )
    cells = events.groupBy(key, pane_start, "category_id").agg(
        *sum_aggs(*counts), F.max("event_time").alias("last_event")
    )
    category_spec = Window.partitionBy("block", key, "category_id").orderBy(
        "first_start", "last_start"
    )
    return _repartition_by_block(
        with_pane(cells, grid, "pane_start"), _block_seconds(grid), key
    ).withColumns(
        {
            "previous_last_start": lag("last_start").over(category_spec),
            "next_first_start": lead("first_start").over(category_spec),
        }
    )


def _sweep_window_runs(
    cells: DataFrame, grid: WindowGrid, keys: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    """Compute the window runs of each block with a sweep line.

    A pane increments the counts at its first window and decrements them after its last. A category does the same
    once per contiguous range of windows that contain it. Running sums over these deltas give the counts.
    """
    entry_time = col("first_start")
    exit_time = col("last_start") + grid.slide
    block_start = col("block_start")
    opens_range = when(
        col("previous_last_start") + grid.slide >= entry_time, 0
    ).otherwise(1)
    closes_range = when(col("next_first_start") <= exit_time, 0).otherwise(1)
    entry_delta = [
        greatest(entry_time, block_start),
        *counts,
        opens_range,
        "last_event",
    ]
    exit_delta = [
        least(exit_time, block_start + _block_seconds(grid)),
        *[-col(name) for name in counts],
        -closes_range,
    ]
    metrics = (*counts, "n_categories")
    deltas = (
        cells.select(
            "block",
            *keys,
            stack(lit(2), *entry_delta, *exit_delta).alias(
                "first_start", *metrics, "last_event"
            ),
        )
        .groupBy("block", *keys, "first_start")
        .agg(*sum_aggs(*metrics), *max_aggs("last_event"))
    )
    ordered_spec = Window.partitionBy("block", *keys).orderBy("first_start")
    cumulative_spec = ordered_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = deltas.select(
        *keys,
        "first_start",
        (lead("first_start").over(ordered_spec) - grid.slide).alias("last_start"),
        *[F.sum(name).over(cumulative_spec).alias(name) for name in metrics],
        F.max("last_event").over(cumulative_spec).alias("last_event"),
    )
    n_windows = expr(f"(last_start - first_start) div {grid.slide} + 1")
    return runs.filter("n_categories > 0").withColumn("windows", n_windows)


def explode_windows(runs: DataFrame, grid: WindowGrid = SlidingGrid()) -> DataFrame:
    """Explode runs into one row per ``window_start``."""
    starts = explode(sequence("first_start", "last_start", lit(grid.slide)))
    windows = runs.withColumn("_start", starts).withColumn(
        "window_start", timestamp_seconds("_start")
    )
    return windows.drop("first_start", "last_start", "windows", "_start")
