"""Replay events to compute the counts a live detector would have seen after each time step with new events.

Rows in the same time step are applied together. Spark shuffles the rows by IP and block and sorts them once, by time.
Running sums are then computed on arrays, one chunk at a time, so rows are never exploded into their windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickguard.functions.grids import SlidingGrid
from clickguard.functions.rules import Rules
from clickguard.operators.activity import (
    WINDOW_LENGTHS_PER_BLOCK,
    max_aggs,
    sum_aggs,
    split_panes_by_block,
)
from clickguard.operators.sizing import ROWS_PER_TASK, get_size_limit

# Arrays of this length fit in the CPU cache.
_ROWS_PER_CHUNK = 30_000

# ``first`` and ``last`` are the indices of a row's first and last window within its block.
_CELL = ("ip", "block_start", "first", "last", "category_id")


def _factorize(values: pa.ChunkedArray) -> np.ndarray:
    """Encode each distinct value as a small integer."""
    return pc.dictionary_encode(
        values.combine_chunks(), null_encoding="encode"
    ).indices.to_numpy()


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


@dataclass(frozen=True)
class _WindowEvaluator:
    """Evaluates the detection rules on sorted rows.

    A lane is a series of non-overlapping windows ``lanes`` slides apart, so a row has at most one window per lane.
    """

    moment: str
    latest: Sequence[str]
    lanes: int
    rules: Rules
    chunk_rows: int

    def flagged(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the ``find_flagged_rows`` output for one partition.

        A chunk's last block and last time step may be incomplete. Both are aggregated per cell and carried over
        to the next chunk.
        """
        buffer, n_evaluated, n_carried = [], 0, 0
        for batch in batches:
            buffer.append(pa.Table.from_batches([batch]))
            if sum(map(len, buffer)) >= max(self.chunk_rows, 2 * n_carried):
                chunk = pa.concat_tables(buffer)
                block, step = self._blocks_and_steps(chunk)
                last_block = block.searchsorted(block[-1])
                last_step = step.searchsorted(step[-1])
                yield from self._judge(
                    chunk[:last_step], block[:last_step], step[:last_step], n_evaluated
                )
                buffer = [
                    self._per_cell(chunk[last_block:last_step]),
                    self._per_cell(chunk[last_step:]),
                ]
                n_evaluated = len(buffer[0])
                n_carried = sum(map(len, buffer))
        if buffer:
            chunk = pa.concat_tables(buffer)
            yield from self._judge(chunk, *self._blocks_and_steps(chunk), n_evaluated)

    def _blocks_and_steps(self, chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Assign increasing IDs to each IP's blocks and to the time steps within each block."""
        is_block_start = _run_start_mask(_factorize(chunk["ip"])) | _run_start_mask(
            chunk["block_start"].to_numpy()
        )
        return (
            is_block_start.cumsum(),
            (is_block_start | _run_start_mask(chunk[self.moment].to_numpy())).cumsum(),
        )

    def _per_cell(self, chunk: pa.Table) -> pa.Table:
        aggs = [
            ("clicks", "sum"),
            ("views", "sum"),
            *((name, "max") for name in (self.moment, *self.latest)),
        ]
        cells = chunk.group_by(list(_CELL), use_threads=False).aggregate(aggs)
        return pa.table(
            cells.select([*_CELL, *map("_".join, aggs)]).columns, schema=chunk.schema
        )

    def _judge(
        self, chunk: pa.Table, block: np.ndarray, step: np.ndarray, n_evaluated: int
    ) -> list[pa.RecordBatch]:
        """Evaluate a chunk and return its flagged rows, excluding the first ``n_evaluated`` input rows."""
        first, last, clicks, views = (
            chunk[name].to_numpy() for name in ("first", "last", "clicks", "views")
        )
        category_key = block * len(chunk) + _factorize(chunk["category_id"])
        category_order = category_key.argsort(kind="stable")
        flagged_windows = np.zeros(len(chunk), np.int64)
        is_flagged = np.zeros(len(chunk), bool)
        for lane in range(self.lanes):
            window = (last - lane) // self.lanes
            in_window = window * self.lanes + lane >= first
            indices, is_first = _sort_by_window(
                category_order[in_window[category_order]], category_key, window
            )
            is_new_category = np.zeros(len(chunk), np.int64)
            is_new_category[indices[is_first]] = 1

            indices, is_first = _sort_by_window(
                np.flatnonzero(in_window), block, window
            )
            starts = np.flatnonzero(is_first | _run_start_mask(step[indices]))
            ends, window_starts = np.append(starts, len(indices))[
                1:
            ], np.maximum.accumulate(starts * is_first[starts])
            prefix_sums = (
                np.append(0, counts[indices].cumsum())
                for counts in (clicks, views, is_new_category)
            )
            is_violation = self.rules.are_bots(
                *(sums[ends] - sums[window_starts] for sums in prefix_sums)
            )
            flagged_windows[indices[starts[is_violation]]] += 1
            is_flagged[indices[is_violation.repeat(ends - starts)]] = True
        is_flagged[:n_evaluated] = False
        result = chunk.select(["ip", self.moment, *self.latest]).append_column(
            "flagged_windows", pa.array(flagged_windows)
        )
        return result.filter(is_flagged).to_batches()


def _sort_by_window(
    indices: np.ndarray, group: np.ndarray, window: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``indices`` stably sorted by (group, window), and a mask marking the first entry of each pair."""
    keys = group[indices] * WINDOW_LENGTHS_PER_BLOCK + window[indices]
    order = keys.argsort(kind="stable")
    return indices[order], _run_start_mask(keys[order])


def find_flagged_rows(
    cells: DataFrame,
    grid: SlidingGrid,
    time_col: str,
    rules: Rules,
    latest: Sequence[str] = (),
) -> DataFrame:
    """Return ``ip``, ``time_col`` and ``latest`` for each row in a window that violates a rule as of its time step.

    Each such window is counted in ``flagged_windows`` on only one row of that time step. ``cells`` may be
    individual events or pre-aggregated counts.
    """
    window_indices = {
        end: ((col(f"{end}_start") - col("block_start")) / grid.slide).cast("int")
        for end in ("first", "last")
    }
    counts = [col(name).cast("long") for name in ("clicks", "views")]
    sorted_cells = (
        split_panes_by_block(cells, grid)
        .withColumns(window_indices)
        .sortWithinPartitions("block", "ip", "block_start", time_col)
        .select(*_CELL, *counts, time_col, *latest)
    )
    chunk_rows = min(_ROWS_PER_CHUNK, get_size_limit(cells, ROWS_PER_TASK))
    evaluator = _WindowEvaluator(
        time_col, latest, math.ceil(grid.length / grid.slide), rules, chunk_rows
    )
    schema = sorted_cells.select(
        "ip", time_col, *latest, col("clicks").alias("flagged_windows")
    ).schema
    return sorted_cells.mapInArrow(evaluator.flagged, schema)


def count_flagged_windows(
    cells: DataFrame,
    grid: SlidingGrid,
    time_col: str,
    rules: Rules,
    latest: Sequence[str] = (),
) -> DataFrame:
    """Count ``flagged_windows`` per IP and time step: windows that the step updates and that then violate a rule.

    The columns in ``latest`` are aggregated with ``max`` within each time step.
    """
    flagged = find_flagged_rows(cells, grid, time_col, rules, latest)
    return flagged.groupBy("ip", time_col).agg(
        *sum_aggs("flagged_windows"), *max_aggs(*latest)
    )
