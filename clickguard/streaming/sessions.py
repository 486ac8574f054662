"""Incremental sessionization per IP and window, backed by Spark's state store.

``session_window`` only emits a session once it closes, but a detector has to evaluate it after every batch. Instead, a
state function keeps one row per IP, and a batch reads and writes only the rows that it updates or that time out.

Spark does no map-side combine on the input of a state function, so each task first pre-aggregates its rows into
spans. A hot IP therefore sends only a few rows per task and minute, and its state is split into multi-hour blocks.

The overhead of a state function call far exceeds the cost of processing a few spans. The first batch, which holds the
backlog, has no prior state, and its expired visits create none. These visits are marked *settled* and processed in
buckets of many IPs per call. In processing-time mode nothing in the backlog has expired yet, so buckets also hold
state; see ``Backlog``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from itertools import chain
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    size,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickguard.functions.clock import (
    SECONDS_PER_HOUR,
    MIN_TIMESTAMP_MICROS,
    MICROS_PER_SECOND,
    floor_to,
)
from clickguard.storage.folders import FolderManager
from clickguard.streaming.job import MicroBatch, StreamJob

# An IP's windows share a state row if they start within the same time block of this length.
_BLOCK_SECONDS = 6 * SECONDS_PER_HOUR
_ROWS_PER_PREAGGREGATION = 200_000
_MICROS_PER_MILLI = 1_000

# Maximum spans a task buffers to find settled visits. Above this, it falls back to one state function call per IP.
_SPANS_PER_TASK = 1_000_000
_BUCKETS_PER_PARTITION = 16
# Offsets added to a block's start to distinguish settled-bucket and backlog-bucket keys from per-IP keys.
_BUCKET_MARKER = 1
_BACKLOG_MARKER = 2

# Both new and stored spans are serialized as a list of these fields followed by the category IDs.
_SPAN_FIELDS = (
    "start",
    "end",
    "first_start",
    "last_start",
    "clicks",
    "views",
    "opened",
    "touched",
)
_STATE_SCHEMA = "spans array<array<long>>"
_BUCKETED_STATE_SCHEMA = (
    f"{_STATE_SCHEMA}, lot array<struct<ip string, {_STATE_SCHEMA}>>"
)
_PREAGGREGATED_SCHEMA = (
    "ip string, first_start long, last_start long, start long, end long, clicks long, views long, "
    "categories array<int>, seen long"
)
_OUTPUT_SCHEMA = (
    "ip string, window_start long, span_start long, span_end long, clicks long, views long, n_categories long, "
    "opened boolean, touched boolean, closed boolean"
)
_OUTPUT_COLUMNS = pd.Index([column.split()[0] for column in _OUTPUT_SCHEMA.split(",")])


@dataclass
class Span:
    """Totals from ``start`` to ``end``, in microseconds, for a range of windows. A session is a single-window span.

    The flags record whether the current batch opened, updated or closed it.
    """

    start: int
    end: int
    first_start: int
    last_start: int
    clicks: int
    views: int
    opened: bool
    touched: bool
    categories: set[int]
    closed: bool = False

    @classmethod
    def from_numbers(cls, values: Sequence[int]) -> Span:
        """Deserialize a span from the integer list used in the shuffle and the state store."""
        return cls(*values[: len(_SPAN_FIELDS)], set(values[len(_SPAN_FIELDS) :]))

    def as_stored(self) -> list[int]:
        """Serialize the span for the state store, with ``opened`` cleared for the next batch."""
        bounds = self.start, self.end, self.first_start, self.last_start
        return [
            *bounds,
            self.clicks,
            self.views,
            0,
            int(self.touched),
            *self.categories,
        ]

    def as_report(self) -> tuple:
        """Return the values of an output row, excluding the leading IP."""
        flags = bool(self.opened), bool(self.touched), self.closed
        return (
            self.first_start,
            self.start,
            self.end,
            self.clicks,
            self.views,
            len(self.categories),
            *flags,
        )

    def in_window(self, window_start: int) -> Span:
        """Return a new session for the given window that contains only this span."""
        totals = (
            self.clicks,
            self.views,
            self.opened,
            self.touched,
            set(self.categories),
        )
        return Span(self.start, self.end, window_start, window_start, *totals)

    def absorb(self, other: Span) -> None:
        """Merge another span's time range, totals and flags into this one."""
        self.start, self.end = min(self.start, other.start), max(self.end, other.end)
        self.clicks += other.clicks
        self.views += other.views
        self.categories |= other.categories
        self.opened &= other.opened
        self.touched |= other.touched


@dataclass(frozen=True)
class Backlog:
    """State layout for time blocks that start ``before`` an epoch second: each hashes IPs into ``lots`` state rows.

    These blocks are bulk-loaded and rarely updated. Live traffic falls into later blocks, which are keyed by IP.
    """

    before: int
    lots: int

    @classmethod
    def of_checkpoint(cls, spark: SparkSession, checkpoint: str) -> Backlog | None:
        """Load or create the backlog layout, which covers the blocks that ended before the stream first started.

        The layout determines the state keys, so it is persisted in the checkpoint and never changes.
        Returns None for a stream that has already run without this metadata.
        """
        folders = FolderManager(spark, checkpoint)
        if not folders.has("stream"):
            backlog = cls(
                int(datetime.now(UTC).timestamp()) // _BLOCK_SECONDS * _BLOCK_SECONDS,
                _get_bucket_count(spark),
            )
            folders.publish("backlog", spark.range(0), note=lambda _: asdict(backlog))
        return cls(**folders.note("backlog")) if folders.has("backlog") else None


def _get_bucket_count(spark: SparkSession) -> int:
    return _BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _group_spans_by_ip(pdfs: Iterator[pd.DataFrame]) -> dict[str, list]:
    """Group a bucket's incoming serialized spans by IP."""
    spans_by_ip = defaultdict(list)
    for pdf in pdfs:
        for ip, values in zip(pdf["address"], pdf["span"]):
            spans_by_ip[ip].append(values)
    return spans_by_ip


def _preaggregate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each chunk of rows into one span per IP, pane and time ``cell``, with its latest time as ``seen``."""

    def aggregate_chunk(rows: pa.Table) -> list[pa.RecordBatch]:
        aggs = [
            ("time", "min"),
            ("time", "max"),
            ("clicks", "sum"),
            ("views", "sum"),
            ("category_id", "distinct"),
        ]
        aggregated = rows.group_by(
            ["cell", "ip", "first_start", "last_start"], use_threads=False
        ).aggregate(aggs)
        max_time = pa.repeat(pc.max(rows["time"]), len(aggregated))
        return (
            aggregated.drop_columns("cell").append_column("seen", max_time).to_batches()
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_PREAGGREGATION:
            yield from aggregate_chunk(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield from aggregate_chunk(pa.Table.from_batches(buffer))


def _assign_visit_ids(spans: pa.Table) -> np.ndarray:
    """Return a visit ID for each span.

    A *visit* is a chain of overlapping window ranges for one IP. A session never crosses visits.
    """
    ip_codes = pc.dictionary_encode(
        spans["ip"].combine_chunks(), null_encoding="encode"
    ).indices.to_numpy()
    first, last = (
        spans[name].fill_null(0).to_numpy() for name in ("first_start", "last_start")
    )
    by_first = np.lexsort((first, ip_codes))
    by_last = np.lexsort((last, ip_codes))
    is_new_visit = (np.diff(ip_codes[by_first]) != 0) | (
        first[by_first[1:]] > last[by_last[:-1]]
    )
    visit_ids = np.zeros(len(spans), np.int64)
    visit_ids[by_first[1:]] = is_new_visit.cumsum()
    return visit_ids


def _with_timestamps(df: DataFrame) -> DataFrame:
    timestamp_cols = {
        name: timestamp_micros(name) for name in ("span_start", "span_end")
    }
    return df.withColumns(
        {"window_start": timestamp_seconds("window_start"), **timestamp_cols}
    )


@dataclass(frozen=True)
class Sessionizer:
    """Groups rows into sessions per IP and window, splitting on inactivity longer than ``gap_seconds``.

    A session closes when the latest timestamp across all rows exceeds its end by more than the gap. Late rows are
    never dropped: they join an open session or start a new one. Each batch emits the sessions that it updates or
    closes, filtered by ``of_interest``. With ``stepwise``, a session is emitted as touched once per distinct timestamp,
    with its running totals, as soon as a later timestamp shows that no more rows will arrive for that one.

    ``may_matter`` is an optional pre-filter used only as an optimization. It takes arrays of click, view and category
    counts and returns whether any subset of the activity behind those totals could satisfy ``of_interest``.
    """

    gap_seconds: int
    of_interest: Callable[[Span], bool]
    slide: int = 1
    stepwise: bool = False
    backlog: Backlog | None = None
    may_matter: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] | None = None

    def mark_settled(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Flag visits that neither have nor need state as ``settled``. The input must be partitioned by IP."""
        buffer = []
        is_first_batch = (
            TaskContext.get().getLocalProperty("streaming.sql.batchId") == "0"
        )
        for batch in batches:
            buffer.append(batch)
            if not is_first_batch or sum(map(len, buffer)) > _SPANS_PER_TASK:
                yield from (
                    chunk.append_column("settled", pa.repeat(False, len(chunk)))
                    for chunk in chain(buffer, batches)
                )
                return
        if buffer:
            spans = pa.Table.from_batches(buffer)
            max_time = pc.max(spans["seen"])
            visit_ids = _assign_visit_ids(spans)
            open_cutoff = max(
                max_time.as_py() - self.gap_seconds * MICROS_PER_SECOND,
                MIN_TIMESTAMP_MICROS,
            )
            is_settled = pa.array(
                ~np.isin(visit_ids, visit_ids[spans["end"].to_numpy() >= open_cutoff])
            )
            timestamped = spans.drop_columns("seen").append_column(
                "seen", pa.repeat(max_time, len(spans))
            )
            marked = timestamped.append_column("settled", is_settled)
            yield from (
                self._worth_merging(marked, visit_ids) if self.may_matter else marked
            ).to_batches()

    def _worth_merging(self, spans: pa.Table, visit_ids: np.ndarray) -> pa.Table:
        """Drop settled visits that fail ``may_matter``. Session totals for the remaining visits are unaffected."""
        categories = spans["categories"].combine_chunks()
        exploded = pa.table(
            {
                "visit": visit_ids[categories.value_parent_indices()],
                "category": categories.flatten(),
            }
        )
        category_visit_ids = (
            exploded.group_by(["visit", "category"], use_threads=False)
            .aggregate([])["visit"]
            .to_numpy()
        )
        clicks, views = (
            np.bincount(visit_ids, spans[name].fill_null(0).to_numpy())
            for name in ("clicks", "views")
        )
        is_candidate = self.may_matter(
            clicks, views, np.bincount(category_visit_ids, minlength=len(clicks))
        )
        return spans.filter(is_candidate[visit_ids] | ~spans["settled"].to_numpy())

    def _gather(
        self, serialized_spans: Iterable[Sequence[int]], now: int
    ) -> tuple[list[Span], int]:
        """Merge partial spans from all tasks into one per pane and cell. Return them with the latest time seen."""
        spans: dict[tuple[int, int], Span] = {}
        cell_micros = 1 if self.stepwise else self.gap_seconds * MICROS_PER_SECOND
        for values in serialized_spans:
            max_time, *values = np.asarray(values).tolist()
            span = Span.from_numbers(values)
            now = max(now, max_time)
            if (
                existing := spans.setdefault(
                    (span.start // cell_micros, span.last_start), span
                )
            ) is not span:
                existing.absorb(span)
        return list(spans.values()), now

    def _merge(
        self, spans: list[Span], block_start: int, emit: Callable[[Span], None]
    ) -> list[Span]:
        sessions = []
        latest_by_window = {}
        gap = self.gap_seconds * MICROS_PER_SECOND
        for span in sorted(spans, key=attrgetter("start")):
            first_window = max(
                span.first_start,
                block_start + (span.first_start - block_start) % self.slide,
            )
            for window_start in range(
                first_window,
                min(span.last_start + 1, block_start + _BLOCK_SECONDS),
                self.slide,
            ):
                session = latest_by_window.get(window_start)
                if session is None or span.start - session.end > gap:
                    latest_by_window[window_start] = span.in_window(window_start)
                    sessions.append(latest_by_window[window_start])
                    continue
                if self.stepwise and session.touched and span.start > session.end:
                    emit(session)
                session.absorb(span)
        return sessions

    def _judge(
        self, ip: str, spans: list[Span], now: int, block_start: int
    ) -> tuple[list[tuple], list[Span]]:
        """Sessionize an IP's spans and return its output rows and the sessions that remain open."""
        gap = self.gap_seconds * MICROS_PER_SECOND
        output_rows, open_sessions = [], []

        def emit(session: Span) -> None:
            if self.of_interest(session):
                output_rows.append((ip, *session.as_report()))

        for session in self._merge(spans, block_start, emit):
            session.closed = session.end + gap < now
            if (
                session.closed
                or session.touched
                and not (self.stepwise and session.end >= now)
            ):
                emit(session)
                session.touched = False
            if not session.closed:
                open_sessions.append(session)
        return output_rows, open_sessions

    def _settle(
        self, pdfs: Iterator[pd.DataFrame], block_start: int
    ) -> Iterator[pd.DataFrame]:
        """Yield the output rows for a bucket of settled visits, without using state."""
        spans_by_ip = _group_spans_by_ip(pdfs)
        if output_rows := [
            row
            for ip in spans_by_ip
            for row in self._judge(
                ip, *self._gather(spans_by_ip[ip], MIN_TIMESTAMP_MICROS), block_start
            )[0]
        ]:
            yield pd.DataFrame(output_rows, columns=_OUTPUT_COLUMNS)

    def advance(
        self, key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """State function that merges new spans into the stored ones, emits the changes and sets the next timeout."""
        marker = int(key[1]) % _BLOCK_SECONDS
        gap = self.gap_seconds * MICROS_PER_SECOND
        block_start = int(key[1]) - marker
        is_backlog = marker == _BACKLOG_MARKER
        if marker == _BUCKET_MARKER:
            yield from self._settle(pdfs, block_start)
            return
        if is_backlog:
            stored = dict(state.get[1]) if state.exists else {}
            incoming = _group_spans_by_ip(pdfs)
        else:
            stored = {key[0]: state.get[0]} if state.exists else {}
            incoming = {key[0]: chain.from_iterable(pdf["span"] for pdf in pdfs)}

        output_rows, open_by_ip, timeouts = [], {}, []
        for ip in stored | incoming:
            new_spans, now = self._gather(
                incoming.get(ip, ()), state.getCurrentWatermarkMs() * _MICROS_PER_MILLI
            )
            changes, open_sessions = self._judge(
                ip,
                [*map(Span.from_numbers, stored.get(ip, ())), *new_spans],
                now,
                block_start,
            )
            output_rows += changes
            if open_sessions:
                open_by_ip[ip] = [session.as_stored() for session in open_sessions]
                timeouts.append(
                    min(
                        session.end if session.touched else session.end + gap
                        for session in open_sessions
                    )
                )
        if open_by_ip:
            spans, bucket = (
                (None, list(open_by_ip.items()))
                if is_backlog
                else (open_by_ip[key[0]], None)
            )
            state.update((spans, bucket) if self.backlog else (spans,))
            state.setTimeoutTimestamp(max(min(timeouts) // _MICROS_PER_MILLI, 1))
        else:
            state.remove()
        if output_rows:
            yield pd.DataFrame(output_rows, columns=_OUTPUT_COLUMNS)


def _build_keyed_spans(
    sessionizer: Sessionizer, df: DataFrame, time_col: Column | str
) -> DataFrame:
    micros = unix_micros(time_col)
    first = col("first_start")
    last = col("last_start")
    numeric_cols = ("first_start", "last_start", "clicks", "views")
    defaults = {
        **dict.fromkeys(numeric_cols, lit(0).cast("long")),
        "category_id": lit(None).cast("int"),
    }
    cell = (
        micros
        if sessionizer.stepwise
        else floor_to(micros, sessionizer.gap_seconds * MICROS_PER_SECOND)
    )
    blocks = sequence(
        floor_to(first, _BLOCK_SECONDS),
        floor_to(last, _BLOCK_SECONDS),
        lit(_BLOCK_SECONDS),
    )
    now = col("seen")
    # Spark drops rows behind the watermark. To keep late data, a copy of each span with a null block advances the
    # watermark and is then filtered out. The remaining copies have a null event time, so they are never late.
    spans = (
        df.withColumns(
            {name: value for name, value in defaults.items() if name not in df.columns}
        )
        .select("ip", *defaults, micros.alias("time"), cell.alias("cell"))
        .dropna(subset="time")
        .mapInArrow(_preaggregate_spans, _PREAGGREGATED_SCHEMA)
        .repartition("ip")
        .mapInArrow(
            sessionizer.mark_settled, f"{_PREAGGREGATED_SCHEMA}, settled boolean"
        )
        .withColumn(
            "block",
            explode_outer(when(isnotnull("ip"), array_append(blocks, lit(None)))),
        )
        .withColumns(
            {"clock": when(isnull("block"), timestamp_micros(now)), "now": now}
        )
        .withWatermark("clock", "0 seconds")
        .where(isnull("clock"))
        .withColumns({"opened": lit(1), "touched": lit(1)})
    )
    # Timeouts need the watermark column. Cast it to timestamp_ntz, since time zone conversion would take half of
    # the processing time per IP.
    watermark_col = (
        col("clock")
        .cast("timestamp_ntz")
        .alias("clock", metadata=spans.schema["clock"].metadata)
    )

    def hash_to_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("ip"), lit(num_buckets)).cast("string")

    group_key = when(col("settled"), hash_to_bucket(_get_bucket_count(df.sparkSession)))
    marker = when(col("settled"), _BUCKET_MARKER)
    if backlog := sessionizer.backlog:
        is_backlog = col("block") < backlog.before
        group_key = group_key.when(is_backlog, hash_to_bucket(backlog.lots))
        marker = marker.when(is_backlog, _BACKLOG_MARKER)
    return spans.select(
        group_key.otherwise(col("ip")).alias("ip"),
        (col("block") + marker.otherwise(0)).alias("block"),
        col("ip").alias("address"),
        watermark_col,
        concat(array("now", *_SPAN_FIELDS), "categories").alias("span"),
    )


def _read_open_sessions(state: DataFrame) -> DataFrame:
    """Convert the sessions in the state store to output rows, marked as closed."""
    span = col("span")
    start, end, window_start, _, clicks, views, opened, touched = (
        span[i] for i in range(len(_SPAN_FIELDS))
    )
    values = (
        window_start,
        start,
        end,
        clicks,
        views,
        size(span) - len(_SPAN_FIELDS),
        opened == 1,
        touched == 1,
        lit(True),
    )
    stored_df = state.select("key.ip", "value.groupState.*")
    if "lot" in stored_df.columns:
        stored_df = stored_df.select(
            inline(coalesce("lot", array(struct("ip", "spans"))))
        )
    spans = stored_df.select("ip", explode("spans").alias("span"))
    return _with_timestamps(
        spans.select(
            inline(array(struct("ip", *values).cast(f"struct<{_OUTPUT_SCHEMA}>")))
        )
    )


def session_job(
    sessionizer: Sessionizer,
    df: DataFrame,
    time_col: Column | str,
    checkpoint: str,
    on_step: Callable[[DataFrame, MicroBatch], object],
) -> StreamJob:
    """Build a job that passes a stream's sessions to ``on_step``. The final step flushes open sessions as closed.

    ``df`` must have an ``ip`` column; rows where it is null only advance the watermark. Optional columns are
    ``clicks``, ``views``, ``category_id`` and a pane (``first_start``, ``last_start``) of windows ``slide`` apart.
    """
    grouped = _build_keyed_spans(sessionizer, df, time_col).groupBy("ip", "block")
    state_schema = _BUCKETED_STATE_SCHEMA if sessionizer.backlog else _STATE_SCHEMA
    timeout = GroupStateTimeout.EventTimeTimeout
    sessions = grouped.applyInPandasWithState(
        sessionizer.advance, _OUTPUT_SCHEMA, state_schema, "update", timeout
    )
    large_state = sessionizer.backlog is not None
    return StreamJob(
        _with_timestamps(sessions),
        checkpoint,
        on_step,
        "update",
        _read_open_sessions,
        large_state,
    )
