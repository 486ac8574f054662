"""The minute-state detector: running totals per IP and window, evicted after an idle timeout.

Time is measured by ``arrived_at``. Late events are never dropped: each updates its window's state, or starts a
new one if the old one has timed out. Each state is therefore an arrival-time session, keyed by IP and window.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds, when

from clickguard.functions.clock import add_seconds, time_bucket_end
from clickguard.functions.rules import Rules
from clickguard.operators.decode import action_counts, validate_records
from clickguard.settings import MINUTE_TRIGGER_SECONDS, MinuteDetection
from clickguard.storage.block_list import BlockStore
from clickguard.storage.tables import Sink
from clickguard.storage.workspace import cached
from clickguard.streaming.findings import Findings
from clickguard.streaming.job import MicroBatch, StreamJob
from clickguard.streaming.sessions import Backlog, Sessionizer, Span, session_job

_COUNTS_SCHEMA = "clicks bigint, views bigint, n_categories bigint"
EVICTED_SCHEMA = f"ip string, window_start timestamp, opened_at timestamp, evicted_at timestamp, {_COUNTS_SCHEMA}"
UPDATE_SCHEMA = (
    f"ip string, window_start timestamp, batch_time timestamp, {_COUNTS_SCHEMA}"
)
WRITE_LOG_SCHEMA = "ip string, date_create timestamp, cause string, states bigint, expires_at timestamp"


def _prepare_arrivals(validated_df: DataFrame, detection: MinuteDetection) -> DataFrame:
    """Add pane and count columns to validated records. Rejected records get a null IP, so they only advance time."""
    is_valid = col("reason").isNull()
    pane_cols = detection.grid.pane(timestamp_seconds(when(is_valid, col("unix_time"))))
    return validated_df.withColumns(
        {
            "ip": when(is_valid, col("ip")),
            **pane_cols,
            **action_counts(col("action_type")),
        }
    )


def _make_flag_predicate(
    rules: Rules, include_closed: bool = False
) -> Callable[[Span], bool]:
    def is_flagged(state: Span) -> bool:
        return (state.touched or include_closed) and rules.is_bot(
            state.clicks, state.views, len(state.categories)
        )

    return is_flagged


def _sessions_to_states(
    sessions_df: DataFrame, detection: MinuteDetection
) -> DataFrame:
    states_df = sessions_df.withColumn(
        "evicted_at", add_seconds("span_end", detection.idle_seconds)
    )
    return states_df.withColumnsRenamed(
        {"span_start": "opened_at", "span_end": "last_arrival"}
    )


def _build_block_writes(flagged_df: DataFrame, detection: MinuteDetection) -> DataFrame:
    """Build the block writes for this micro-batch's flagged states, each with its ``cause``."""

    def select_writes(cause: str, condition: str, time_col: str) -> DataFrame:
        return flagged_df.filter(condition).select(
            "ip", col(time_col).alias("date_create"), lit(cause).alias("cause")
        )

    writes_df = select_writes("update", "touched", "last_arrival")
    if detection.rewrite_on_timeout:
        writes_df = writes_df.union(select_writes("timeout", "closed", "evicted_at"))
    return writes_df.withColumn("source_stream", lit(detection.SOURCE))


def build_minute_detector_job(
    validated_df: DataFrame,
    checkpoint: str,
    block_list: BlockStore | None,
    detection: MinuteDetection = MinuteDetection(),
    findings: Findings | None = None,
    write_log: Sink | None = None,
    backlog: Backlog | None = None,
) -> StreamJob:
    """Build the ``minute_detector`` job from the output of ``validate_records``."""

    def register_bots(sessions_df: DataFrame, batch: MicroBatch) -> None:
        with cached(
            _sessions_to_states(sessions_df, detection).filter(detection.rules.broken)
        ) as flagged_df:
            if not flagged_df.count():
                return
            writes_df = _build_block_writes(flagged_df, detection)
            if block_list:
                block_list.register(writes_df, batch.load, detection.ttl_seconds)
            if findings:
                findings.record(flagged_df.filter("touched"), batch.load)
            if write_log:
                write_log_df = writes_df.groupBy("ip", "date_create", "cause").agg(
                    count("*").alias("states")
                )
                expires_at = add_seconds("date_create", detection.ttl_seconds)
                write_log.append(
                    write_log_df.withColumn("expires_at", expires_at), batch.load
                )

    should_emit = _make_flag_predicate(detection.rules, detection.rewrite_on_timeout)
    candidate_filter = detection.rules.could_be_bots
    sessionizer = Sessionizer(
        detection.idle_seconds,
        should_emit,
        detection.grid.slide,
        backlog=backlog,
        may_matter=candidate_filter,
    )
    return session_job(
        sessionizer,
        _prepare_arrivals(validated_df, detection),
        "arrived_at",
        checkpoint,
        register_bots,
    )


def minute_detector(
    records: DataFrame,
    checkpoint: str,
    block_list: BlockStore | None,
    detection: MinuteDetection = MinuteDetection(),
    findings: Findings | None = None,
    write_log: Sink | None = None,
) -> StreamJob:
    """Merge each batch into the running states, evaluate the rules on updated states and register detected bots."""
    return build_minute_detector_job(
        validate_records(records),
        checkpoint,
        block_list,
        detection,
        findings,
        write_log,
    )


def aggregate_write_log(write_log_df: DataFrame) -> DataFrame:
    """Sum a write log's state counts across batches into one row per IP, time and cause."""
    totals_df = write_log_df.groupBy("ip", "date_create", "cause", "expires_at").agg(
        F.sum("states").alias("states")
    )
    return totals_df.select(*write_log_df.columns)


def emit_evicted_states(
    records: DataFrame,
    checkpoint: str,
    sink: Sink,
    detection: MinuteDetection = MinuteDetection(),
) -> StreamJob:
    """Append the final totals of every state, flagged or not, when it is evicted."""

    def write_batch(sessions_df: DataFrame, batch: MicroBatch) -> None:
        sink.append(_sessions_to_states(sessions_df, detection), batch.load)

    sessionizer = Sessionizer(
        detection.idle_seconds, attrgetter("closed"), detection.grid.slide
    )
    return session_job(
        sessionizer,
        _prepare_arrivals(validate_records(records), detection),
        "arrived_at",
        checkpoint,
        write_batch,
    )


def emit_running_updates(
    records: DataFrame,
    checkpoint: str,
    sink: Sink,
    detection: MinuteDetection = MinuteDetection(),
    interval_seconds: int = MINUTE_TRIGGER_SECONDS,
) -> StreamJob:
    """Append each flagged state's running totals for every ``interval_seconds`` time bucket that updates it.

    A bucket is evaluated only once a later one has started, so the output is the same live and on a backlog.
    """

    def write_batch(sessions_df: DataFrame, batch: MicroBatch) -> None:
        updates_df = sessions_df.filter(col("touched") & detection.rules.broken)
        sink.append(updates_df.withColumnRenamed("span_end", "batch_time"), batch.load)

    sessionizer = Sessionizer(
        detection.idle_seconds,
        _make_flag_predicate(detection.rules),
        detection.grid.slide,
        stepwise=True,
    )
    bucket_end = time_bucket_end("arrived_at", interval_seconds)
    return session_job(
        sessionizer,
        _prepare_arrivals(validate_records(records), detection),
        bucket_end,
        checkpoint,
        write_batch,
    )
