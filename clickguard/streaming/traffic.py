"""Streaming traffic analytics: click rates, visits, heavy-hitter IPs and partner inactivity alerts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lead,
    lit,
    max_by,
    size,
)
from pyspark.sql.types import StructType

from clickguard.functions.clock import (
    SECONDS_PER_HOUR,
    MIN_TIMESTAMP_MICROS,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    timestamp_literal,
    floor_time,
    collect_epoch_micros,
    seconds_between,
)
from clickguard.functions.rules import Rules
from clickguard.jobs.traffic import VISIT_GAP_SECONDS, pair_consecutive_events
from clickguard.operators.activity import (
    count_aggs,
    max_aggs,
    merge_count_aggs,
    with_category_count,
)
from clickguard.operators.spans import merge_spans, to_spans
from clickguard.settings import LATENESS_SECONDS
from clickguard.storage.tables import KeyedTable, Load, RollingTable, Sink
from clickguard.storage.workspace import materialize
from clickguard.streaming.job import MicroBatch, StreamJob

VISIT_SCHEMA = (
    "ip string, session_start timestamp, session_end timestamp, "
    "clicks bigint, views bigint, n_categories bigint, flagged boolean"
)
_OPEN_VISIT_SCHEMA = "ip string, span_start timestamp, span_end timestamp, clicks bigint, views bigint, categories array<int>"


class ClickRates:
    """A queryable table of per-IP click rates and category transitions over a period ending at the latest event.

    Every rate changes as time advances, so each batch only appends its events and rates are computed on read.
    """

    _SCHEMA = "msg_id bigint, ip string, event_time timestamp, category_id int, clicks bigint, views bigint"

    def __init__(
        self, spark: SparkSession, path: str, period_minutes: int = 10
    ) -> None:
        self._checkpoint = f"{path}/checkpoint"
        self._period_minutes = period_minutes
        self._period = period_minutes * SECONDS_PER_MINUTE * MICROS_PER_SECOND
        self._events = RollingTable(spark, f"{path}/events", self._SCHEMA)

    def _last(self, lookback_micros: int) -> tuple[int, list[Load]]:
        """Return the start of the lookback period ending at the latest event, and the loads that overlap it."""
        max_time_by_load = self._events.newest("event_time")
        cutoff = (
            max(max_time_by_load.values(), default=MIN_TIMESTAMP_MICROS)
            - lookback_micros
        )
        return cutoff, [
            load for load in max_time_by_load if max_time_by_load[load] > cutoff
        ]

    def job(self, events: DataFrame) -> StreamJob:
        """Build the streaming job that appends new events and evicts expired ones."""

        def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
            (max_time,) = collect_epoch_micros(batch_df, F.max("event_time"))
            self._events.append(
                batch_df.filter(
                    col("event_time") > timestamp_literal(max_time - self._period)
                ),
                micro_batch.load,
            )
            # Retain an extra period for in-flight reads.
            self._events.keep_only(self._last(2 * self._period)[1])

        return StreamJob(
            events.to(StructType.fromDDL(self._SCHEMA)), self._checkpoint, process_batch
        )

    def read(self) -> DataFrame:
        """Return one row per IP with an event in the period."""
        cutoff, loads = self._last(self._period)
        recent_events = self._events.read_loads(loads).filter(
            col("event_time") > timestamp_literal(cutoff)
        )
        transitions = (
            pair_consecutive_events(recent_events)
            .groupBy("ip")
            .agg(
                count_if(col("category_id") != col("previous_category_id")).alias(
                    "transitions"
                )
            )
        )
        counts = with_category_count(
            recent_events.groupBy("ip").agg(*count_aggs())
        ).drop("categories")
        rates = counts.join(transitions, "ip", "left").fillna(0)
        return rates.withColumn(
            "clicks_per_minute", col("clicks") / self._period_minutes
        )


def visits(
    events: DataFrame,
    checkpoint: str,
    sink: Sink,
    gap_seconds: int = VISIT_GAP_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
    rules: Rules = Rules(),
) -> StreamJob:
    """Build a job that sessionizes events into per-IP visits and evaluates ``rules`` on each complete visit.

    A visit is appended to ``sink`` once no event within the allowed lateness can extend it. Late events are never
    dropped: they join an open visit or start a new one. A batch stores only the visits that it updates and leaves
    open, so visits that start and end within a backlog are never written to state.
    """
    open_visits = RollingTable(
        events.sparkSession, f"{checkpoint}/open", _OPEN_VISIT_SCHEMA
    )
    timeout_micros = (gap_seconds + lateness_seconds) * MICROS_PER_SECOND
    span_end = col("span_end")
    # Each update stores a new cumulative version of a visit, so deduplicate by taking the maximum values.
    dedup_aggs = [
        *max_aggs("clicks", "views"),
        max_by("categories", size("categories")).alias("categories"),
    ]

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        max_end_by_load = open_visits.newest("span_end", without=micro_batch.load)
        prev_max_end = max(max_end_by_load.values(), default=MIN_TIMESTAMP_MICROS)
        spans = to_spans(
            batch_df, ["ip"], "event_time", gap_seconds, *count_aggs()
        ).withColumn("touched", lit(True))
        if active_loads := [
            load
            for load, max_end in max_end_by_load.items()
            if max_end >= prev_max_end - timeout_micros
        ]:
            versions = open_visits.read_loads(active_loads).filter(
                span_end >= timestamp_literal(prev_max_end - timeout_micros)
            )
            existing_df = merge_spans(versions, ["ip"], gap_seconds, *dedup_aggs).drop(
                "session"
            )
            spans = spans.unionByName(existing_df.withColumn("touched", lit(False)))
        closed_df = merge_spans(
            spans, ["ip"], gap_seconds, *merge_count_aggs(), *max_aggs("touched")
        )
        if not micro_batch.final:
            sessions = materialize(closed_df, "visits")
            (now,) = collect_epoch_micros(sessions, F.max(span_end))
            is_open = span_end >= timestamp_literal(now - timeout_micros)
            open_visits.append(
                sessions.filter(is_open & col("touched")), micro_batch.load
            )
            closed_df = sessions.filter(~is_open)
        renamed_df = closed_df.withColumnsRenamed(
            {"span_start": "session_start", "span_end": "session_end"}
        )
        sink.append(
            with_category_count(renamed_df).withColumn("flagged", rules.broken),
            micro_batch.load,
        )
        open_visits.keep_only([*active_loads, micro_batch.load])

    return StreamJob(
        events.select("ip", "event_time", "category_id", "clicks", "views"),
        checkpoint,
        process_batch,
    )


def silence_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the alert table for ``detect_silences``."""
    schema = "partner string, silent_from timestamp, resumed_at timestamp, silent_seconds double"
    return KeyedTable(spark, path, schema, ["partner", "silent_from"])


class _PartnerActivityTable(KeyedTable):
    """Activity spans per partner, split on gaps longer than the limit. A partner with N such gaps has N + 1 rows."""

    def __init__(self, spark: SparkSession, path: str, limit_seconds: int) -> None:
        super().__init__(
            spark,
            path,
            "partner string, span_start timestamp, span_end timestamp",
            ["partner"],
        )
        self._limit_seconds = limit_seconds

    def _merge(self, versions: DataFrame) -> DataFrame:
        return merge_spans(versions, self._keys, self._limit_seconds)

    def add(self, messages: DataFrame, load: Load) -> None:
        self.upsert(
            self._merge(
                to_spans(messages, self._keys, "arrived_at", self._limit_seconds)
            ),
            load,
        )


def detect_silences(
    messages: DataFrame,
    checkpoint: str,
    alerts: KeyedTable,
    limit_seconds: int = 10 * SECONDS_PER_MINUTE,
) -> StreamJob:
    """Build a job that alerts when a partner is inactive for over ``limit_seconds`` and records when it resumes."""
    activity = _PartnerActivityTable(
        messages.sparkSession, f"{checkpoint}/activity", limit_seconds
    )
    resumed_at = lead("span_start").over(
        Window.partitionBy("partner").orderBy("span_start")
    )

    def update_alerts(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        activity.add(batch_df, micro_batch.load)
        spans = activity.read()
        gaps = spans.select(
            "partner",
            col("span_end").alias("silent_from"),
            resumed_at.alias("resumed_at"),
        )
        duration = seconds_between(
            "silent_from", coalesce("resumed_at", spans.agg(F.max("span_end")).scalar())
        )
        gaps_with_duration = gaps.withColumn("silent_seconds", duration)
        alerts.replace(
            gaps_with_duration.filter(col("silent_seconds") > limit_seconds),
            micro_batch.load,
        )

    return StreamJob(
        messages.select("partner", "arrived_at"), checkpoint, update_alerts
    )


class HeavyHitters:
    """Tracks each hour's most frequent IPs using one fixed-size frequent-items sketch per hour.

    Every IP with at least ``share`` of an hour's events is reported, and none with less than half of that share.
    """

    def __init__(self, spark: SparkSession, path: str, share: float = 0.01) -> None:
        self._checkpoint = f"{path}/checkpoint"
        self._share = share
        schema = "hour_start timestamp, hour_events bigint, top array<struct<item: string, count: bigint>>"
        self._hours = KeyedTable(spark, f"{path}/hours", schema, ["hour_start"])

    def job(self, events: DataFrame) -> StreamJob:
        """Build the streaming job that maintains the sketches and upserts the top IPs for each updated hour.

        Late events are never dropped.
        """
        # A sketch tracking n items has an error of at most 3.5 / n of the total, here under a quarter of the share.
        top_k = call_function(
            "approx_top_k",
            col("ip"),
            lit(math.ceil(2 / self._share)),
            lit(math.ceil(15 / self._share)),
        )
        hour = floor_time("event_time", SECONDS_PER_HOUR).alias("hour_start")
        hourly_df = events.groupBy(hour).agg(
            count("*").alias("hour_events"), top_k.alias("top")
        )
        return StreamJob(
            hourly_df,
            self._checkpoint,
            lambda batch_df, micro_batch: self._hours.upsert(
                batch_df, micro_batch.load
            ),
            "update",
        )

    def read(self) -> DataFrame:
        """Return one row per hour and heavy-hitter IP, using a threshold midway between ``share / 2`` and ``share``."""
        items = self._hours.read().select(
            "hour_start", inline("top").alias("ip", "approx_events"), "hour_events"
        )
        return items.filter(
            col("approx_events") >= 0.75 * self._share * col("hour_events")
        )
