"""Streaming ingestion: file relay, quarantine of invalid records and event deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from clickguard.functions.clock import (
    MIN_TIMESTAMP_MICROS,
    MICROS_PER_SECOND,
    timestamp_literal,
    collect_epoch_micros,
)
from clickguard.operators.decode import COPY_KEY, validate_records, to_events
from clickguard.settings import LATENESS_SECONDS
from clickguard.sources.files import to_raw_lines
from clickguard.storage.tables import RollingTable, Sink
from clickguard.storage.workspace import cached
from clickguard.streaming.job import MicroBatch, StreamJob

_OFFSET_SCHEMA = "partition_id bigint, record_offset bigint"
ACCEPTED_SCHEMA = f"{_OFFSET_SCHEMA}, arrived_at timestamp, event_time timestamp, category_id int, ip string, action_type string"
REJECTED_SCHEMA = f"{_OFFSET_SCHEMA}, value binary, reason string"
_DEDUP_KEY_SCHEMA = "partner string, ip string, event_time timestamp, category_id int, action_type string"
DEDUPLICATED_EVENT_SCHEMA = f"{_DEDUP_KEY_SCHEMA}, msg_id bigint"


def relay(lines_df: DataFrame, checkpoint: str, topic: Sink) -> StreamJob:
    """Publish each line from ``stream_lines`` as one record, unparsed and unchanged."""

    def publish_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        topic.append(
            to_raw_lines(batch_df).select("file_name", col("line").alias("value")),
            batch.load,
        )

    return StreamJob(lines_df, checkpoint, publish_batch)


def quarantine(
    records_df: DataFrame, checkpoint: str, accepted_sink: Sink, rejected_sink: Sink
) -> StreamJob:
    """Route each record to exactly one sink: valid ones as events, invalid ones unchanged with a rejection reason."""

    def route_records(validated_df: DataFrame, batch: MicroBatch) -> None:
        with cached(validated_df):
            accepted_sink.append(to_events(validated_df), batch.load)
            rejected_sink.append(
                validated_df.filter(col("reason").isNotNull()), batch.load
            )

    # Only rejected records need their raw value, so null it out for the rest to avoid caching it.
    validated_df = validate_records(records_df).withColumn(
        "value", when(isnotnull("reason"), col("value"))
    )
    return StreamJob(validated_df, checkpoint, route_records)


def deduplicate_events(
    events_df: DataFrame,
    checkpoint: str,
    sink: Sink,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamJob:
    """Deduplicate events within the allowed lateness. Older keys are evicted from state and late events are dropped.

    Spark's state store would hold every event of a backlog, only to evict nearly all in the next batch. Instead, each
    batch is deduplicated with map-side aggregation and stores only keys within the lateness of its max event time.
    """
    seen_keys_table = RollingTable(
        events_df.sparkSession, f"{checkpoint}/passed", _DEDUP_KEY_SCHEMA
    )
    lateness_micros = lateness_seconds * MICROS_PER_SECOND
    event_time = col("event_time")

    def deduplicate_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        max_time_by_load = seen_keys_table.newest("event_time", without=batch.load)
        watermark = (
            max(max_time_by_load.values(), default=MIN_TIMESTAMP_MICROS)
            - lateness_micros
        )
        deduped_df = (
            batch_df.filter(event_time > timestamp_literal(watermark))
            .groupBy(*COPY_KEY)
            .agg(F.min("msg_id").alias("msg_id"))
        )
        if recent_loads := [
            load for load, max_time in max_time_by_load.items() if max_time > watermark
        ]:
            seen_df = seen_keys_table.read_loads(recent_loads)
            deduped_df = deduped_df.join(
                seen_df,
                [deduped_df[key].eqNullSafe(seen_df[key]) for key in COPY_KEY],
                "anti",
            )
        sink.append(deduped_df, batch.load)
        (batch_max_time,) = collect_epoch_micros(batch_df, F.max(event_time))
        seen_keys_table.append(
            deduped_df.filter(
                event_time > timestamp_literal(batch_max_time - lateness_micros)
            ),
            batch.load,
        )
        seen_keys_table.keep_only([*recent_loads, batch.load])

    return StreamJob(
        events_df.select(*COPY_KEY, "msg_id"), checkpoint, deduplicate_batch
    )
