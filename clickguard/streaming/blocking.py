"""Streaming consumers of block writes: a change feed for firewalls and block list enforcement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from clickguard.functions.clock import (
    SECONDS_PER_HOUR,
    MIN_TIMESTAMP_MICROS,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    timestamp_literal,
    floor_time,
    collect_epoch_micros,
    add_seconds,
)
from clickguard.jobs.blocking import with_blocked_flag
from clickguard.operators.activity import sum_aggs
from clickguard.operators.decode import CLICK
from clickguard.storage.block_list import TTL_SECONDS
from clickguard.storage.tables import RollingTable, Sink
from clickguard.streaming.job import MicroBatch, StreamJob
from clickguard.streaming.sessions import Sessionizer, session_job

NOTICE_SCHEMA = "ip string, notice_at timestamp, notice string"
ENFORCEMENT_SCHEMA = "partner string, minute_start timestamp, admitted bigint, blocked bigint, blocked_clicks bigint"


def change_feed(
    writes_df: DataFrame,
    checkpoint: str,
    notice_sink: Sink,
    ttl_seconds: int = TTL_SECONDS,
) -> StreamJob:
    """Emit one notice when an IP is blocked and one when its TTL expires, using ``date_create`` as event time.

    A write exactly at the expiry time renews the block, so a release is emitted only once event time has passed
    the expiry, or has reached it when the input ends.
    """
    expires_at = add_seconds("span_end", ttl_seconds)

    def emit_notices(sessions_df: DataFrame, batch: MicroBatch) -> None:
        is_expired = (
            expires_at
            <= timestamp_literal(*collect_epoch_micros(sessions_df, F.max("span_end")))
            if batch.final
            else col("closed")
        )
        notice_times = {
            "block": when(col("opened"), col("span_start")),
            "release": when(is_expired, expires_at),
        }
        notices_df = sessions_df.withColumns(notice_times).unpivot(
            "ip", list(notice_times), "notice", "notice_at"
        )
        notice_sink.append(notices_df.dropna(), batch.load)

    sessionizer = Sessionizer(
        ttl_seconds, lambda session: session.opened or session.closed
    )
    return session_job(
        sessionizer,
        writes_df.select("ip", "date_create"),
        "date_create",
        checkpoint,
        emit_notices,
    )


def enforcement(
    messages_df: DataFrame,
    writes_df: DataFrame,
    checkpoint: str,
    counts_sink: Sink,
    ttl_seconds: int = TTL_SECONDS,
    max_lag_seconds: int = SECONDS_PER_HOUR,
) -> StreamJob:
    """Count admitted and blocked messages per partner and minute; ``enforcement_totals`` sums the per-batch deltas.

    Each message is counted immediately against the known writes. If a late write covers it, a correction row moves
    it from admitted to blocked. Writes may therefore lead by any amount, and lag by one full batch of messages plus
    ``max_lag_seconds``. Older messages are evicted from state, along with the writes that have expired.

    Uses a lookup because Spark's stream-stream join would pair every message from a hot IP with each of its writes.
    """
    messages_df = messages_df.select(
        "msg_id", "partner", "ip", "action_type", "arrived_at"
    )
    writes_df = writes_df.select("ip", "date_create")
    messages_table = RollingTable(
        messages_df.sparkSession, f"{checkpoint}/messages", messages_df.schema.toDDL()
    )
    writes_table = RollingTable(
        messages_df.sparkSession, f"{checkpoint}/writes", writes_df.schema.toDDL()
    )
    arrived_at = col("arrived_at")
    created_at = col("date_create")
    is_blocked = col("blocked")
    max_lag_micros = max_lag_seconds * MICROS_PER_SECOND

    def count_messages(batch_df: DataFrame, batch: MicroBatch) -> None:
        arrival_times = messages_table.newest("arrived_at", batch.load)
        write_times = writes_table.newest("date_create", batch.load)
        watermark = (
            max([MIN_TIMESTAMP_MICROS, *list(arrival_times.values())[:-1]])
            - max_lag_micros
        )
        active_write_loads = [
            load
            for load, max_time in write_times.items()
            if max_time + ttl_seconds * MICROS_PER_SECOND > watermark
        ]
        max_arrival_time, min_write_time, max_write_time = collect_epoch_micros(
            batch_df, F.max(arrived_at), F.min(created_at), F.max(created_at)
        )

        new_messages_df = batch_df.filter(arrived_at.isNotNull()).select(
            *messages_df.columns
        )
        retention_cutoff = (
            min(max_arrival_time, max([max_write_time, *write_times.values()]))
            - max_lag_micros
        )
        messages_table.append(
            new_messages_df.filter(arrived_at >= timestamp_literal(retention_cutoff)),
            batch.load,
        )
        previous_writes_df = writes_table.read_loads(active_write_loads)
        new_writes_df = writes_table.append(
            batch_df.filter(created_at.isNotNull()), batch.load
        )
        classified_df = with_blocked_flag(
            new_messages_df, previous_writes_df.union(new_writes_df), ttl_seconds
        )
        deltas_df = classified_df.withColumn("admitted", (~is_blocked).cast("int"))

        recheck_from = max(watermark, min_write_time)
        if min_write_time > MIN_TIMESTAMP_MICROS and (
            recheck_loads := [
                load
                for load, max_time in arrival_times.items()
                if max_time >= recheck_from
            ]
        ):
            counted_df = messages_table.read_loads(recheck_loads).filter(
                arrived_at >= timestamp_literal(recheck_from)
            )
            matched_df = (
                with_blocked_flag(counted_df, new_writes_df, ttl_seconds)
                .filter(is_blocked)
                .drop("blocked")
            )
            newly_blocked_df = with_blocked_flag(
                matched_df, previous_writes_df, ttl_seconds
            ).filter(~is_blocked)
            deltas_df = deltas_df.unionByName(
                newly_blocked_df.withColumns(
                    {"blocked": lit(True), "admitted": lit(-1)}
                )
            )

        minute_counts_df = deltas_df.groupBy(
            "partner", floor_time(arrived_at, SECONDS_PER_MINUTE).alias("minute_start")
        ).agg(
            *sum_aggs("admitted"),
            count_if(is_blocked).alias("blocked"),
            count_if(is_blocked & (col("action_type") == CLICK)).alias(
                "blocked_clicks"
            ),
        )
        counts_sink.append(minute_counts_df, batch.load)
        messages_table.keep_only(
            [
                batch.load,
                *(
                    load
                    for load, max_time in arrival_times.items()
                    if max_time >= watermark
                ),
            ]
        )
        writes_table.keep_only([batch.load, *active_write_loads])

    return StreamJob(
        messages_df.unionByName(writes_df, allowMissingColumns=True),
        checkpoint,
        count_messages,
    )


def enforcement_totals(counts_df: DataFrame) -> DataFrame:
    """Sum the deltas appended by ``enforcement`` into one row per partner and minute."""
    return counts_df.groupBy("partner", "minute_start").agg(
        *sum_aggs("admitted", "blocked", "blocked_clicks")
    )
