"""Monitor a running detector's throughput and latency against the service targets."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from clickguard.functions.clock import MICROS_PER_SECOND, SECONDS_PER_MINUTE
from clickguard.jobs.lateness import LATENCY_TARGET_SECONDS
from clickguard.jobs.traffic import TARGET_EVENTS_PER_MINUTE
from clickguard.operators.decode import REASONS
from clickguard.streaming.rejects import ALERT_RATE_DENOMINATOR, reject_counts

_OBSERVATION_NAME = "arrivals"

HEALTH_SCHEMA = (
    "batch_id bigint, records bigint, batch_seconds double, events_per_minute double, delay_seconds double, "
    "meets_rate boolean, meets_latency boolean, missing_field bigint, malformed bigint, unrecognized_action bigint, "
    "bad_time bigint, future_time bigint, alert boolean"
)


class BatchHealth(NamedTuple):
    """Health metrics for one micro-batch.

    The delay runs from the arrival of the oldest record until the batch's detected bots are written.
    The rate is based on processing time, so a small batch understates the detector's capacity.
    Rejected records are counted by reason, and ``alert`` is set if the reject rate exceeds the threshold.
    """

    batch_id: int
    records: int
    batch_seconds: float
    events_per_minute: float
    delay_seconds: float
    meets_rate: bool
    meets_latency: bool
    missing_field: int
    malformed: int
    unrecognized_action: int
    bad_time: int
    future_time: int
    alert: bool


def with_observed_metrics(validated_df: DataFrame) -> DataFrame:
    """Observe each batch's record count, reject counts and earliest arrival time without an extra pass."""
    return validated_df.observe(
        _OBSERVATION_NAME,
        *reject_counts(),
        unix_micros(F.min("arrived_at")).alias("oldest"),
    )


def assess_batch_health(
    progress: StreamingQueryProgress, since: datetime
) -> BatchHealth | None:
    """Return a batch's health metrics, or None if it was empty. The delay excludes any time before ``since``."""
    metrics = progress.observedMetrics.get(_OBSERVATION_NAME)
    if not metrics or not metrics["records"]:
        return None
    batch_seconds = max(progress.batchDuration, 1) / 1000
    finished_at = datetime.fromisoformat(progress.timestamp).timestamp() + batch_seconds
    delay = finished_at - max(metrics["oldest"] / MICROS_PER_SECOND, since.timestamp())
    rate = metrics["records"] / batch_seconds * SECONDS_PER_MINUTE
    targets_met = rate >= TARGET_EVENTS_PER_MINUTE, delay <= LATENCY_TARGET_SECONDS
    rejected = [metrics[reason] for reason in REASONS]
    alert = ALERT_RATE_DENOMINATOR * sum(rejected) > metrics["records"]
    return BatchHealth(
        progress.batchId,
        metrics["records"],
        batch_seconds,
        rate,
        delay,
        *targets_met,
        *rejected,
        alert,
    )


def monitor_query(
    query: StreamingQuery, poll_seconds: int = 5
) -> Iterator[BatchHealth]:
    """Yield the health of each non-empty batch until the query terminates. Raises if the query fails.

    The query must be instrumented with ``with_observed_metrics``.
    """
    since = datetime.now(UTC)
    last_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(poll_seconds)
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and (
                health := assess_batch_health(progress, since)
            ):
                last_batch_id = health.batch_id
                yield health
