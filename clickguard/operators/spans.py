"""Sessionization: group each key's activity into sessions separated by more than an inactivity gap.

Rows are first pre-aggregated map-side into one span per key and gap-sized time bucket, since rows in the
same bucket are always less than a gap apart. Only those spans are sorted, so even a hot key sends just a
few rows per hour to its task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from clickguard.functions.clock import MICROS_PER_SECOND, floor_time, micros_between


def to_spans(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int, *aggs: Column
) -> DataFrame:
    """Aggregate rows into inclusive spans (``span_start``, ``span_end``) with no internal gap above ``gap_seconds``."""
    buckets = df.groupBy(*keys, floor_time(time_col, gap_seconds).alias("_cell"))
    return buckets.agg(
        F.min(time_col).alias("span_start"), F.max(time_col).alias("span_end"), *aggs
    ).drop("_cell")


def with_session(spans: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Add ``session``, a 1-based session number per key. A gap of exactly ``gap_seconds`` continues the session."""
    window = Window.partitionBy(*keys).orderBy("span_start")
    previous_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = when(
        micros_between(previous_end, "span_start") <= gap_seconds * MICROS_PER_SECOND, 0
    ).otherwise(1)
    return (
        spans.withColumn("_opens", is_start)
        .withColumn("session", F.sum("_opens").over(window))
        .drop("_opens")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, *aggs: Column
) -> DataFrame:
    """Merge spans into one row per key and ``session``, with the session bounds and the given aggregates."""
    sessions = with_session(spans, keys, gap_seconds).groupBy(*keys, "session")
    return sessions.agg(
        F.min("span_start").alias("span_start"),
        F.max("span_end").alias("span_end"),
        *aggs,
    )
