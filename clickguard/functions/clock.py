"""Epoch-based time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    date_part,
    hour,
    lit,
    minute,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Sentinel for an unset timestamp, in microseconds: more than a thousand years before the epoch.
MIN_TIMESTAMP_MICROS = -(2**55)

# Timestamps overflow about 290,000 years from now, so longer durations are capped at this value.
_MAX_DURATION_SECONDS = 9 * 10**12


def floor_to(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, step: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return call_function("div", floor_to(value, step), lit(step))


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned bucket of ``seconds`` that contains ``timestamp``."""
    return timestamp_seconds(floor_to(unix_seconds(timestamp), seconds))


def time_bucket_end(timestamp: Column | str, seconds: int) -> Column:
    """Return the exclusive end of the epoch-aligned bucket of ``seconds`` that contains ``timestamp``."""
    return timestamp_seconds(floor_to(unix_seconds(timestamp), seconds) + seconds)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to ``timestamp``. Unlike a day interval, this ignores daylight saving time."""
    return timestamp_micros(
        unix_micros(timestamp) + min(seconds, _MAX_DURATION_SECONDS) * MICROS_PER_SECOND
    )


def timestamp_literal(micros: int) -> Column:
    """Build a timestamp literal from epoch microseconds."""
    return timestamp_micros(lit(micros))


def collect_epoch_micros(df: DataFrame, *aggs: Column) -> list[int]:
    """Collect timestamp aggregates, such as a max, as epoch microseconds. Nulls become ``MIN_TIMESTAMP_MICROS``."""
    return list(
        df.agg(
            *[coalesce(unix_micros(agg), lit(MIN_TIMESTAMP_MICROS)) for agg in aggs]
        ).first()
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference between two timestamps in microseconds, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference between two timestamps in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(floor_div(unix_seconds(timestamp), SECONDS_PER_HOUR), lit(24)).cast(
        "int"
    )


def ntz_to_timestamp(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    days = unix_date(timestamp.cast("date")).cast("long")
    micros_of_minute = (date_part(lit("SECOND"), timestamp) * MICROS_PER_SECOND).cast(
        "long"
    )
    seconds = (
        days * SECONDS_PER_DAY
        + hour(timestamp) * SECONDS_PER_HOUR
        + minute(timestamp) * SECONDS_PER_MINUTE
    )
    return timestamp_micros(seconds * MICROS_PER_SECOND + micros_of_minute)


def timestamp_to_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC. This is the inverse of ``ntz_to_timestamp``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
