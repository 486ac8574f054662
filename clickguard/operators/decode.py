"""Parse raw bytes into typed messages, and convert messages to the events that the detectors count.

A *message* has ``unix_time``, ``category_id``, ``ip`` and ``action_type``, any of which may be invalid.
An *event* is a valid message with ``event_time`` and the 0/1 counts ``clicks`` and ``views``. All
functions preserve the other input columns and work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    call_function,
    coalesce,
    col,
    from_json,
    lit,
    schema_of_variant,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from clickguard.functions.clock import MICROS_PER_SECOND
from clickguard.functions.strict_json import (
    as_integer,
    is_present,
    parse_object,
    extract_fields_by_regex,
)

# Wire format: action types, the current schema and the legacy schema.
CLICK, VIEW = "click", "view"
WIRE_MEMBERS = "unixTime variant, categoryId variant, ip string, actionType string"
OLD_WIRE_MEMBERS = "unix_time variant, category_id variant, types string"

# Fast-path patterns for values that need no JSON parser: integers that can't overflow and strings without escapes.
_PLAIN_TEXT = r'"([\w.:-]{1,64}+)"'
_PLAIN_MEMBERS = {
    "unixTime": "(0|[1-9][0-9]{0,17}+)",
    "categoryId": "(0|[1-9][0-9]{0,8}+)",
    "ip": _PLAIN_TEXT,
    "actionType": _PLAIN_TEXT,
}

# 2100-01-01 in epoch seconds. Timestamps at or after this, or before 1970, are treated as clock errors.
END_OF_TIME = 4_102_444_800

# Rejection reasons for invalid records.
REASONS = (
    "missing_field",
    "malformed",
    "unrecognized_action",
    "bad_time",
    "future_time",
)

# Clock skew tolerance: the maximum number of seconds an event's time may be ahead of the broker's clock.
MAX_LEAD_SECONDS = 600

# Deduplication key. Messages have no unique ID, so events that match on all of these columns are duplicates.
COPY_KEY = ("partner", "ip", "event_time", "category_id", "action_type")


class TimeUnit(Enum):
    """Unit of ``unix_time``. The value is the number of units per second."""

    SECONDS = 1
    MILLISECONDS = 1_000


def _is_valid_time(unit: TimeUnit) -> Column:
    return col("unix_time").between(0, END_OF_TIME * unit.value - 1)


def is_valid_event(unit: TimeUnit = TimeUnit.SECONDS) -> Column:
    """Return a predicate that matches valid messages. Every term can be pushed down to a Parquet scan."""
    is_known_action = col("action_type").isin(CLICK, VIEW)
    return (
        col("ip").isNotNull()
        & col("category_id").isNotNull()
        & is_known_action
        & _is_valid_time(unit)
    )


def action_counts(action: Column) -> dict[str, Column]:
    """Return the 0/1 ``clicks`` and ``views`` columns for a single event."""
    return {
        "clicks": (action == CLICK).cast("long"),
        "views": (action == VIEW).cast("long"),
    }


def to_events(messages: DataFrame, unit: TimeUnit = TimeUnit.SECONDS) -> DataFrame:
    """Filter to valid messages and add ``event_time``, ``clicks`` and ``views``."""
    event_time = timestamp_micros(col("unix_time") * (MICROS_PER_SECOND // unit.value))
    return messages.filter(is_valid_event(unit)).withColumns(
        {"event_time": event_time, **action_counts(col("action_type"))}
    )


def _is_plain() -> Column:
    return array_contains("_plain", "").eqNullSafe(False)


def _with_message_fields(records: DataFrame) -> DataFrame:
    """Add the message fields. JSON parser setup dominates the cost, so simple records take a regex fast path."""
    text = col("value").cast("string")
    regex_fields = col("_plain")
    matched = records.withColumn(
        "_plain", extract_fields_by_regex(text, _PLAIN_MEMBERS)
    )
    parsed = matched.withColumn(
        "_json", parse_object(when(~_is_plain(), text), WIRE_MEMBERS)
    )

    def select_value(regex_value: Column, json_value: Column) -> Column:
        return when(_is_plain(), regex_value).otherwise(json_value)

    return parsed.withColumns(
        {
            "unix_time": select_value(
                regex_fields[0].try_cast("bigint"), as_integer(col("_json.unixTime"))
            ),
            "category_id": select_value(
                regex_fields[1].try_cast("int"),
                as_integer(col("_json.categoryId"), "int"),
            ),
            "ip": select_value(regex_fields[2], col("_json.ip")),
            "action_type": select_value(regex_fields[3], col("_json.actionType")),
        }
    )


def decode_events(records: DataFrame, unit: TimeUnit = TimeUnit.SECONDS) -> DataFrame:
    """Decode events from a binary or string ``value`` column. Invalid records are dropped and never fail the job."""
    return to_events(
        _with_message_fields(records).drop("_plain", "_json", "value"), unit
    )


def validate_records(
    records: DataFrame, unit: TimeUnit = TimeUnit.SECONDS
) -> DataFrame:
    """Return every record with its message fields and a rejection ``reason``, which is null for valid events."""
    unix_time, category, ip, action = map(
        col, ("unix_time", "category_id", "ip", "action_type")
    )
    is_object = _is_plain() | col("_json").isNotNull()
    has_content = col("value").cast("string").rlike(r"[^ \t\r\n]")
    has_type_mismatch = (unix_time.isNull() & is_present(col("_json.unixTime"))) | (
        category.isNull() & is_present(col("_json.categoryId"))
    )
    reason = (
        when((~is_object & has_content) | has_type_mismatch, "malformed")
        .when(
            unix_time.isNull() | category.isNull() | ip.isNull() | action.isNull(),
            "missing_field",
        )
        .when(~action.isin(CLICK, VIEW), "unrecognized_action")
        .when(~_is_valid_time(unit), "bad_time")
    )
    return (
        _with_message_fields(records)
        .withColumn("reason", reason)
        .drop("_plain", "_json")
    )


def validate_arrivals(
    records: DataFrame,
    unit: TimeUnit = TimeUnit.SECONDS,
    max_lead_seconds: int = MAX_LEAD_SECONDS,
) -> DataFrame:
    """Run ``validate_records`` and also reject events timestamped too far after ``arrived_at`` as ``future_time``."""
    lead_micros = col("unix_time") * (MICROS_PER_SECOND // unit.value) - unix_micros(
        "arrived_at"
    )
    reason = coalesce(
        "reason",
        when(lead_micros > max_lead_seconds * MICROS_PER_SECOND, "future_time"),
    )
    return validate_records(records, unit).withColumn("reason", reason)


def wrap_in_envelope(line: Column) -> Column:
    """Wrap a line in the schema/payload envelope used by the second feed."""
    schema = struct(lit("string").alias("type"), lit(False).alias("optional"))
    return to_json(struct(schema.alias("schema"), line.alias("payload")))


def extract_envelope_payload(value: Column) -> Column:
    """Extract the payload from an envelope; the inverse of ``wrap_in_envelope``."""
    return from_json(value, "payload string")["payload"]


def repair_records(records: DataFrame) -> DataFrame:
    """Return the events that are valid only after repair, with a boolean column for each repair type.

    ``unwrapped``: the message was wrapped in an envelope. ``renamed``: it used the legacy field names.
    ``rescaled``: its timestamp was in milliseconds.
    """
    schema = f"{WIRE_MEMBERS}, {OLD_WIRE_MEMBERS}, payload variant"
    payload = col("_outer.payload")
    line = when(schema_of_variant(payload) == "STRING", payload.cast("string"))
    parsed = (
        records.withColumn("_outer", parse_object(col("value").cast("string"), schema))
        .withColumn("_inner", parse_object(line, schema))
        .withColumn("_json", coalesce("_inner", "_outer"))
    )
    is_legacy = ~is_present(col("_json.unixTime"))

    def get_field(name: str, legacy_name: str) -> Column:
        return when(is_legacy, col("_json")[legacy_name]).otherwise(col("_json")[name])

    unix_time = as_integer(get_field("unixTime", "unix_time"))
    is_millis = unix_time >= END_OF_TIME
    unix_seconds = call_function("div", unix_time, lit(TimeUnit.MILLISECONDS.value))
    repaired = parsed.withColumns(
        {
            "unix_time": when(is_millis, unix_seconds).otherwise(unix_time),
            "category_id": as_integer(get_field("categoryId", "category_id"), "int"),
            "ip": col("_json.ip"),
            "action_type": get_field("actionType", "types"),
            "unwrapped": col("_inner").isNotNull(),
            "renamed": is_legacy,
            "rescaled": is_millis,
        }
    )
    return to_events(
        repaired.filter("unwrapped OR renamed OR rescaled").drop(
            "_outer", "_inner", "_json", "value"
        )
    )
