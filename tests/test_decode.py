"""Tests for strict message decoding. The corrupt records are synthetic test data."""

from __future__ import annotations

import json
import random

from pyspark.sql.functions import col

from clickguard.operators.decode import (
    END_OF_TIME,
    TimeUnit,
    validate_records,
    decode_events,
    extract_envelope_payload,
    repair_records,
    wrap_in_envelope,
)
from tests.support import create_df, instant, collect_sorted_rows, encode_message

VALID_MESSAGE = encode_message(1700000000, 12, "192.0.2.1", "click")

EXPECTED_REJECT_REASONS = {
    VALID_MESSAGE: None,
    f" \t{VALID_MESSAGE}\r\n": None,
    VALID_MESSAGE.replace("}", ', "via": {"ip": null, "unixTime": "x"}}'): None,
    VALID_MESSAGE.replace("click", "cl\\u0069ck"): None,
    VALID_MESSAGE.replace('"192.0.2.1"', "12"): None,
    encode_message(0, -(2**31), "", "view"): None,
    encode_message(END_OF_TIME - 1, 2**31 - 1, "x", "view"): None,
    "": "missing_field",
    " \t\r\n": "missing_field",
    "{}": "missing_field",
    encode_message(1, 1, None, "click"): "missing_field",
    VALID_MESSAGE.replace("unixTime", "unixtime"): "missing_field",
    "\u00a0": "malformed",
    "null": "malformed",
    f"[{VALID_MESSAGE}]": "malformed",
    VALID_MESSAGE[:-1]: "malformed",
    f"{VALID_MESSAGE} x": "malformed",
    f"{VALID_MESSAGE},{VALID_MESSAGE}": "malformed",
    f'{VALID_MESSAGE},{{"_seal":1}}]': "malformed",
    f"\ufeff{VALID_MESSAGE}": "malformed",
    VALID_MESSAGE.replace('"', "'"): "malformed",
    VALID_MESSAGE.replace("}", ",}"): "malformed",
    VALID_MESSAGE.replace("}", ', "extra": NaN}'): "malformed",
    **{
        VALID_MESSAGE.replace(": 12,", f": {number},"): "malformed"
        for number in ('"12"', "12.0", "1e1", "012", 2**31, "true")
    },
    encode_message(2**63, 1, "x", "click"): "malformed",
    encode_message(-1, 1, "x", "CLICK"): "unrecognized_action",
    encode_message(-1, 1, "x", "click"): "bad_time",
    encode_message(END_OF_TIME, 1, "x", "click"): "bad_time",
    encode_message(2**63 - 1, 1, "x", "click"): "bad_time",
}


def records(spark, texts):
    return create_df(
        spark, [(text, text.encode()) for text in texts], "text string, value binary"
    )


def get_expected_reject_reason(value: bytes) -> str | None:
    """Return the reject reason, or None if valid, using Python's JSON parser as the reference."""
    if not value.strip(b" \t\r\n"):
        return "missing_field"
    try:
        message = json.loads(value.decode())
    except ValueError:
        return "malformed"
    if not isinstance(message, dict):
        return "malformed"
    unix_time, category_id, ip, action = map(
        message.get, ("unixTime", "categoryId", "ip", "actionType")
    )
    for number, bits in ((unix_time, 63), (category_id, 31)):
        if number is not None and not (
            type(number) is int and -(2**bits) <= number < 2**bits
        ):
            return "malformed"
    if None in (unix_time, category_id, ip, action):
        return "missing_field"
    if action not in ("click", "view"):
        return "unrecognized_action"
    return None if 0 <= unix_time < END_OF_TIME else "bad_time"


def test_validation_assigns_first_matching_reject_reason(spark):
    assert (
        dict(
            collect_sorted_rows(
                validate_records(records(spark, EXPECTED_REJECT_REASONS)),
                "text",
                "reason",
            )
        )
        == EXPECTED_REJECT_REASONS
    )


def test_decode_keeps_valid_records_and_drops_rejects(spark):
    decoded_rows = collect_sorted_rows(
        decode_events(records(spark, EXPECTED_REJECT_REASONS)), "text"
    )
    assert {text for text, in decoded_rows} == {
        text for text, reason in EXPECTED_REJECT_REASONS.items() if reason is None
    }


def test_validation_matches_reference_parser_on_fuzzed_records(spark):
    rng, fuzzed_values = random.Random(3), set()
    seed_messages = [
        VALID_MESSAGE,
        json.dumps(dict(reversed(json.loads(VALID_MESSAGE).items()))),
        VALID_MESSAGE.replace("}", ', "a": [{"b": "c"}]}'),
    ]
    for _ in range(20_000):
        mutated = bytearray(rng.choice(seed_messages).encode())
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.randrange(len(mutated) + 1)
            replacement = rng.choices(b'{}[]":,\\ .-0e\t\x00\xff', k=rng.randrange(2))
            mutated[position : position + rng.randrange(3)] = replacement
        fuzzed_values.add(bytes(mutated))
    validated_df = validate_records(
        create_df(spark, [(value,) for value in fuzzed_values], "value binary")
    )
    assert [
        row
        for row in collect_sorted_rows(validated_df, "value", "reason")
        if row[1] != get_expected_reject_reason(row[0])
    ] == []


def test_decode_does_not_infer_time_unit(spark):
    record_df = records(spark, [VALID_MESSAGE])
    assert collect_sorted_rows(decode_events(record_df), "event_time") == [
        (instant(1_700_000_000),)
    ]
    assert collect_sorted_rows(
        decode_events(record_df, TimeUnit.MILLISECONDS), "event_time"
    ) == [(instant(1_700_000),)]


def test_repairs_combine_but_apply_only_once(spark):
    legacy_message = json.dumps(
        {
            "unix_time": 1700000000999,
            "category_id": 3,
            "ip": "x",
            "types": "view",
            "categoryId": "?",
        }
    )
    wrapped_once = json.dumps({"payload": legacy_message})
    wrapped_twice = json.dumps({"payload": json.dumps({"payload": VALID_MESSAGE})})
    repaired_df = repair_records(
        records(
            spark,
            [
                VALID_MESSAGE,
                wrapped_once,
                wrapped_twice,
                encode_message(1700000000 * 10**6, 1, "x", "view"),
            ],
        )
    )
    assert collect_sorted_rows(
        repaired_df, "text", "event_time", "unwrapped", "renamed", "rescaled"
    ) == [(wrapped_once, instant(1_700_000_000), True, True, True)]


def test_repair_unwraps_only_string_payloads(spark):
    nested_message = json.dumps({"payload": json.loads(VALID_MESSAGE)})
    message_with_extra_payload = json.dumps(
        {
            **json.loads(encode_message(1700000000999, 1, "x", "view")),
            "payload": {"k": 1},
        }
    )
    repaired_df = repair_records(
        records(spark, [nested_message, message_with_extra_payload])
    )
    assert collect_sorted_rows(repaired_df, "text", "unwrapped", "rescaled") == [
        (message_with_extra_payload, False, True)
    ]


def test_envelope_round_trip_preserves_payload(spark):
    lines = [*EXPECTED_REJECT_REASONS, "\\ \x00 \u2028 \U0001f916", "x" * 20_000]
    wrapped_df = records(spark, lines).withColumn(
        "envelope", wrap_in_envelope(col("text"))
    )
    unwrapped_df = wrapped_df.withColumn(
        "payload", extract_envelope_payload(col("envelope"))
    )
    for line, envelope, payload in collect_sorted_rows(
        unwrapped_df, "text", "envelope", "payload"
    ):
        assert json.loads(envelope) == {
            "schema": {"type": "string", "optional": False},
            "payload": line,
        }
        assert payload == line
