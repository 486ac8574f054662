"""Strict JSON parsing on top of ``from_json``, which by default accepts single quotes, trailing text and wrong types."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    explode_outer,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    transform,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def parse_object(text: Column, schema_ddl: str) -> Column:
    """Parse ``text`` with ``schema_ddl`` (a DDL field list), returning null unless it is exactly one JSON object.

    ``from_json`` stops after the first value, so the text is parsed as the middle element of an array, between
    two sentinel objects. Only a single, complete object leaves both in place, and the input can't forge a
    sentinel because it contains the input's own hash.

    The result is a one-row generator. Catalyst doesn't push filters through it, so the text is parsed
    once no matter how many predicates use its fields. Declare fields as ``string`` or ``variant``, which accept
    any value, and read integers with ``as_integer``.
    """
    digest = F.hex(xxhash64(text))
    sentinel = concat(lit('{"_seal":"'), digest, lit('"}'))
    wrapped = concat(
        lit('{"items":['),
        sentinel,
        lit(","),
        try_validate_utf8(text),
        lit(","),
        sentinel,
        lit("]}"),
    )
    document = from_json(
        wrapped,
        f"items array<struct<{schema_ddl}, _seal string>>, _corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(parsed: Column) -> Column:
        first, payload, last = (get(parsed["items"], index) for index in range(3))
        sentinels_match = (
            (size(parsed["items"]) == 3)
            & (first["_seal"] == digest)
            & (last["_seal"] == first["_seal"])
        )
        return when(parsed["_corrupt"].isNull() & sentinels_match, payload)

    # Skip nulls: higher-order function lambdas are interpreted, which is slow even on null input.
    return explode_outer(
        when(text.isNotNull(), transform(array(document), extract_payload))
    )


def extract_fields_by_regex(text: Column, field_patterns: Mapping[str, str]) -> Column:
    """Extract values by regex from a JSON object with exactly the given fields, in any order and spacing.

    Each field maps to a pattern for its value, with one group that captures a non-empty string without commas.
    For non-matching text at least one value is empty, and the caller must fall back to ``parse_object``. Like
    that function, this returns a one-row generator.
    """
    space = r"[ \t\r\n]*+"
    field_regex = "|".join(
        f'"{re.escape(name)}"{space}:{space}{pattern}'
        for name, pattern in field_patterns.items()
    )
    object_regex = rf"{space}\{{(?:{space}(?:{field_regex}){space}(?:,(?!\z)|\}}{space}\z)){{{len(field_patterns)}}}\z"
    replacement = ",".join(f"${group}" for group in range(1, len(field_patterns) + 1))
    return explode(
        array(
            split(
                regexp_replace(text, rf"(?s)\A(?:{object_regex}|.*)", replacement), ","
            )
        )
    )


def as_integer(field: Column, sql_type: str = "bigint") -> Column:
    """Cast a variant field to ``sql_type``, returning null if it is missing, quoted, fractional or out of range."""
    return when(
        schema_of_variant(field) == "BIGINT", try_variant_get(field, "$", sql_type)
    )


def is_present(field: Column) -> Column:
    """Return whether a variant field is present and not JSON null."""
    return field.isNotNull() & ~is_variant_null(field)
