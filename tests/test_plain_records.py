"""Tests that the fast path for plain records bypasses the JSON parser and produces identical results."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql.functions import isnull, lit

from clickguard.operators import decode
from tests.support import create_df, collect_sorted_rows

JSON_MEMBERS = (
    '"unixTime":10',
    ' "categoryId" : 0',
    '"ip":\t"::1" ',
    '"actionType": "view"\r\n',
)
PLAIN_RECORDS = [
    "{" + ",".join(members) + "}" for members in permutations(JSON_MEMBERS)
]


def test_fast_path_handles_any_field_order_and_whitespace(spark):
    decoded_df = decode._with_message_fields(
        create_df(spark, zip(PLAIN_RECORDS), "value string")
    )
    actual = collect_sorted_rows(
        decoded_df.select(
            isnull("_json"), "unix_time", "category_id", "ip", "action_type"
        )
    )
    assert actual == [(True, 10, 0, "::1", "view")] * len(PLAIN_RECORDS)


def test_fast_path_matches_json_parser_on_mutated_records(spark, monkeypatch):
    # The malformed records are synthetic test data.
    record = PLAIN_RECORDS[0]
    fragments = ["", *'0-.e,:{}[]"\\ \n\x0b\xa0', "9" * 10, "9" * 18]
    mutations = {
        record[:i] + fragment + record[i + num_deleted :]
        for i in range(len(record) + 1)
        for fragment in fragments
        for num_deleted in (0, 1)
    }
    mutations |= {
        None,
        "",
        record * 2,
        record.replace("actionType", "ip"),
        record.replace("}", ',"ip":"b"}'),
    }
    records_df = create_df(spark, zip(mutations), "value string")
    actual = collect_sorted_rows(decode.validate_records(records_df))
    monkeypatch.setattr(decode, "_is_plain", lambda: lit(False))
    assert actual == collect_sorted_rows(decode.validate_records(records_df))
