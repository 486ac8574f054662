"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from clickguard.jobs.blocking import with_block_details
from clickguard.jobs.incremental import MinuteTable
from clickguard.plans import (
    blocking,
    detection,
    feed,
    learning,
    traffic,
    tuning,
    windows,
)
from clickguard.sources.tables import read_table
from clickguard.storage.tables import AppendTable
from tests.support import MIDNIGHT, create_events_df


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query):
        query(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_detection_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of(detection.detect_bot_windows)
    assert (
        "ReadSchema: struct<unix_time:bigint,category_id:int,ip:string,action_type:string>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*In\(action_type.*LessThanOrEqual\(unix_time", plan
    )
    assert not re.search("Python|Arrow|ObjectHashAggregate", plan)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (detection.detect_bot_windows, 2),
        (windows.sliding_window_activity, 2),
        (tuning.window_length_sweep, 3),
    ],
)
def test_window_counts_use_one_scan_and_expected_shuffles(plan_of, query, shuffles):
    operators = extract_operators(plan_of(query))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)
    assert "Generate" not in operators[: operators.index("Exchange")]


def test_volume_and_timing_profiles_share_minute_aggregates(plan_of):
    plan = plan_of(learning.ip_behaviour_profiles)
    assert (extract_operators(plan).count("Scan"), plan.count("hashpartitioning")) == (
        2,
        4,
    )


def test_records_are_parsed_once(plan_of):
    assert plan_of(feed.decode_topic_records).count("from_json") == 1


def test_top_ips_limit_is_applied_before_shuffle_by_window(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(traffic.top_ips_per_window)
    )


def test_active_block_list_pushes_down_ttl_filter(plan_of):
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThan\(date_create",
                plan_of(blocking.block_list_active),
            )
        )
        == 2
    )


def test_admitted_messages_are_neither_shuffled_nor_sorted(plan_of):
    def get_admitted_messages(spark, data_dir):
        tables = (
            read_table(spark, data_dir, name) for name in ("messages", "block_writes")
        )
        return with_block_details(*tables).filter("NOT blocked")

    assert not {"Exchange", "Sort", "Window"} & set(
        extract_operators(plan_of(get_admitted_messages))
    )


def test_backtest_filters_to_candidate_ips_before_map_in_arrow(plan_of):
    operators = extract_operators(plan_of(detection.backtest_enforced_blocking))
    assert any(
        name.endswith("Join") for name in operators[: operators.index("MapInArrow")]
    )


def test_resuming_topic_pushes_down_start_offsets(plan_of, monkeypatch):
    def capture_first_append(spark, data_dir):
        appended_dfs = []
        original_append = AppendTable.append
        monkeypatch.setattr(
            AppendTable,
            "append",
            lambda *args: appended_dfs.append(args[1]) or original_append(*args),
        )
        feed.resume_topic_from_offsets(spark, data_dir)
        return appended_dfs[0]

    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(record_offset",
        plan_of(capture_first_append),
    )


def test_days_stored_in_single_version_are_read_without_shuffle(plan_of, tmp_path):
    def load_two_days(spark, data_dir):
        table = MinuteTable(spark, str(tmp_path))
        for load_id in (0, 1):
            table.add(
                create_events_df(spark, [(MIDNIGHT - load_id, 1, "x", "view")]), load_id
            )
        return table.read()

    assert "Exchange" not in extract_operators(plan_of(load_two_days))
