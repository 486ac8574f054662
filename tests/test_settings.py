"""Tests for parsing properties files and building configuration from them."""

from __future__ import annotations

import logging

import pytest

from clickguard import HourGrid, Rules, SlidingGrid
from clickguard.errors import SettingsError
from clickguard.operators.decode import TimeUnit
from clickguard.settings import (
    SETTINGS_ENV_VAR,
    MinuteDetection,
    Properties,
    WindowDetection,
    serialize_rules,
    load_valid_profiles,
)
from clickguard.sources.tables import SCHEMAS, read_table
from clickguard.sources.topic import from_kafka
from clickguard.storage.block_list import latest_entries
from clickguard.streaming.service import Deployment
from tests.support import at, create_df, collect_sorted_rows


@pytest.fixture
def defaults(monkeypatch):
    monkeypatch.delenv(SETTINGS_ENV_VAR, raising=False)
    return Properties.load().values


def test_parse_splits_on_first_equals_sign_and_keeps_last_value_per_key():
    lines = ["a=1", " a = b=c ", "A=2", "#a=3", "! a=4", "a", "", "empty="]
    assert Properties.parse(lines).values == {"a": "b=c", "A": "2", "empty": ""}


def test_default_file_matches_code_defaults(defaults):
    for settings_cls, seconds in ((WindowDetection, 11), (MinuteDetection, 5)):
        assert settings_cls.from_properties(Properties(defaults)) == settings_cls()
        assert settings_cls.trigger_seconds(Properties(defaults)) == seconds


def test_explicit_files_take_precedence_over_environment_variable(
    monkeypatch, tmp_path
):
    for name in ("variable", "first", "second"):
        (tmp_path / name).write_text(f"source={name}\r\n{name}=yes\r\n")
    monkeypatch.setenv(SETTINGS_ENV_VAR, str(tmp_path / "variable"))
    assert Properties.load().values == {"source": "variable", "variable": "yes"}
    properties = Properties.load(str(tmp_path / "first"), str(tmp_path / "second"))
    assert properties.values == {"source": "second", "first": "yes", "second": "yes"}


@pytest.mark.parametrize("value", ["", "0", "-5", "+5", "1.5", "6O", "٦٠"])
def test_validation_error_includes_key(defaults, value):
    with pytest.raises(SettingsError, match="sstreaming.slide.duration.sec"):
        WindowDetection.from_properties(
            Properties({**defaults, "sstreaming.slide.duration.sec": value})
        )


def test_optional_keys_are_applied_to_detector_settings(defaults):
    rules = Rules(50, 3, 9)
    lines = [
        "sstreaming.time.unit=ms",
        "sstreaming.lateness.sec=30",
        "dstreaming.timeout.rewrite=true",
    ]
    properties = Properties(
        {**defaults, **Properties.parse(lines + serialize_rules(rules)).values}
    )
    window_settings = WindowDetection(
        SlidingGrid(), rules, lateness_seconds=30, time_unit=TimeUnit.MILLISECONDS
    )
    assert WindowDetection.from_properties(properties) == window_settings
    assert MinuteDetection.from_properties(properties) == MinuteDetection(
        HourGrid(), rules, rewrite_on_timeout=True
    )


def test_invalid_profiles_are_logged_and_skipped(spark, odd_dir, caplog):
    profiles = dict(
        load_valid_profiles(
            read_table(spark, odd_dir, "detector_settings"), WindowDetection
        )
    )
    assert set(profiles) == {"", "../uneven"}
    assert "'refused' is refused: sstreaming.slide.duration.sec" in caplog.text


@pytest.mark.parametrize("kind", [WindowDetection, MinuteDetection])
def test_profile_ignores_optional_keys_and_accepts_large_integers(
    spark, defaults, kind
):
    ignored_lines = [
        "sstreaming.lateness.sec=0",
        "rules.max.ratio=50",
        "dstreaming.timeout.rewrite=yes",
    ]
    lines = [
        *map("=".join, defaults.items()),
        *ignored_lines,
        f"{kind.PREFIX}.cassandra.ttl=10000000000",
    ]
    settings_df = create_df(
        spark,
        [("long", *line) for line in enumerate(lines)],
        SCHEMAS["detector_settings"],
    )
    assert dict(load_valid_profiles(settings_df, kind)) == {
        "long": kind(ttl_seconds=10**10)
    }


def test_ttl_beyond_max_timestamp_does_not_overflow(spark):
    writes_df = create_df(spark, [("bot", at(0), "manual")], SCHEMAS["block_writes"])
    assert collect_sorted_rows(latest_entries(writes_df, 10**10), "expires_at") == [
        (at(10**10),)
    ]
    assert (
        latest_entries(writes_df, 10**30).filter("year(expires_at) > 200000").count()
        == 1
    )


def test_load_supports_full_properties_syntax(tmp_path):
    lines = [
        "colon: a:b ",
        "\ttab\t=\t1",
        "space 2",
        "long = x, \\",
        "   y",
        "# no = \\",
        r"a\=b=\u00e9\t\\",
        "bare",
    ]
    (tmp_path / "file").write_text("\r\n".join(lines))
    expected = {
        "colon": "a:b",
        "tab": "1",
        "space": "2",
        "long": "x, y",
        "a=b": "é\t\\",
        "bare": "",
    }
    assert Properties.load(str(tmp_path / "file")).values == expected


def test_deployment_configures_kafka_and_cassandra_and_logs_settings(
    spark, defaults, caplog
):
    values = {
        **defaults,
        "auto.offset.reset": "earliest",
        "dstreaming.kafka.consumer.group": "readers",
    }
    with caplog.at_level(logging.INFO, "clickguard"):
        deployment = Deployment.from_properties(
            spark, Properties(values), MinuteDetection
        )
    assert deployment.topic.read_options(parallelism=64) == {
        "kafka.bootstrap.servers": "localhost:9092",
        "kafka.group.id": "readers",
        "subscribe": "site-traffic",
        "startingOffsets": "earliest",
        "fetchOffset.numRetries": "3",
        "minPartitions": "64",
    }
    assert deployment.topic.write_options()["topic"] == "site-traffic"
    assert (deployment.block_list.keyspace, deployment.block_list.table) == (
        "traffic",
        "block_list",
    )
    assert (
        deployment.checkpoint
        == f"{spark.conf.get('spark.checkpoint.dir')}/minute-detector"
    )
    assert "ttl_seconds=600" in caplog.text


def test_kafka_records_match_archived_topic_schema(spark, odd_dir):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = from_kafka(
        create_df(spark, [(None, b"{}", "site-traffic", 3, 2**33, at(0))], schema)
    )
    assert records_df.dtypes == read_table(spark, odd_dir, "topic_records").dtypes
    assert collect_sorted_rows(records_df) == [(3, 2**33, at(0), b"{}")]
