"""End-to-end CLI tests, from partner file ingestion to the block list."""

from __future__ import annotations

import json

import pytest

from clickguard import cli
from clickguard.jobs.backfill import Backfill
from clickguard.plans.catalog import all_queries
from clickguard.sources.topic import FolderTopic
from tests.support import MIDNIGHT, collect_sorted_rows, encode_message


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


@pytest.fixture
def settings(tmp_path):
    properties = {
        "window.duration.min": 10,
        "slide.duration.sec": 60,
        "cassandra.ttl": 600,
        "checkpoint.dir": tmp_path / "checkpoint",
        "topic.dir": tmp_path / "topic",
        "block.list.dir": tmp_path / "blocks",
    }
    path = tmp_path / "site.properties"
    path.write_text(
        "".join(f"sstreaming.{key}={value}\n" for key, value in properties.items())
    )
    return ["--settings", str(path)]


def test_blocks_bot_with_events_in_two_partner_files(spark, tmp_path, settings, capsys):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    # The invalid lines are synthetic test data.
    lines = [encode_message(MIDNIGHT, 1, "bot", "click")] * 3 + [
        "",
        " nöt json\t",
        encode_message(MIDNIGHT, 1, "person", "view"),
    ]
    file_names = ["first 100%+.json", "zweite-ü.json"]
    for file_name, expected_ips in zip(file_names, ([], ["bot"])):
        (drop_dir / file_name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
        assert (
            cli.main(
                [
                    "relay",
                    "--drop",
                    str(drop_dir),
                    "--checkpoint",
                    f"{tmp_path}/relay",
                    "--once",
                    *settings,
                ]
            )
            == 0
        )
        assert cli.main(["detect", "--once", *settings]) == 0
        assert cli.main(["blocked", *settings]) == 0
        assert [
            json.loads(line)["ip"] for line in capsys.readouterr().out.splitlines()
        ] == expected_ips
    relayed_rows = collect_sorted_rows(
        FolderTopic(str(tmp_path / "topic")).read(spark), "file_name", "value"
    )
    assert relayed_rows == sorted(
        (file_name, line.encode()) for file_name in file_names for line in lines
    )


def test_follow_publishes_each_complete_line_once(spark, tmp_path, settings):
    log_path = tmp_path / "partner.json"
    for content, expected_payloads in (
        ("é\r\n\nhal", ["", "é"]),
        ("é\r\n\nhalf\né\n", ["", "half", "é", "é"]),
    ):
        log_path.write_bytes(content.encode())
        assert (
            cli.main(
                [
                    "follow",
                    "--drop",
                    str(log_path),
                    "--checkpoint",
                    f"{tmp_path}/follow",
                    *settings,
                ]
            )
            == 0
        )
        records = collect_sorted_rows(
            FolderTopic(str(tmp_path / "topic")).read(spark), "value"
        )
        assert (
            sorted(json.loads(value)["payload"] for value, in records)
            == expected_payloads
        )


def test_backfill_aggregates_across_all_files(spark, tmp_path, settings):
    for partner in ("a", "b"):
        (tmp_path / "drop" / partner).mkdir(parents=True)
        (tmp_path / "drop" / partner / "day.json").write_text(
            f"{encode_message(MIDNIGHT, 1, 'bot', 'click')}\n" * 3 + "\n"
        )
    assert (
        cli.main(
            [
                "backfill",
                "--drop",
                f"{tmp_path}/drop",
                "--output",
                f"{tmp_path}/out",
                *settings,
            ]
        )
        == 0
    )
    backfill = Backfill(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(backfill.summary(), "ip", "flagged_windows") == [
        ("bot", 10)
    ]
    assert (
        collect_sorted_rows(backfill.rejects.read())
        == [("day.json", "", "missing_field")] * 2
    )


def test_invalid_settings_log_error_and_exit_with_code_2(settings, tmp_path, caplog):
    assert cli.main(["detect", "--detector", "minute", *settings]) == 2
    assert "dstreaming.window.duration.min is not set" in caplog.text
    assert cli.main(["blocked", "--settings", str(tmp_path / "absent")]) == 2
    assert "cannot read the settings" in caplog.text


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions_by_query = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions_by_query) == list(all_queries())


def test_run_writes_query_result(spark, odd_dir, tmp_path):
    assert (
        cli.main(
            [
                "run",
                "block_periods",
                "--data",
                odd_dir,
                "--output",
                f"{tmp_path}/result",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result")
    ) == collect_sorted_rows(all_queries()["block_periods"](spark, odd_dir))
