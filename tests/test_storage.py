"""Tests for table idempotency, failure recovery and concurrent writes, and for the block list built on these tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlsplit

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from clickguard.errors import SettingsError
from clickguard.jobs.blocking import purge
from clickguard.sources.tables import SCHEMAS
from clickguard.storage.block_list import BlockList, CassandraBlockList, active_entries
from clickguard.storage.folders import FolderManager
from clickguard.storage.tables import AppendTable, DailyTable, KeyedTable, Load
from clickguard.storage.workspace import (
    materialize,
    scratch_space,
    resolve_shared_path,
    work_folder,
)
from tests.support import MIDNIGHT, at, create_df, collect_sorted_rows

KEY_VALUE_SCHEMA = "key string, value int"
TIME_VALUE_SCHEMA = "time timestamp, value int"


def writes(spark, *rows):
    return create_df(
        spark,
        [(ip, at(second), source) for ip, second, source in rows],
        SCHEMAS["block_writes"],
    )


def test_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for batch_id, value in ((0, 1), (0, 2), (1, 3)):
        table.append(
            create_df(spark, [("a", value)], KEY_VALUE_SCHEMA), Load("writer", batch_id)
        )
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 3)]


def test_upsert_keeps_latest_value_with_snapshot_isolation(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(
        create_df(spark, [("a", 1), ("b", 1)], KEY_VALUE_SCHEMA), Load("writer", 1)
    )
    snapshot_df = table.read()
    table.upsert(
        create_df(spark, [("a", None), (None, 2)], KEY_VALUE_SCHEMA), Load("writer", 2)
    )
    table.upsert(create_df(spark, [("a", 9)], KEY_VALUE_SCHEMA), Load("writer", 1))
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 1)]
    assert collect_sorted_rows(table.read()) == [(None, 2), ("a", None), ("b", 1)]


def test_failed_write_leaves_no_files_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    df = spark.range(3, numPartitions=1).select(col("id").cast("string").alias("key"))
    with pytest.raises(Exception, match="disk on fire"):
        table.upsert(
            df.withColumn("value", when(df.key == "2", raise_error("disk on fire"))),
            Load("writer"),
        )
    assert list(tmp_path.iterdir()) == []
    table.upsert(df.withColumn("value", lit(1)), Load("writer"))
    assert table.read().count() == 3


def test_concurrent_upserts_preserve_all_rows(spark, tmp_path):
    def upsert_batches(writer_id):
        table = KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=5
        )
        for batch_id in range(3):
            table.upsert(
                create_df(
                    spark, [(f"{writer_id}{batch_id}", batch_id)], KEY_VALUE_SCHEMA
                ),
                Load(writer_id, batch_id),
            )

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(upsert_batches, "abc"))
    stored_df = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).read()
    assert collect_sorted_rows(stored_df) == [
        (f"{writer_id}{batch_id}", batch_id)
        for writer_id in "abc"
        for batch_id in range(3)
    ]


def test_compaction_preserves_data_and_limits_folder_count(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=1)
    for batch_id in range(6):
        table.upsert(
            create_df(
                spark, [("last", batch_id), (str(batch_id), batch_id)], KEY_VALUE_SCHEMA
            ),
            Load("writer", batch_id),
        )
    assert collect_sorted_rows(table.read()) == [
        *((str(batch_id), batch_id) for batch_id in range(6)),
        ("last", 5),
    ]
    assert len(list(tmp_path.iterdir())) == 3


def test_upsert_does_not_rewrite_other_day_partitions(spark, tmp_path):
    def upsert_batch(table, batch_id, *seconds):
        table.upsert(
            create_df(
                spark, [(at(second), batch_id) for second in seconds], TIME_VALUE_SCHEMA
            ),
            Load("writer", batch_id),
        )

    def get_file_mtimes(day):
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.glob(f"*/day={day}/*.parquet")
        }

    table = DailyTable(spark, str(tmp_path), TIME_VALUE_SCHEMA, ["time"], time="time")
    upsert_batch(table, 0, -1, 0)
    previous_day_mtimes = get_file_mtimes("2025-03-08")
    for batch_id in range(1, 41):
        upsert_batch(table, batch_id, 0)
    assert collect_sorted_rows(table.read()) == [(at(-1), 0), (at(0), 40)]
    assert get_file_mtimes("2025-03-08") == previous_day_mtimes != {}
    assert min(get_file_mtimes("2025-03-09")).parts[-3] == "version=000000000018"
    assert table.obsolete_paths() == []

    reopened_table = DailyTable(
        spark, str(tmp_path), TIME_VALUE_SCHEMA, ["time"], time="time"
    )
    reopened_table.compact()
    assert len(reopened_table.obsolete_paths()) == 17
    assert not any(
        path in file
        for path in reopened_table.obsolete_paths()
        for file in reopened_table.read().inputFiles()
    )


def test_folder_manager_deletes_only_folders_it_owns(spark, tmp_path):
    (tmp_path / "a-foreign").mkdir()
    manager = FolderManager(spark, str(tmp_path))
    assert manager.publish("b-own", spark.range(1))
    assert not manager.publish("a-foreign", spark.range(1))
    with pytest.raises(FileExistsError):
        manager.claim("a-foreign")
    manager.retire("a-foreign")
    manager.retire_all_but([])
    assert manager.names() == ["a-foreign"]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    def exists(df):
        return Path(urlsplit(df.inputFiles()[0]).path).exists()

    outer_df = materialize(spark.range(1), "lasting")
    with scratch_space():
        scratch_df = materialize(spark.range(1), "passing")
        assert exists(scratch_df)
    assert exists(outer_df) and not exists(scratch_df)


def test_workspace_paths_resolve_against_shared_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert work_folder(spark, "job").startswith(f"{root}/job-")
    assert resolve_shared_path(spark, "state/a") == f"{root}/state/a"
    assert resolve_shared_path(spark, "hdfs:///state") == "hdfs:///state"


def test_cluster_requires_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(
        "clickguard.storage.workspace.SHARED_FOLDER_SETTING", "spark.unset.dir"
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(SettingsError, match="all executors"):
        work_folder(spark, "job")


def test_stale_write_does_not_overwrite_newer_entry(spark, tmp_path):
    block_list = BlockList(spark, str(tmp_path))
    block_list.register(writes(spark, ("x", 500, "A"), ("y", 0, "B")), Load("first"))
    block_list.register(
        writes(spark, ("x", 0, "B"), ("y", 0, "A")), Load("second"), ttl_seconds=9999
    )
    assert collect_sorted_rows(block_list.read()) == [
        ("x", at(500), "A", at(1100)),
        ("y", at(0), "B", at(600)),
    ]


@pytest.mark.parametrize(
    ("second", "alive"),
    [(-1, []), (499, ["xA", "yA"]), (599, ["xB", "yA"]), (600, ["xB"]), (1100, [])],
)
def test_entry_expires_one_ttl_after_last_write(spark, second, alive):
    writes_df = writes(spark, ("x", 0, "A"), ("x", 500, "B"), ("y", 0, "A"))
    active_df = active_entries(writes_df, lit(at(second)))
    assert [
        ip + source
        for ip, source in collect_sorted_rows(active_df, "ip", "source_stream")
    ] == alive


def test_self_cleaning_block_list_drops_expired_entries(spark, tmp_path):
    block_list = BlockList(spark, str(tmp_path), self_cleaning=True, compact_after=1)
    block_list.register(writes(spark, ("old", 0, "A")), Load("writer", 0))
    assert (block_list.read().count(), block_list.active().count()) == (1, 0)
    block_list.register(
        writes(spark, ("new", 0, "A")).withColumn("date_create", F.now()),
        Load("writer", 1),
    )
    assert (
        collect_sorted_rows(block_list.read(), "ip")
        == collect_sorted_rows(block_list.active(), "ip")
        == [("new",)]
    )


def test_purge_is_idempotent(spark, tmp_path):
    first_list = BlockList(spark, str(tmp_path / "first"))
    second_list = BlockList(spark, str(tmp_path / "second"))
    writes_df = writes(spark, ("x", 0, "A"), ("x", 500, "B"), ("y", 0, "A"))
    now = lit(at(600))
    assert collect_sorted_rows(
        purge(writes_df, now, first_list), "ip", "status", "rows_removed"
    ) == [("x", "kept", 1), ("y", "released", 1)]
    assert collect_sorted_rows(
        purge(first_list.read(), now, second_list), "ip", "status", "rows_removed"
    ) == [("x", "kept", 0)]
    assert collect_sorted_rows(second_list.read()) == collect_sorted_rows(
        first_list.read()
    )


def test_cassandra_block_list_writes_one_row_per_ip_with_ttl(spark, caplog):
    writes_df = writes(spark, ("x", 0, "A"), ("x", 5, "B"), ("", 0, "A"))
    with patch.object(DataFrameWriter, "save", autospec=True) as mock_save:
        CassandraBlockList(spark, "traffic", "blocks").register(
            writes_df, Load("writer"), ttl_seconds=90
        )
    (writer,), options = mock_save.call_args
    assert collect_sorted_rows(writer._df) == [
        ("x", at(5), "B", (MIDNIGHT + 5) * 10**6)
    ]
    assert (
        options.items()
        >= {
            "keyspace": "traffic",
            "table": "blocks",
            "ttl": "90",
            "mode": "append",
        }.items()
    )
    assert "1 writes of load writer-000000000000 name the empty address" in caplog.text
