"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clickguard.operators.sizing import BROADCAST_BYTES, ROWS_PER_TASK
from clickguard.session import STARTUP_SETTINGS
from clickguard.sources.tables import SCHEMAS
from tests.odd_tables import generate_edge_case_tables
from tests.support import append_rows

# On small inputs the optimising JIT compiler costs more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session whose time zone has a DST transition during the archived day."""
    settings = {
        **STARTUP_SETTINGS,
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large inputs by disabling broadcast joins and targeting 20 rows per task."""
    session = spark.newSession()
    for key, value in {
        ROWS_PER_TASK: 20,
        BROADCAST_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def archives() -> Path:
    """Return the directory containing the archived tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for table, rows in generate_edge_case_tables().items():
        append_rows(data_dir, table, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_rows(data_dir, table, [])
    return str(data_dir)
