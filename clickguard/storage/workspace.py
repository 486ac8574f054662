"""Working space on the storage that all executors share."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from clickguard.errors import SettingsError
from clickguard.storage.folders import FolderManager

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanups: ContextVar[ExitStack | None] = ContextVar("cleanups", default=None)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise SettingsError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="clickguard-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_shared_path(spark: SparkSession, path: str) -> str:
    """A configured folder that has to outlive the run; a relative one lies under ``spark.checkpoint.dir``."""
    if path.startswith("/") or urlsplit(path).scheme:
        return path
    if not (root := spark.conf.get(SHARED_FOLDER_SETTING, None)):
        raise SettingsError(
            f"set {SHARED_FOLDER_SETTING}, or give {path!r} as an absolute path"
        )
    return f"{root.rstrip('/')}/{path}"


def save(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and return a DataFrame that reads them back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` to shared storage and truncate their lineage. The result survives executor loss.

    Inside ``scratch_space``, the table is deleted when the block exits. Otherwise it is kept indefinitely.
    """
    spark = rows.sparkSession
    folders = FolderManager(spark, _get_checkpoint_root(spark))
    name = f"{prefix}-{uuid.uuid4().hex}"
    materialized_df = save(rows, folders.claim(name))
    if (cleanups := _cleanups.get()) is not None:
        cleanups.callback(folders.retire, name)
    return materialized_df


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` wrote in the block, so they don't accumulate in a service."""
    with ExitStack() as cleanups:
        cleanups.callback(_cleanups.reset, _cleanups.set(cleanups))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost partitions are recomputed from the source."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
