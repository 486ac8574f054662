"""Size limits for tasks and broadcasts, and detection of the hot keys that exceed them."""

from __future__ import annotations

import logging
import math
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, row_number
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from clickguard.storage.workspace import cached

log = logging.getLogger(__name__)

# Session config keys and their defaults.
ROWS_PER_TASK = "spark.clickguard.rowsPerTask"
BROADCAST_BYTES = "spark.clickguard.broadcastBytes"
BYTES_PER_TASK = "spark.clickguard.bytesPerTask"
_DEFAULTS = {
    ROWS_PER_TASK: 250_000,
    BROADCAST_BYTES: 64 * 1024 * 1024,
    BYTES_PER_TASK: 16 * 1024 * 1024,
}

# Whether streams with large state use RocksDB, unless a state store is already configured. Enabled for large tables.
OFF_HEAP_STATE = "spark.clickguard.offHeapState"
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Share one memory budget across all stores on an executor, regardless of the partition count.
    "rocksdb.boundedMemoryUsage": "true",
    # Tracking the row count costs an extra read per write.
    "rocksdb.trackTotalNumberOfRows": "false",
}
_startup_lock = threading.Lock()

# Size of a post-shuffle task relative to a scan task. It is smaller because it explodes panes into their windows.
_SHUFFLED_SHARE = 1 / 4
# Approximate ratio of shuffle size to Parquet size.
_SHUFFLE_GROWTH = 2

# Number of rows to sample per task-sized partition.
PROBES_PER_TASK = 16

# Split points are embedded in the query plan, so their number is capped. The target size of a range partition is thus
# at least 1/MAX_CUTS of all rows, which is below the average task size unless a shuffle has more partitions than that.
MAX_CUTS = 50_000

_FIXED_WIDTH = (BooleanType, NumericType, TimestampType)


def get_size_limit(df: DataFrame, conf_key: str) -> int:
    """Return the value of ``ROWS_PER_TASK`` or ``BROADCAST_BYTES`` from the DataFrame's session."""
    return int(df.sparkSession.conf.get(conf_key, str(_DEFAULTS[conf_key])))


def configure_task_sizing(spark: SparkSession, table_bytes: int) -> None:
    """Configure the session so that larger tables produce more tasks rather than larger ones.

    Spark sizes tasks by compressed bytes and never adds shuffle partitions, but an event takes about ten bytes on
    disk and a kilobyte in its window aggregates. Settings are only adjusted towards smaller tasks, and are not restored
    because queries are planned later. This is a no-op if the table fits in one task or ``BYTES_PER_TASK`` is 0.
    """
    scan_bytes = int(spark.conf.get(BYTES_PER_TASK, str(_DEFAULTS[BYTES_PER_TASK])))
    if not 0 < scan_bytes < table_bytes:
        return
    shuffle_bytes = math.ceil(scan_bytes * _SHUFFLED_SHARE)
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": scan_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": shuffle_bytes,
    }
    for conf_key, limit in limits.items():
        spark.conf.set(conf_key, min(limit, parse_bytes(spark.conf.get(conf_key))))
    partitions = math.ceil(table_bytes * _SHUFFLE_GROWTH / shuffle_bytes)
    spark.conf.set(
        "spark.sql.shuffle.partitions",
        max(partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    spark.conf.set(OFF_HEAP_STATE, spark.conf.get(OFF_HEAP_STATE, "true"))


@contextmanager
def fitting_state_store(spark: SparkSession, large_state: bool) -> Iterator[None]:
    """Temporarily configure the state store for a stream started inside this context.

    The stream copies the session config at startup, and the original config is restored on exit. Spark's default
    store keeps every row on the heap and can't spill. An existing checkpoint keeps the store it was created with.
    """
    with _startup_lock, ExitStack() as stack:
        use_rocksdb = (
            large_state and spark.conf.get(OFF_HEAP_STATE, "false").lower() == "true"
        )
        if (
            use_rocksdb
            and spark.conf.get(f"{_STATE_STORE}.providerClass", None) is None
        ):
            for name, value in _ROCKSDB.items():
                if spark.conf.get(conf_key := f"{_STATE_STORE}.{name}", None) is None:
                    spark.conf.set(conf_key, value)
                    stack.callback(spark.conf.unset, conf_key)
        yield


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df`` fits the broadcast limit; its Parquet size can be far smaller."""
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    size_aggs = [
        F.sum(octet_length(col(name).cast("string"))) for name in variable_width_cols
    ]
    sizes = df.agg(count("*") * 8 * (len(df.columns) + 1), *size_aggs).first()
    return sum(size or 0 for size in sizes) <= get_size_limit(df, BROADCAST_BYTES)


def find_split_points(df: DataFrame) -> list[Row]:
    """Return sorted split points that divide hot keys into task-sized range partitions. Other keys are not split.

    The first column is the key and the rest define its sort order. Split points come from a random sample and only
    affect how work is distributed across tasks, never the results.
    """
    rows_per_task = get_size_limit(df, ROWS_PER_TASK)
    with cached(df.sample(min(1.0, PROBES_PER_TASK / rows_per_task), seed=1)) as sample:
        sample_size = sample.count()
        stride = max(PROBES_PER_TASK, math.ceil(sample_size / MAX_CUTS))
        if sample_size <= stride:
            return []
        if stride > PROBES_PER_TASK:
            log.warning(
                "pieces will have about %d rows instead of %d",
                rows_per_task * stride // PROBES_PER_TASK,
                rows_per_task,
            )
        row_index = (
            row_number().over(Window.partitionBy(df.columns[0]).orderBy(*df.columns))
            - 1
        )
        split_points = sample.withColumn("_before", row_index).filter(
            f"_before > 0 AND _before % {stride} = 0"
        )
        return sorted(split_points.drop("_before").collect())
