"""SparkSession setup with configuration tuned for this package's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can't be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Jobs and micro-batches share most of their generated code. These two settings avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Collecting category sets would otherwise fall back from hash to sort-based aggregation after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "100000",
    # Window state grows with the number of active IPs, so it is stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "clickguard", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    ``overrides`` take precedence over all defaults here, and ``spark-submit`` options over the preferred settings.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    sc = spark.sparkContext
    defaults = dict(PREFERRED_SETTINGS)
    if sc.master.startswith("local"):
        # A stream opens one state store per shuffle partition, and the default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for key, value in defaults.items():
        if key not in (overrides or {}) and not sc.getConf().contains(key):
            spark.conf.set(key, value)
    return spark
