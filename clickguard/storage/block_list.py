"""Block list storage: one entry per IP address, with last-write-wins upserts and TTL expiry."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, unix_micros

from clickguard.functions.clock import add_seconds
from clickguard.storage.tables import KeyedTable, Load
from clickguard.storage.workspace import cached

log = logging.getLogger(__name__)

TTL_SECONDS = 600

# The source_stream values of the two detectors. The spelling must match existing block lists.
WINDOW_SOURCE = "StructedStream"
MINUTE_SOURCE = "DStream"

WRITE_COLUMNS = ("ip", "date_create", "source_stream")
ENTRY_SCHEMA = (
    "ip string, date_create timestamp, source_stream string, expires_at timestamp"
)


def to_block_writes(
    flagged_df: DataFrame, time_col: Column | str, source: str
) -> DataFrame:
    """Convert rows with an ``ip`` column to block writes from ``source``, timestamped by ``time_col``."""
    return flagged_df.select("ip", time_col, lit(source)).toDF(*WRITE_COLUMNS)


def _latest_per_ip(entries_df: DataFrame) -> DataFrame:
    latest_entry = F.max(struct("date_create", "source_stream", "expires_at"))
    return (
        entries_df.groupBy("ip").agg(latest_entry.alias("last")).select("ip", "last.*")
    )


def latest_entries(writes_df: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Return the latest write per IP by ``date_create``, breaking ties by greatest source. Nulls sort lowest."""
    return _latest_per_ip(
        writes_df.withColumn("expires_at", add_seconds("date_create", ttl_seconds))
    )


def active_entries(
    writes_df: DataFrame, as_of: Column, ttl_seconds: int = TTL_SECONDS
) -> DataFrame:
    """Return the entries active at ``as_of``. Only writes within the preceding TTL are read."""
    created_at = col("date_create")
    return latest_entries(
        writes_df.filter(
            (created_at > add_seconds(as_of, -ttl_seconds)) & (created_at <= as_of)
        ),
        ttl_seconds,
    )


class BlockStore(Protocol):
    """The block list interface used by detectors."""

    def register(
        self, writes_df: DataFrame, load: Load, ttl_seconds: int = TTL_SECONDS
    ) -> None:
        """Idempotently upsert rows with ``ip``, ``date_create`` and ``source_stream`` columns."""

    def active(self) -> DataFrame:
        """Return the entries that have not expired."""


class BlockList(KeyedTable):
    """A Parquet-backed block list. An older write never replaces a newer one, so writes may arrive out of order.

    Expired entries are retained as history unless ``self_cleaning`` is set, in which case compaction drops them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        self_cleaning: bool = False,
        compact_after: int = 32,
    ) -> None:
        super().__init__(spark, path, ENTRY_SCHEMA, ["ip"], compact_after=compact_after)
        self._self_cleaning = self_cleaning

    def _merge(self, versions_df: DataFrame) -> DataFrame:
        return _latest_per_ip(versions_df)

    def _worth_keeping(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(col("expires_at") > current_timestamp())
            if self._self_cleaning
            else df
        )

    def register(
        self, writes_df: DataFrame, load: Load, ttl_seconds: int = TTL_SECONDS
    ) -> None:
        """Upsert the latest write for each IP."""
        self.upsert(latest_entries(writes_df, ttl_seconds), load)

    def active(self) -> DataFrame:
        """Return the entries that have not expired."""
        return self.read().filter(col("expires_at") > current_timestamp())


@dataclass(frozen=True)
class CassandraBlockList:
    """A block list backed by a Cassandra table keyed by ``ip``, using native TTL expiry.

    Requires the Spark Cassandra Connector on the classpath and ``spark.cassandra.connection.host``.
    """

    FORMAT = "org.apache.spark.sql.cassandra"

    spark: SparkSession = field(repr=False)
    keyspace: str
    table: str

    def register(
        self, writes_df: DataFrame, load: Load, ttl_seconds: int = TTL_SECONDS
    ) -> None:
        """Insert with a TTL. Using ``date_create`` as the write time makes this idempotent and order-independent.

        Cassandra rejects empty keys, so writes with an empty IP are skipped and their count is logged.
        """
        options = {
            "keyspace": self.keyspace,
            "table": self.table,
            "ttl": str(ttl_seconds),
            "writetime": "written",
        }
        with cached(writes_df.select(*WRITE_COLUMNS)) as cached_df:
            if empty_ip_count := cached_df.filter(col("ip") == "").count():
                log.warning(
                    "%d writes of load %s name the empty address, which Cassandra can't store",
                    empty_ip_count,
                    load,
                )
            entries_df = latest_entries(cached_df.filter(col("ip") != ""), ttl_seconds)
            output_df = entries_df.select(
                *WRITE_COLUMNS, unix_micros("date_create").alias("written")
            )
            output_df.write.save(format=self.FORMAT, mode="append", **options)

    def active(self) -> DataFrame:
        """Return the whole table, since Cassandra already excludes expired rows."""
        return self.spark.read.load(
            format=self.FORMAT, keyspace=self.keyspace, table=self.table
        )
