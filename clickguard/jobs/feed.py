"""Ingestion from partner files to the detectors: file tailing, topic consumption, and audits of both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    octet_length,
    sha2,
    timestamp_seconds,
    unix_micros,
    when,
)

from clickguard.functions.clock import SECONDS_PER_HOUR, floor_time
from clickguard.functions.totals import sum_if
from clickguard.operators.decode import validate_records, wrap_in_envelope
from clickguard.operators.ordered import with_running
from clickguard.operators.skew import join_lookup, join_materialized_lookup
from clickguard.storage.tables import AppendTable, KeyedTable, Load, Sink
from clickguard.storage.workspace import materialize

ENVELOPE_SCHEMA = "file_name string, position bigint, run int, value string"


class FileFollower:
    """Tails files for the second feed, publishing each line appended since the last run in an envelope."""

    def __init__(self, spark: SparkSession, path: str, topic: Sink) -> None:
        self._outbox = AppendTable(spark, f"{path}/outbox", ENVELOPE_SCHEMA)
        self._positions = KeyedTable(
            spark,
            f"{path}/positions",
            "file_name string, published bigint",
            ["file_name"],
        )
        self._topic = topic

    def positions(self) -> DataFrame:
        """Return the last ``published`` position for each ``file_name``."""
        return self._positions.read()

    def run(self, lines: DataFrame) -> None:
        """Publish the ``lines`` (``file_name``, ``line`` and an increasing ``position``) past each file's checkpoint.

        Records are staged in the outbox first, so retrying an interrupted run publishes the same records.
        """
        load = self._positions.next_load("follower")
        joined = join_lookup(
            lines,
            self._positions.read(),
            ["file_name"],
            spread_by=["position"],
            how="left",
        )
        new_records = joined.filter("published IS NULL OR position > published").select(
            "file_name",
            "position",
            lit(load.number).alias("run"),
            wrap_in_envelope(col("line")).alias("value"),
        )
        staged_records = self._outbox.append(new_records, load)
        self._topic.append(staged_records, load)
        self._positions.upsert(
            staged_records.groupBy("file_name").agg(
                F.max("position").alias("published")
            ),
            load,
        )
        self._outbox.discard(load)


def _unconsumed_filter(start_offsets: DataFrame) -> Column:
    """Build a predicate for records at or past their partition's minimum start offset.

    Offsets are inlined as literals to enable file skipping. This collects one row per topic partition,
    so the result size is bounded by configuration.
    """

    def any_of(predicates: list[Column]) -> Column:
        middle = len(predicates) // 2
        return (
            any_of(predicates[:middle]) | any_of(predicates[middle:])
            if middle
            else predicates[0]
        )

    min_offsets = (
        start_offsets.groupBy("partition_id").agg(F.min("start_offset")).collect()
    )
    partition_filters = [
        (col("partition_id") == partition) & (col("record_offset") >= start)
        for partition, start in min_offsets
    ]
    return any_of([lit(False), *partition_filters])


class ConsumerGroups:
    """Stores the committed offsets and delivered records of each consumer group."""

    _KEYS = ["consumer_group", "partition_id"]
    _KEY_SCHEMA = "consumer_group string, partition_id bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.positions = KeyedTable(
            spark,
            f"{path}/positions",
            f"{self._KEY_SCHEMA}, next_offset bigint",
            self._KEYS,
        )
        self.delivered = AppendTable(
            spark,
            f"{path}/delivered",
            f"{self._KEY_SCHEMA}, record_offset bigint, arrived_at timestamp, value binary",
        )

    def import_commits(self, commits: DataFrame) -> None:
        """Import offsets from a commit log once, using the latest batch even if it rewound the offset."""
        latest_offsets = commits.groupBy(*self._KEYS).agg(
            max_by("next_offset", "batch_no").alias("next_offset")
        )
        self.positions.upsert(latest_offsets, Load("import"))

    def _starts(self, records: DataFrame) -> DataFrame:
        """Return the start offset per group and partition: the committed offset, or the log end if there is none."""
        committed_offsets = self.positions.read()
        # The number of groups is set by configuration and doesn't grow with traffic.
        groups = committed_offsets.agg(collect_set("consumer_group")).scalar()
        end_offsets = records.groupBy("partition_id").agg(
            (F.max("record_offset") + 1).alias("end")
        )
        assignments = end_offsets.withColumn("groups", groups).withColumn(
            "consumer_group", explode("groups")
        )
        start_offset = coalesce("next_offset", "end").alias("start_offset")
        return assignments.join(committed_offsets, self._KEYS, "left").select(
            *self._KEYS, start_offset
        )

    def catch_up(self, records: DataFrame) -> DataFrame:
        """Deliver each group's unconsumed records, commit its offsets, and return a report per group and partition."""
        load = self.positions.next_load("catch-up")
        start_offsets = materialize(self._starts(records), "starts")
        unconsumed = records.filter(_unconsumed_filter(start_offsets))
        candidates = join_materialized_lookup(
            unconsumed, start_offsets, ["partition_id"], spread_by=["record_offset"]
        )
        delivered = self.delivered.append(
            candidates.filter("record_offset >= start_offset"), load
        )
        report = (
            start_offsets.unionByName(delivered, allowMissingColumns=True)
            .groupBy(*self._KEYS)
            .agg(
                F.max("start_offset").alias("start_offset"),
                count("record_offset").alias("records_read"),
                sum_if(col("value").isNotNull(), octet_length("value")).alias(
                    "bytes_read"
                ),
                greatest(F.max("start_offset"), F.max("record_offset") + 1).alias(
                    "next_offset"
                ),
            )
        )
        self.positions.upsert(report, load)
        return report


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the partition's ``log_end`` offset and the consumer group's ``lag`` as of each committed batch."""
    arrivals = records.select(
        "partition_id", "arrived_at", (col("record_offset") + 1).alias("end")
    )
    timeline = commits.distinct().unionByName(arrivals, allowMissingColumns=True)
    # Records sort before commits with the same timestamp.
    order = [
        unix_micros(coalesce("arrived_at", "committed_at")),
        col("end").isNull().cast("int"),
        coalesce("end", "batch_no"),
    ]
    with_log_end = with_running(
        timeline, "log_end", F.max, "end", keys=["partition_id"], order=order
    )
    lag = greatest(col("log_end") - col("next_offset"), lit(0)).alias("lag")
    return with_log_end.filter(col("batch_no").isNotNull()).select(
        "consumer_group", "partition_id", "batch_no", "committed_at", "log_end", lag
    )


def _digest(column: str) -> Column:
    return sha2(column, 256).alias("digest")


def reconcile_delivery(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Report payloads whose counts differ between the files and the topic as ``lost``, ``repeated`` or ``foreign``.

    Only digests are shuffled, so shuffle size is independent of line length.
    """
    file_digests = lines.select(_digest("line"), "file_name")
    topic_digests = records.filter(col("value").isNotNull()).select(_digest("value"))
    in_files = col("in_files")
    in_topic = col("in_topic")
    status = (
        when(in_topic < in_files, "lost")
        .when(in_files == 0, "foreign")
        .otherwise("repeated")
    )
    return (
        file_digests.unionByName(topic_digests, allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            count("file_name").alias("in_files"),
            count_if(col("file_name").isNull()).alias("in_topic"),
            F.min("file_name").alias("first_file"),
        )
        .filter(in_files != in_topic)
        .select("digest", in_files, in_topic, status.alias("status"), "first_file")
    )


def count_rejects(lines: DataFrame) -> DataFrame:
    """Count rejected lines per partner, write hour and reason, with their share of the partner's lines that hour."""
    group_keys = ["partner", "hour_start"]
    counts = (
        validate_records(lines.withColumnRenamed("line", "value"))
        .withColumn("hour_start", floor_time("written_at", SECONDS_PER_HOUR))
        .groupBy(*group_keys, "reason")
        .agg(count("*").alias("n_lines"))
    )
    share = col("n_lines") / F.sum("n_lines").over(Window.partitionBy(*group_keys))
    return counts.withColumn("share", share).filter(col("reason").isNotNull())


def compute_file_quality(lines: DataFrame) -> DataFrame:
    """Compute valid, rejected and duplicate line counts and the event time range per partner and file."""
    distinct_lines = lines.groupBy(
        "partner", "file_name", col("line").alias("value")
    ).agg(count("*").alias("copies"))
    is_valid = col("reason").isNull()
    event_time = when(is_valid, col("unix_time"))
    n_lines = F.sum("copies")
    n_rejected = sum_if(~is_valid, "copies")
    return (
        validate_records(distinct_lines)
        .groupBy("partner", "file_name")
        .agg(
            n_lines.alias("n_lines"),
            (n_lines - n_rejected).alias("events"),
            n_rejected.alias("rejected"),
            (n_lines - count("*")).alias("repeated_lines"),
            (n_rejected / n_lines).alias("reject_share"),
            timestamp_seconds(F.min(event_time)).alias("first_event"),
            timestamp_seconds(F.max(event_time)).alias("last_event"),
        )
    )
