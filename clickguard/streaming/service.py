"""Run a detector as a service, or a set of detector profiles, configured from properties files."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickguard.operators.decode import validate_arrivals, to_events
from clickguard.settings import Detection, Properties, WindowDetection
from clickguard.sources.topic import FolderTopic, KafkaTopic
from clickguard.storage.block_list import BlockList, BlockStore, CassandraBlockList
from clickguard.storage.tables import empty_dataframe
from clickguard.storage.workspace import cached, resolve_shared_path
from clickguard.streaming.findings import Findings
from clickguard.streaming.job import MicroBatch, StreamJob, catch_up_concurrently
from clickguard.streaming.minute_detector import (
    build_minute_detector_job,
    minute_detector,
)
from clickguard.streaming.monitor import with_observed_metrics
from clickguard.streaming.rejects import Rejects
from clickguard.streaming.sessions import Backlog
from clickguard.streaming.window_detector import (
    build_window_detector_job,
    window_detector,
)

log = logging.getLogger(__name__)

MAX_CONCURRENT_PROFILES = 4


def detector(
    records: DataFrame,
    checkpoint: str,
    block_list: BlockStore | None,
    detection: Detection,
    findings: Findings | None = None,
) -> StreamJob:
    """Build a window or minute detector job, depending on the type of ``detection``."""
    build_job = (
        window_detector if isinstance(detection, WindowDetection) else minute_detector
    )
    return build_job(records, checkpoint, block_list, detection, findings)


def with_processing_time(validated_df: DataFrame, heartbeat: bool = False) -> DataFrame:
    """Set ``arrived_at`` to the batch timestamp, so that block expiry and idle timeouts use processing time.

    Spark checkpoints that timestamp, so replays are deterministic. With ``heartbeat``, one empty record
    per second keeps time advancing while the topic is idle.
    """
    if heartbeat:
        ticks = (
            validated_df.sparkSession.readStream.format("rate")
            .options(rowsPerSecond=1, numPartitions=1)
            .load()
        )
        validated_df = validated_df.unionByName(
            ticks.select(lit("missing_field").alias("reason")), allowMissingColumns=True
        )
    return validated_df.withColumn("arrived_at", current_timestamp())


def configured_topic(
    properties: Properties, detection_cls: type[Detection]
) -> KafkaTopic | FolderTopic:
    """Return the detector's Kafka topic, or a folder-backed topic if ``topic.dir`` is set."""
    if folder := properties.values.get(f"{detection_cls.PREFIX}.topic.dir"):
        return FolderTopic(folder)
    if properties.values.get("enable.auto.commit") == "true":
        log.warning(
            "enable.auto.commit is ignored: topic positions are kept in the checkpoint"
        )
    return KafkaTopic(
        servers=properties.text(f"{detection_cls.PREFIX}.kafka.bootstrap.server"),
        name=properties.text(f"{detection_cls.PREFIX}.kafka.topic.name"),
        group=properties.values.get(f"{detection_cls.PREFIX}.kafka.consumer.group"),
        start_at=properties.choice(
            "auto.offset.reset", {"latest": "latest", "earliest": "earliest"}, "latest"
        ),
    )


def configured_block_list(
    spark: SparkSession, properties: Properties, detection_cls: type[Detection]
) -> BlockStore:
    """A detector's Cassandra table, or the Parquet list that ``block.list.dir`` puts in its place."""
    if folder := properties.values.get(f"{detection_cls.PREFIX}.block.list.dir"):
        return BlockList(spark, folder, self_cleaning=True)
    keyspace, table = (
        properties.text(f"{detection_cls.PREFIX}.cassandra.{part}.name")
        for part in ("keyspace", "table")
    )
    return CassandraBlockList(spark, keyspace, table)


@dataclass(frozen=True)
class Deployment:
    """A detector's settings, source topic, block list, checkpoint location and trigger interval."""

    detection: Detection
    topic: KafkaTopic | FolderTopic
    block_list: BlockStore
    checkpoint: str
    trigger_seconds: int

    @classmethod
    def from_properties(
        cls, spark: SparkSession, properties: Properties, detection_cls: type[Detection]
    ) -> Deployment:
        """Build a deployment from ``properties``, validating and logging all settings."""
        deployment = cls(
            detection=detection_cls.from_properties(properties),
            topic=configured_topic(properties, detection_cls),
            block_list=configured_block_list(spark, properties, detection_cls),
            checkpoint=resolve_shared_path(
                spark, properties.text(f"{detection_cls.PREFIX}.checkpoint.dir")
            ),
            trigger_seconds=detection_cls.trigger_seconds(properties),
        )
        log.info("effective settings: %s", deployment)
        return deployment

    def start(self, spark: SparkSession, once: bool = False) -> StreamingQuery:
        """Start a query that runs until stopped or, with ``once``, until the available records are processed.

        Use ``monitor.monitor_query`` to track its health.
        """
        job = live_detector(
            self.topic.stream(spark), self.checkpoint, self.block_list, self.detection
        )
        return job.start(None if once else self.trigger_seconds)


def validating_detector(
    records: DataFrame,
    checkpoint: str,
    block_list: BlockStore,
    detection: Detection,
    reject_store: Rejects,
    wall_clock: bool = False,
) -> StreamJob:
    """Build a job that runs detection on valid records and routes all others to ``reject_store``.

    Events timestamped far after their arrival are also rejected, so clock skew can't make all other events late.
    Each batch reports the observed metrics that the monitor reads.
    """
    is_windowed = isinstance(detection, WindowDetection)
    validated_df = (
        validate_arrivals(records, detection.time_unit)
        if is_windowed
        else validate_arrivals(records)
    )
    timestamped_df = (
        with_processing_time(
            validated_df, heartbeat=not is_windowed and detection.rewrite_on_timeout
        )
        if wall_clock
        else validated_df
    )
    if is_windowed:
        events = to_events(timestamped_df.filter(isnull("reason")), detection.time_unit)
        job = build_window_detector_job(events, checkpoint, block_list, detection)
    else:
        backlog = (
            Backlog.of_checkpoint(records.sparkSession, checkpoint)
            if wall_clock
            else None
        )
        job = build_minute_detector_job(
            timestamped_df, checkpoint, block_list, detection, backlog=backlog
        )

    # Union the detection results and audit records into one stream so that they share a checkpoint. Accepted
    # records only need their arrival time.
    rejected = when(
        isnotnull("reason"), struct(*records.drop("arrived_at").columns, "reason")
    )
    audit_df = with_observed_metrics(validated_df).select(
        "arrived_at", rejected.alias("rejected")
    )
    combined_df = job.stream.select(struct("*").alias("verdict")).unionByName(
        audit_df, allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        with cached(batch_df):
            job.on_step(
                batch_df.filter(isnotnull("verdict")).select("verdict.*"), micro_batch
            )
            reject_store.add(
                batch_df.filter(isnull("verdict")).select("arrived_at", "rejected.*"),
                micro_batch.load,
            )

    return StreamJob(
        combined_df,
        checkpoint,
        process_batch,
        job.output_mode,
        large_state=job.large_state,
    )


def live_detector(
    records: DataFrame, checkpoint: str, block_list: BlockStore, detection: Detection
) -> StreamJob:
    """Build a processing-time ``validating_detector`` with its ``Rejects`` at ``<checkpoint>/rejects``."""
    reject_store = Rejects(records.sparkSession, f"{checkpoint}/rejects")
    return validating_detector(
        records, checkpoint, block_list, detection, reject_store, wall_clock=True
    )


def run_profiles(
    records: DataFrame, profiles: Iterable[tuple[str, Detection]], path: str
) -> DataFrame:
    """Run each profile's detector over the available ``records``, with its own checkpoint and block list.

    Returns one row per ``profile`` and ``ip`` with its number of ``flags`` and its ``expires_at``.
    """
    spark = records.sparkSession
    results = [
        empty_dataframe(
            spark,
            StructType.fromDDL(
                "profile string, ip string, flags bigint, expires_at timestamp"
            ),
        )
    ]
    for group in batched(profiles, MAX_CONCURRENT_PROFILES):
        jobs, outputs = [], []
        for profile, detection in group:
            # Profile names can contain arbitrary characters, so use a hash as the directory name.
            profile_dir = f"{path}/{hashlib.sha256(profile.encode()).hexdigest()[:16]}"
            block_list = BlockList(spark, f"{profile_dir}/block_list")
            findings = Findings(spark, f"{profile_dir}/findings")
            jobs.append(
                detector(
                    records,
                    f"{profile_dir}/checkpoint",
                    block_list,
                    detection,
                    findings,
                )
            )
            outputs.append((profile, block_list, findings))
        catch_up_concurrently(*jobs)
        for profile, block_list, findings in outputs:
            blocked_df = findings.per_address().join(block_list.read(), "ip")
            results.append(blocked_df.select(lit(profile), "ip", "flags", "expires_at"))
    return reduce(DataFrame.union, results)
