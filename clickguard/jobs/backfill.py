"""Batch backfill that processes historical partner lines into rejects, detections and a block list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from clickguard.operators.activity import compute_window_activity
from clickguard.operators.decode import validate_records, to_events
from clickguard.settings import WindowDetection
from clickguard.storage.block_list import WINDOW_SOURCE, BlockList, to_block_writes
from clickguard.storage.tables import AppendTable, Load
from clickguard.storage.workspace import materialize


class Backfill:
    """Backfill job that writes its three output tables under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        detection: WindowDetection = WindowDetection(),
    ) -> None:
        self._detection = detection
        self.rejects = AppendTable(
            spark, f"{path}/rejects", "file_name string, line string, reason string"
        )
        self.detections = AppendTable(
            spark,
            f"{path}/detections",
            "ip string, window_start timestamp, clicks bigint, views bigint, n_categories bigint, written_at timestamp",
        )
        self.block_list = BlockList(spark, f"{path}/block_list")

    def run(self, lines: DataFrame, load: Load = Load("backfill")) -> None:
        """Validate ``lines`` (``file_name``, ``line``, ``written_at``) and run detection on them as one batch.

        A rerun of the same load writes only the outputs that are still missing.
        """
        detection = self._detection
        validated_df = validate_records(
            lines.withColumnRenamed("line", "value"), detection.time_unit
        )
        is_rejected = col("reason").isNotNull()
        parsed_df = materialize(
            validated_df.withColumn("line", when(is_rejected, col("value"))).drop(
                "value"
            ),
            "parsed",
        )
        self.rejects.append(parsed_df.filter(is_rejected), load)
        activity_df = compute_window_activity(
            to_events(parsed_df, detection.time_unit),
            detection.grid,
            latest=["written_at"],
        )
        flagged_df = self.detections.append(
            activity_df.filter(detection.rules.broken), load
        )
        self.block_list.register(
            to_block_writes(flagged_df, "written_at", WINDOW_SOURCE),
            load,
            detection.ttl_seconds,
        )

    def summary(self) -> DataFrame:
        """Return the block list, including expired entries, with detection statistics for each IP."""
        detection_stats_df = (
            self.detections.read()
            .groupBy("ip")
            .agg(
                count("*").alias("flagged_windows"),
                F.min("window_start").alias("first_window_start"),
            )
        )
        return detection_stats_df.join(
            self.block_list.read().drop("source_stream"), "ip"
        )
