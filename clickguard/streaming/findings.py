"""History of flagged windows. Unlike the block list, findings are stored separately for each detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from clickguard.jobs.blocking import detector_agreement
from clickguard.jobs.detection import find_flagged_runs
from clickguard.settings import MinuteDetection
from clickguard.storage.tables import DailyTable, Load


class Findings:
    """Stores a detector's flagged windows, each with its counts and the ``run`` that last wrote it.

    The minute-state detector can flag several sessions of the same window, distinguished by ``opened_at``.
    """

    _SCHEMA = (
        "ip string, window_start timestamp, opened_at timestamp, run int, "
        "clicks bigint, views bigint, n_categories bigint, last_arrival timestamp"
    )

    def __init__(self, spark: SparkSession, path: str, run: int = 1) -> None:
        self._table = DailyTable(
            spark,
            path,
            self._SCHEMA,
            ["ip", "window_start", "opened_at"],
            time="window_start",
        )
        self._run = run

    def record(self, flagged_df: DataFrame, load: Load) -> None:
        """Upsert the windows that a batch updated and flagged."""
        self._table.upsert(flagged_df.withColumn("run", lit(self._run)), load)

    def read(self) -> DataFrame:
        """Return the latest record for every window that was ever flagged."""
        return self._table.read()

    def per_address(self) -> DataFrame:
        """Return each IP's number of findings (``flags``) and their earliest ``last_arrival`` (``first``)."""
        return (
            self.read()
            .groupBy("ip")
            .agg(count("*").alias("flags"), F.min("last_arrival").alias("first"))
        )


def compare_findings(window_findings: Findings, minute_findings: Findings) -> DataFrame:
    """For each IP flagged by either detector, return the agreement status, flag counts and first flag times."""
    window_df = window_findings.per_address().toDF(
        "ip", "structured_flags", "structured_first"
    )
    minute_df = minute_findings.per_address().toDF(
        "ip", "dstream_flags", "dstream_first"
    )
    status = detector_agreement(
        col("structured_flags") > 0, col("dstream_flags") > 0
    ).alias("status")
    joined_df = window_df.join(minute_df, "ip", "full").fillna(0)
    return joined_df.select(
        "ip",
        status,
        "structured_flags",
        "dstream_flags",
        "structured_first",
        "dstream_first",
    )


def explain_disagreements(
    comparison_df: DataFrame,
    events_df: DataFrame,
    detection: MinuteDetection = MinuteDetection(),
) -> DataFrame:
    """Return the IPs from ``compare_findings`` that only one detector flagged, each with a ``cause``.

    The minute-state detector differs in two ways. If it would give the same result without state timeouts,
    the cause is its ``longer_window``. Otherwise an ``idle_timeout`` split the IP's events.
    """
    no_timeout_df = (
        find_flagged_runs(events_df, detection.grid.as_sliding(), detection.rules)
        .groupBy("ip")
        .count()
    )
    is_same_result = col("count").isNotNull() == (col("dstream_flags") > 0)
    cause = (
        when(is_same_result, "longer_window").otherwise("idle_timeout").alias("cause")
    )
    return (
        comparison_df.filter(col("status") != "both")
        .join(no_timeout_df, "ip", "left")
        .select("ip", "status", cause)
    )
