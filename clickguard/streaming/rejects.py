"""Quarantine and count the records that a running detector rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull

from clickguard.functions.clock import SECONDS_PER_MINUTE, floor_time
from clickguard.operators.activity import sum_aggs
from clickguard.operators.decode import REASONS
from clickguard.storage.tables import AppendTable, DailyTable, Load
from clickguard.streaming.ingest import REJECTED_SCHEMA

# Alert when more than 1 in N records is rejected.
ALERT_RATE_DENOMINATOR = 10


def reject_counts() -> list[Column]:
    """Return aggregates over validated records: the total as ``records``, plus one count per reject reason."""
    return [
        count("*").alias("records"),
        *(count_if(col("reason") == name).alias(name) for name in REASONS),
    ]


class _MinuteCounts(DailyTable):
    def _merge(self, versions: DataFrame) -> DataFrame:
        return versions.groupBy(*self._keys).agg(*sum_aggs("records", *REASONS))


class Rejects:
    """Stores rejected records and their reasons in ``quarantine``, along with counts per arrival minute."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.quarantine = AppendTable(
            spark, f"{path}/quarantine", f"{REJECTED_SCHEMA}, arrived_at timestamp"
        )
        schema = ", ".join(
            [
                "minute_start timestamp",
                *(f"{name} bigint" for name in ("records", *REASONS)),
            ]
        )
        self._counts = _MinuteCounts(
            spark, f"{path}/counts", schema, ["minute_start"], time="minute_start"
        )

    def add(self, validated_df: DataFrame, load: Load) -> None:
        """Quarantine rejected records and update the per-minute counts. Idempotent for a given load."""
        self.quarantine.append(validated_df.filter(isnotnull("reason")), load)
        by_minute = validated_df.groupBy(
            floor_time("arrived_at", SECONDS_PER_MINUTE).alias("minute_start")
        )
        self._counts.upsert(by_minute.agg(*reject_counts()), load)

    def per_minute(self) -> DataFrame:
        """Return each minute's total and accepted counts, reject counts by reason, and ``alert`` flag."""
        records = col("records")
        rejected = sum(map(col, REASONS))
        metrics = {
            "accepted": records - rejected,
            "alert": ALERT_RATE_DENOMINATOR * rejected > records,
        }
        return (
            self._counts.read()
            .withColumns(metrics)
            .select("minute_start", records, "accepted", *REASONS, "alert")
        )
