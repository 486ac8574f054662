"""Message topics backed by Kafka or by a Parquet folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from clickguard.sources.files import file_stream_reader
from clickguard.storage.folders import FolderManager
from clickguard.storage.tables import AppendTable, Load


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the archived topic schema."""
    return records.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("arrived_at"),
        "value",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    ``start_at`` only applies to the first run; later runs resume from the checkpointed offsets.
    """

    servers: str
    name: str
    group: str | None = None
    start_at: str = "latest"

    def read_options(self, parallelism: int) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.start_at,
            "fetchOffset.numRetries": "3",
            # Split offset ranges so that few or skewed topic partitions don't limit parallelism.
            "minPartitions": str(parallelism),
        }
        return options | ({"kafka.group.id": self.group} if self.group else {})

    def write_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records as they are published."""
        options = self.read_options(spark.sparkContext.defaultParallelism)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def append(self, df: DataFrame, load: Load) -> None:
        """Publish the ``value`` column with at-least-once delivery: a replayed load is published again."""
        df.select("value").write.save(format="kafka", **self.write_options())


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet folder, with exactly-once delivery. Records include their source file name."""

    SCHEMA = "file_name string, arrived_at timestamp, value binary"

    path: str

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records as they are published. A consumer may start before the first producer."""
        FolderManager(spark, self.path).ensure()
        return (
            file_stream_reader(spark)
            .schema(self.SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published records as a batch DataFrame."""
        return AppendTable(spark, self.path, self.SCHEMA).read()

    def append(self, df: DataFrame, load: Load) -> None:
        """Publish the ``value`` column idempotently: a load that was already published is skipped."""
        records = df.withColumns(
            {"arrived_at": current_timestamp(), "value": col("value").cast("binary")}
        )
        AppendTable(df.sparkSession, self.path, self.SCHEMA).append(records, load)
