"""A window detector that uses a trained model instead of fixed rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from clickguard.learning.classifier import Scorer
from clickguard.operators.decode import decode_events
from clickguard.settings import WindowDetection
from clickguard.storage.tables import DailyTable
from clickguard.streaming.job import MicroBatch, StreamJob
from clickguard.streaming.window_detector import windowed_counts


class LiveScores:
    """Maintains the latest score per IP and window, using the model saved by ``train_window_model``."""

    def __init__(self, spark: SparkSession, path: str, model_path: str) -> None:
        self._checkpoint = f"{path}/checkpoint"
        self._scorer = Scorer(model_path)
        schema = "ip string, window_start timestamp, score double"
        self._scores = DailyTable(
            spark, f"{path}/scores", schema, ["ip", "window_start"], time="window_start"
        )

    def job(
        self, records: DataFrame, detection: WindowDetection = WindowDetection()
    ) -> StreamJob:
        """Build the streaming job that scores the windows updated by each batch."""

        def upsert_scores(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
            self._scores.upsert(self._scorer.with_score(batch_df), micro_batch.load)

        counts = windowed_counts(decode_events(records, detection.time_unit), detection)
        return StreamJob(
            counts, self._checkpoint, upsert_scores, "update", large_state=True
        )

    def per_address(self) -> DataFrame:
        """Return the window count and maximum score for each IP."""
        return (
            self._scores.read()
            .groupBy("ip")
            .agg(count("*").alias("n_windows"), F.max("score").alias("score"))
        )
