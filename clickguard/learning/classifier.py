"""Address-level and window-level bot classifiers, trained on labelled addresses."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when, xxhash64

from clickguard.functions.grids import SlidingGrid
from clickguard.functions.rules import event_count
from clickguard.learning.profiles import build_behaviour_profiles
from clickguard.operators.activity import window_runs
from clickguard.operators.sizing import fits_broadcast
from clickguard.storage.workspace import materialize

log = logging.getLogger(__name__)

SEED = 17

# Features are defined in SQL so that they are saved with the model. None of them uses the IP address itself.
ADDRESS_FEATURES = {
    "volume": "ln(events)",
    "clicking": "click_share",
    "breadth": "ln(n_categories)",
    "variety": "category_entropy",
    "novelty": "n_categories / events",
    "intensity": "ln(peak_minute)",
    "density": "events / active_minutes",
    "pace": "coalesce(median_gap, -1)",
    "jitter": "coalesce(gap_stddev / (median_gap + 1), -1)",
}
WINDOW_FEATURES = {
    "volume": "ln(clicks + views)",
    "clicking": "clicks / (clicks + views)",
    "breadth": "ln(n_categories)",
    "novelty": "n_categories / (clicks + views)",
}


def train(examples: DataFrame, features: Mapping[str, str], model_path: str) -> None:
    """Fit a random forest to ``is_bot`` and save it. If either class is missing, the model always scores 0.5."""
    examples = materialize(
        examples.withColumn("label", col("is_bot").cast("double")), "examples"
    )
    if examples.select("label").distinct().count() < 2:
        stages = [SQLTransformer(statement="SELECT *, 0.5D AS score FROM __THIS__")]
    else:
        feature_sql = ", ".join(
            f"CAST({sql} AS double) AS {name}" for name, sql in features.items()
        )
        stages = [
            SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
            VectorAssembler(inputCols=list(features), outputCol="features"),
            RandomForestClassifier(
                numTrees=24, maxDepth=6, minInstancesPerNode=2, seed=SEED
            ),
        ]
    Pipeline(stages=stages).fit(examples).save(model_path)


class Scorer:
    """Loads a saved model once and reuses it to score batches."""

    def __init__(self, model_path: str) -> None:
        self._model = PipelineModel.load(model_path)

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1; higher means more likely a bot."""
        scored = self._model.transform(df)
        if "score" not in scored.columns:
            scored = scored.withColumn("score", vector_to_array("probability")[1])
        return scored.select(*df.columns, "score")


def compute_held_out_auc(scored: DataFrame) -> float | None:
    """Return the ROC AUC on the held-out rows, or None if either class is missing."""
    test_df = scored.filter("held_out").select(
        "score", col("is_bot").cast("double").alias("label")
    )
    if test_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test_df)


def score_addresses(events: DataFrame, labels: DataFrame, model_path: str) -> DataFrame:
    """Fit on the training split, score every address with the saved model and log the held-out AUC."""
    labelled_profiles = materialize(
        build_behaviour_profiles(events).join(labels, "ip", "left"), "profiles"
    )
    train(labelled_profiles.filter("NOT held_out"), ADDRESS_FEATURES, model_path)
    scored = Scorer(model_path).with_score(labelled_profiles)
    log.info(
        "model %s has a held-out AUC of %s", model_path, compute_held_out_auc(scored)
    )
    split = (
        when(col("held_out"), "test")
        .when(~col("held_out"), "train")
        .otherwise("unlabelled")
    )
    return scored.select(
        "ip",
        split.alias("split"),
        "score",
        (col("score") >= 0.5).alias("predicted_bot"),
    )


def train_window_model(
    events: DataFrame,
    labels: DataFrame,
    model_path: str,
    grid: SlidingGrid = SlidingGrid(),
) -> None:
    """Train a window classifier on each address's busiest window, as a bot's low-traffic windows are uninformative."""
    train_labels = labels.filter("NOT held_out")
    # Prefilter to the training addresses. Using hashes instead of IP strings lets far more labels fit in a broadcast.
    ip_hashes = train_labels.select(xxhash64("ip").alias("_hash"))
    if fits_broadcast(ip_hashes):
        events = events.join(
            broadcast(ip_hashes), xxhash64("ip") == col("_hash"), "semi"
        )
    counts = struct(event_count().alias("events"), "n_categories", "clicks", "views")
    busiest_windows = (
        window_runs(events, grid)
        .groupBy("ip")
        .agg(F.max(counts).alias("window"))
        .select("ip", "window.*")
    )
    train(busiest_windows.join(train_labels, "ip"), WINDOW_FEATURES, model_path)
