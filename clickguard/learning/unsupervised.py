"""Unsupervised models: address clustering, anomaly detection and category transition surprisal."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    log,
    log1p,
    log2,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from clickguard.jobs.traffic import count_address_transitions
from clickguard.learning.profiles import build_behaviour_profiles, build_volume_profiles
from clickguard.operators.ordered import with_rank
from clickguard.operators.skew import join_lookup, with_group_totals
from clickguard.storage.workspace import materialize, save

SEED = 17


def _compute_scaling_stats(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Return one row with each feature's ``mean`` and population standard deviation (``spread``, null if constant)."""

    def build_stats_struct(feature: Column) -> Column:
        stddev = when(F.min(feature) < F.max(feature), stddev_pop(feature))
        return struct(avg(feature).alias("mean"), stddev.alias("spread"))

    return df.agg(
        *[build_stats_struct(feature).alias(name) for name, feature in features.items()]
    )


def _standardise(
    features: Mapping[str, Column], scaling_stats: DataFrame
) -> list[Column]:
    """Convert the features to z-scores. Constant features and null values become 0."""
    stats = scaling_stats.first()
    return [
        coalesce((feature - lit(stats[name].mean)) / lit(stats[name].spread), lit(0.0))
        for name, feature in features.items()
    ]


def cluster_addresses(
    events: DataFrame, model_path: str, n_clusters: int = 8
) -> DataFrame:
    """Assign each address a k-means ``cluster`` and compute its ``distance`` from the mean of that cluster's members.

    The scaling statistics and the centroids are saved under ``model_path``.
    """
    features = {
        "click_share": col("click_share"),
        **{
            f"log_{name}": log(name)
            for name in ("events", "n_categories", "peak_minute")
        },
    }
    profiles = materialize(build_volume_profiles(events), "profiles")
    scaling_stats = save(
        _compute_scaling_stats(profiles, features), f"{model_path}/scaling"
    )
    points = profiles.select(
        "ip", "events", array(*_standardise(features, scaling_stats)).alias("point")
    )
    if profiles.isEmpty():
        assignments = points.withColumn("cluster", lit(0))
    else:
        vectors = points.withColumn("features", array_to_vector("point"))
        assignments = (
            KMeans(k=n_clusters, predictionCol="cluster", seed=SEED, tol=0.01)
            .fit(vectors)
            .transform(vectors)
        )

    dims = range(len(features))
    mean = array(*[avg(col("point")[dim]) for dim in dims])
    centroids = save(
        assignments.groupBy("cluster").agg(mean.alias("centre")),
        f"{model_path}/centres",
    )
    distance = sqrt(sum((col("point")[dim] - col("centre")[dim]) ** 2 for dim in dims))
    # Safe to broadcast: there are at most ``n_clusters`` centroids.
    return assignments.join(broadcast(centroids), "cluster").select(
        "ip", "events", "cluster", distance.alias("distance")
    )


def score_anomalies(events: DataFrame, review_percent: int = 1) -> DataFrame:
    """Score addresses by distance from the mean profile and mark the top ``review_percent`` percent ``for_review``.

    Only bot-like deviations count: a higher rate, more categories, a higher click share or more regular timing.
    Very brief visitors are outliers too, but aren't worth a manual review.
    """
    features = {
        "intensity": log("peak_minute"),
        "breadth": log("n_categories"),
        # Shrink small samples towards 0, so that 2 clicks out of 2 score lower than 100 out of 100.
        "clicking": col("click_share") * col("events") / (col("events") + 4),
        "pace": -log1p("median_gap"),
        "regularity": when(col("events") > 4, -log1p("gap_stddev")),
    }
    profiles = materialize(build_behaviour_profiles(events), "profiles")
    clipped_z_scores = [
        greatest(z, lit(0.0))
        for z in _standardise(features, _compute_scaling_stats(profiles, features))
    ]
    scored = profiles.select(
        "ip", "events", sqrt(sum(z**2 for z in clipped_z_scores)).alias("score")
    )
    for_review = (col("rank") - 1) * 100 < profiles.count() * review_percent
    return with_rank(scored, -col("score"), col("ip")).select(
        *scored.columns, for_review.alias("for_review")
    )


def score_transition_surprisal(events: DataFrame, model_path: str) -> DataFrame:
    """Compute each address's mean transition surprisal, in bits, under a Markov model fitted to all addresses.

    Each address counts once per distinct transition, so a high-volume address can't bias the model towards its own
    behaviour. The model uses add-one smoothing and is saved at ``model_path``.
    """
    transition_key = ["from_category", "to_category"]
    transitions = materialize(count_address_transitions(events), "moves")
    n_categories = events.agg(count_distinct("category_id")).scalar()
    outgoing_total = F.sum("count").alias("leaving")
    counts = with_group_totals(
        transitions.groupBy(*transition_key).count(),
        ["from_category"],
        outgoing_total,
        spread_by=["to_category"],
    )
    probability = (col("count") + 1) / (col("leaving") + n_categories)
    model = save(
        counts.select(*transition_key, probability.alias("probability")), model_path
    )
    total_surprisal = F.sum(col("transitions") * log2(1 / col("probability")))
    return (
        join_lookup(transitions, model, transition_key, spread_by=["ip"])
        .groupBy("ip")
        .agg(
            F.sum("transitions").alias("transitions"),
            (total_surprisal / F.sum("transitions")).alias("surprise"),
        )
    )
