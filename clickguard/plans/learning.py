"""IP behaviour profiles and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickguard.functions.rules import Rules
from clickguard.learning import classifier, limits, profiles, unsupervised
from clickguard.sources.tables import read_events, read_table, stream_table
from clickguard.storage.workspace import work_folder
from clickguard.streaming.scoring import LiveScores


def ip_behaviour_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, category diversity and timing regularity features for each IP."""
    return profiles.build_behaviour_profiles(read_events(spark, data_dir))


def learn_rule_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit rule thresholds to the labels and compare them with the defaults by training and held-out F1."""
    label_counts = limits.count_labels_by_peaks(
        read_events(spark, data_dir), read_table(spark, data_dir, "ip_labels")
    )
    fitted_limits = limits.fit_limits(label_counts)
    limits.save_limits(spark, fitted_limits, work_folder(spark, "limits"))
    return limits.compare_limits(
        label_counts, {"shipped": Rules(), "learned": fitted_limits}
    )


def train_bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labelled IPs and score every IP, which also catches bots below the rule thresholds."""
    labels = read_table(spark, data_dir, "ip_labels")
    return classifier.score_addresses(
        read_events(spark, data_dir), labels, work_folder(spark, "classifier")
    )


def stream_score_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the archive, score the topic's windows and return the results per IP."""
    model_path = work_folder(spark, "window_model")
    classifier.train_window_model(
        read_events(spark, data_dir),
        read_table(spark, data_dir, "ip_labels"),
        model_path,
    )
    scores = LiveScores(spark, work_folder(spark, "scores"), model_path)
    scores.job(stream_table(spark, data_dir, "topic_records")).catch_up()
    return scores.per_address()


def cluster_ip_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IPs into eight behaviour clusters without using labels."""
    return unsupervised.cluster_addresses(
        read_events(spark, data_dir), work_folder(spark, "clusters")
    )


def ip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each IP and flag the top 1% for review."""
    return unsupervised.score_anomalies(read_events(spark, data_dir))


def transition_model_surprise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the surprisal of each IP's category transitions under a model fitted to all IPs."""
    return unsupervised.score_transition_surprisal(
        read_events(spark, data_dir), work_folder(spark, "transitions")
    )
