"""Tests for the ML jobs: quality on held-out labels, and agreement with brute force where an exact answer exists."""

from __future__ import annotations

import random
from dataclasses import astuple, replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from clickguard import Rules
from clickguard.learning import classifier, limits
from clickguard.learning.profiles import build_volume_profiles
from clickguard.plans import learning
from clickguard.settings import Properties
from clickguard.sources.tables import read_events, read_table
from tests.odd_tables import EDGE_CASE_IPS
from tests.support import (
    MIDNIGHT,
    at,
    append_rows,
    create_df,
    collect_sorted_rows,
    encode_message,
)

PEAKS_SCHEMA = "peak_events long, peak_ratio long, peak_categories long, held_out boolean, bots long, people long"


def population(rng):
    """Generate messages and labels for humans and for bots that stay under the fixed limits, plus some invalid rows."""
    messages = [
        (None, 1, "a", "click"),
        (MIDNIGHT, None, "b", "view"),
        (MIDNIGHT, 1, None, "view"),
    ]
    labels = []
    for i, ip in enumerate([*EDGE_CASE_IPS, *map(str, range(200))]):
        is_bot = i % 5 == 0
        unix_time = MIDNIGHT + rng.randrange(3600)
        labels.append((ip, is_bot, i % 3 == 0))
        for _ in range(rng.randrange(20, 60) if is_bot else rng.randrange(1, 25)):
            unix_time += 3 if is_bot else rng.randrange(90)
            action = "click" if rng.random() < (0.6 if is_bot else 0.25) else "view"
            messages.append((unix_time, rng.randrange(5), ip, action))
    return messages, [*labels, ("without traffic", True, False)]


@pytest.fixture(scope="module", params=["built", "archive"])
def data_dir(request, archives, tmp_path_factory):
    if request.param == "archive":
        return str(archives / "sf0.01")
    base_dir, (messages, labels) = tmp_path_factory.mktemp("population"), population(
        random.Random(9)
    )
    live_messages, _ = population(random.Random(10))
    append_rows(
        base_dir,
        "messages",
        [(msg_id, *row, "p", at(0)) for msg_id, row in enumerate(messages)],
    )
    append_rows(
        base_dir,
        "topic_records",
        [
            (0, offset, at(0), encode_message(*row).encode())
            for offset, row in enumerate(live_messages)
        ],
    )
    append_rows(base_dir, "ip_labels", labels)
    return str(base_dir)


def compute_holdout_auc(spark, data_dir, scores_df):
    labelled = collect_sorted_rows(
        scores_df.join(
            read_table(spark, data_dir, "ip_labels").where("held_out"), "ip"
        ),
        "is_bot",
        "score",
    )
    bot_scores, human_scores = (
        [score for is_bot, score in labelled if is_bot == label]
        for label in (True, False)
    )
    return (np.sign(np.subtract.outer(bot_scores, human_scores)).mean() + 1) / 2


def test_classifier_separates_held_out_ips(spark, data_dir):
    scores_df = learning.train_bot_classifier(spark, data_dir)
    assert compute_holdout_auc(spark, data_dir, scores_df) >= 0.85
    assert collect_sorted_rows(scores_df, "ip") == collect_sorted_rows(
        read_events(spark, data_dir).select("ip").distinct()
    )
    assert all(
        0 <= score <= 1 and predicted_bot == (score >= 0.5)
        for score, predicted_bot in collect_sorted_rows(
            scores_df, "score", "predicted_bot"
        )
    )


def test_held_out_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    bots_held_out_df = read_table(spark, odd_dir, "ip_labels").withColumn(
        "held_out", col("is_bot")
    )
    scores_df = classifier.score_addresses(
        read_events(spark, odd_dir), bots_held_out_df, str(tmp_path / "model")
    )
    assert set(collect_sorted_rows(scores_df, "split", "score")) == {
        ("train", 0.5),
        ("test", 0.5),
        ("unlabelled", 0.5),
    }


def test_streaming_window_model_separates_held_out_ips(spark, data_dir):
    assert (
        compute_holdout_auc(
            spark, data_dir, learning.stream_score_with_model(spark, data_dir)
        )
        >= 0.8
    )


def test_anomaly_scores_detect_bots_without_labels_and_flag_top_one_percent(
    spark, data_dir
):
    scores_df = learning.ip_anomaly_scores(spark, data_dir)
    assert compute_holdout_auc(spark, data_dir, scores_df) >= 0.8
    review_flags = [
        for_review
        for *_, for_review in collect_sorted_rows(
            scores_df.select(-col("score"), "ip", "for_review")
        )
    ]
    assert review_flags == [
        rank < len(review_flags) / 100 for rank in range(len(review_flags))
    ]


def test_clusters_are_compact_and_distances_are_to_centroids(spark, data_dir):
    clustered_df = learning.cluster_ip_behaviour(spark, data_dir).drop("events")
    profiles_pdf = clustered_df.join(
        build_volume_profiles(read_events(spark, data_dir)), "ip"
    ).toPandas()
    features = np.log(profiles_pdf[["events", "n_categories", "peak_minute"]]).assign(
        click_share=profiles_pdf.click_share
    )
    features = (features - features.mean()) / features.std(ddof=0)
    assert np.allclose(
        profiles_pdf.distance,
        np.linalg.norm(
            features - features.groupby(profiles_pdf.cluster).transform("mean"), axis=1
        ),
    )
    assert set(profiles_pdf.cluster) == set(range(8))
    assert (profiles_pdf.distance**2).sum() <= 0.4 * (features**2).to_numpy().sum()


def test_changing_one_fitted_limit_does_not_improve_f1(spark, tmp_path):
    rng, rows = random.Random(8), []
    for _ in range(150):
        peaks = rng.randrange(1, 60), rng.randrange(9), rng.randrange(1, 20)
        is_bot = (peaks[0] > 45 or peaks[1] > 6 or peaks[2] > 15) != (
            rng.random() < 0.1
        )
        rows.append((*peaks, rng.random() < 0.3, int(is_bot), int(not is_bot)))

    def f1(rules, held_out=False):
        split_rows = [row for row in rows if row[3] == held_out]
        flagged_rows = [
            row
            for row in split_rows
            if any(peak > limit for peak, limit in zip(row, astuple(rules)))
        ]
        return (
            2
            * sum(row[4] for row in flagged_rows)
            / (len(flagged_rows) + sum(row[4] for row in split_rows))
        )

    peaks = create_df(spark, rows, PEAKS_SCHEMA)
    fitted = limits.fit_limits(peaks)
    neighbours = [
        replace(fitted, **{limit: value})
        for limit in vars(fitted)
        for value in range(1, 70)
    ]
    assert f1(Rules()) < f1(fitted) == max(map(f1, neighbours))
    scores = collect_sorted_rows(
        limits.compare_limits(peaks, {"learned": fitted}), "train_f1", "test_f1"
    )
    assert scores == [(f1(fitted), f1(fitted, held_out=True))]
    limits.save_limits(spark, fitted, str(tmp_path))
    assert Properties.load(str(tmp_path / limits.LIMITS_FILE)).rules() == fitted
