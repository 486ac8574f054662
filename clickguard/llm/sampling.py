"""Deterministic, size-limited sampling of training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    lit,
    pmod,
    row_number,
    xxhash64,
)


def sample_texts(texts: DataFrame, labels: DataFrame, max_per_label: int) -> DataFrame:
    """Sample at most ``max_per_label`` distinct (``label``, ``text``) rows for each label.

    ``texts`` has ``id`` and ``text``, ``labels`` has ``id`` and ``label``; rows with a null id or label are
    ignored. Ids are sampled by hash, and only the sampled texts are shuffled. If ``texts`` also has a ``label``
    column, it is part of the join key. If several texts share an id, the lexicographically smallest is kept.
    """
    labels = labels.dropna()
    sample_hash = xxhash64("id", "label")
    # One row per class. Downsampling to about twice the limit avoids sending all of a large class to one task.
    class_sizes = labels.groupBy("label").agg(
        greatest(approx_count_distinct("id"), lit(1)).alias("size")
    )
    sampled_ids = (
        labels.join(broadcast(class_sizes), "label")
        .filter(pmod(sample_hash, "size") < 2 * max_per_label)
        .distinct()
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("label").orderBy(sample_hash, "id")),
        )
        .filter(col("place") <= max_per_label)
        .select("id", "label")
    )
    sampled_texts = texts.join(
        broadcast(sampled_ids),
        [name for name in sampled_ids.columns if name in texts.columns],
    )
    return (
        sampled_texts.groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .drop("id")
        .distinct()
    )
