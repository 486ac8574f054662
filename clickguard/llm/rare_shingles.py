"""Exact candidate generation for texts that collide in MinHash buckets without being near duplicates.

This happens to pages that share a long template. Rare shingles distinguish them, so those are used as bucket keys.
This is the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, row_number

from clickguard.llm.batches import with_computed_columns
from clickguard.llm.minhash import SimilarityConfig
from clickguard.operators.skew import join_lookup
from clickguard.storage.workspace import materialize


def bucket_by_rare_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (``bucket``, ``node``) rows so that any two near-duplicate ``texts`` (``node``, ``text``) share a bucket.

    ``reach`` is a shingle's rank within its text, by descending document frequency. The rank of the rarest shingle two
    texts share is an upper bound on their overlap. At Jaccard threshold t, the overlap is at least a fraction t of each
    text and 2t / (1 + t) of the smaller one, so lower ranks are pruned. Hash collisions only add candidates.
    """
    hashed = with_computed_columns(
        texts,
        "hashes array<long>",
        lambda batch: [similarity.hashed_sets(batch)],
        col("text"),
    )
    shingle_sets = materialize(hashed.select("node", "hashes"), "shingles")
    shingles = shingle_sets.select(
        "node",
        F.size("hashes").cast("long").alias("size"),
        explode("hashes").alias("bucket"),
    )
    shared_shingles = join_lookup(
        shingles,
        shingles.groupBy("bucket").count().filter("count > 1"),
        ["bucket"],
        spread_by=["node"],
    )

    (numerator, denominator), rank, size = similarity.ratio, col("reach"), col("size")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    prefix_shingles = (
        shared_shingles.withColumn(
            "reach", row_number().over(frequency_window).cast("long")
        )
        .filter(denominator * rank >= numerator * size)
        .select(
            "bucket",
            "node",
            ((denominator + numerator) * rank >= 2 * numerator * size).alias(
                "as_smaller"
            ),
        )
    )
    members = materialize(prefix_shingles, "buckets")
    candidate_buckets = members.filter("as_smaller").select("bucket").distinct()
    return join_lookup(
        members, candidate_buckets, ["bucket"], spread_by=["node"]
    ).select("bucket", "node")
