"""Near-duplicate clustering: MinHash LSH generates candidates and exact Jaccard similarity verifies them.

No step enumerates all pairs in a bucket, so duplicate clusters can be arbitrarily large:

1. Identical texts are deduplicated into one node.
2. Every node that shares a bucket is assigned a *leader*: the best-connected node in any of its buckets.
3. Followers are compared with their leader and each other in *tiles*, comparison batches of bounded size. A tile
   emits at most one edge per node. This resolves small groups, and large groups of highly similar texts.
4. A bucket that still holds several blocks of unresolved nodes is *skewed*. Its nodes are rebucketed by their rare
   shingles, which loses no matches, and are assigned new leaders.
5. Remaining unresolved nodes that share a bucket are compared in further tiles, one per pair of blocks.
6. The connected components of all edges are the clusters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from clickguard.llm.arrays import to_list_array
from clickguard.llm.batches import sanitise_text, with_computed_columns
from clickguard.llm.minhash import SimilarityConfig, MinHasher
from clickguard.llm.rare_shingles import bucket_by_rare_shingles
from clickguard.operators.graph import connected_components
from clickguard.operators.skew import join_lookup, with_group_totals
from clickguard.storage.workspace import materialize, save, scratch_space, work_folder

# Approximate texts per block. Long texts weigh more: every _SHINGLES_PER_TEXT shingles count as one extra text.
BLOCK_TEXTS = 1000
_SHINGLES_PER_TEXT = 1000

# Skew threshold: comparing this many blocks pairwise shuffles about as many bytes as counting their shingles.
_CROWD_BLOCKS = 4


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``id``, ``digest``, ``n_shingles`` and LSH ``buckets``."""
    hasher = MinHasher(similarity)

    def sketch_batch(texts: pa.Array) -> list:
        shingle_counts, buckets = hasher.sketch(texts)
        return [
            shingle_counts,
            to_list_array(
                buckets.ravel(), np.arange(len(texts) + 1) * buckets.shape[1]
            ),
        ]

    sketches = with_computed_columns(
        docs, "n_shingles long, buckets array<long>", sketch_batch, col("text")
    )
    return materialize(
        sketches.select("id", "digest", "n_shingles", "buckets"), "sketches"
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct text that has words, with its minimum ``id`` and number of ``copies``."""
    sketch_cols = [first(name).alias(name) for name in ("n_shingles", "buckets")]
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    deduplicated = by_digest.agg(
        F.min("id").alias("id"), count("*").alias("copies"), *sketch_cols
    )
    return materialize(
        deduplicated.withColumn("node", monotonically_increasing_id()), "nodes"
    )


def _find_shared_buckets(members: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``node`` for multi-node buckets. ``company`` sums the node's shared bucket sizes."""
    shared = join_lookup(
        members,
        members.groupBy("bucket").count().filter("count > 1"),
        ["bucket"],
        spread_by=["node"],
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    return materialize(
        shared.select("bucket", "node", total_bucket_size.alias("company")), "buckets"
    )


def _assign_leaders(members: DataFrame) -> DataFrame:
    """Assign each ``node`` the best-connected node in its shared buckets as its ``leader``."""
    bucket_leaders = members.groupBy("bucket").agg(
        F.max(struct("company", "node")).alias("best")
    )
    leader_candidates = join_lookup(
        members, bucket_leaders, ["bucket"], spread_by=["node"]
    )
    return leader_candidates.groupBy("node").agg(F.max("best")["node"].alias("leader"))


def _find_candidates(
    members: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return each ``node`` that shares a bucket, with its ``leader``, ``text`` and ``load`` (its weight in a block)."""
    followers = _assign_leaders(members).join(nodes, "node")
    lookup = followers.select(
        "digest",
        "node",
        "leader",
        (1 + col("n_shingles") / _SHINGLES_PER_TEXT).alias("load"),
    )
    candidates = join_lookup(docs, lookup, ["digest"], spread_by=["id"]).dropDuplicates(
        ["node"]
    )
    return materialize(
        candidates.select("node", "leader", "load", "text"), "candidates"
    )


def _assign_blocks(candidates: DataFrame, group: str, block_texts: int) -> DataFrame:
    """Add the number of ``blocks`` each group needs, and hash each node to a ``block`` within its group."""
    block_counts = candidates.groupBy(group).agg(
        ceil(F.sum("load") / block_texts).alias("blocks")
    )
    joined = join_lookup(candidates, block_counts, [group], spread_by=["node"])
    return joined.withColumn("block", pmod(xxhash64("node"), "blocks"))


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """For each row of an adjacency matrix, return the lowest row index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _verify(
    seats: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the texts in each ``tile`` and return an edge from each non-root ``node`` to its root, ``other``.

    ``seats`` assigns nodes to tiles. A component's root is its first node when ordered by ``follows`` and ``node``.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("follows", "ascending"), ("node", "ascending")])
        nodes = tile["node"].to_numpy()
        roots = nodes[
            _find_component_roots(similarity.links(tile["text"].combine_chunks()))
        ]
        return pa.table({"node": nodes[nodes != roots], "other": roots[nodes != roots]})

    tile_texts = seats.join(candidates.select("node", "text"), "node")
    return materialize(
        tile_texts.groupBy("tile").applyInArrow(
            find_tile_edges, "node long, other long"
        ),
        "links",
    )


def _build_leader_tiles(followers: DataFrame) -> DataFrame:
    """Build one tile per block of followers, including their leader."""
    tile = xxhash64("leader", "block").alias("tile")
    assignments = followers.select(
        tile, "leader", explode(array("node", "leader")).alias("node")
    )
    return assignments.select(
        "tile", "node", (col("node") != col("leader")).alias("follows")
    ).distinct()


def _regroup_followers(followers: DataFrame, edges: DataFrame) -> DataFrame:
    """Split each leader's followers into a ``settled`` group, needing no more internal comparisons, and the rest."""
    leader_edges = edges.select(
        "node", col("other").alias("leader"), lit(True).alias("reached")
    )
    is_resolved = (
        (col("blocks") == 1)
        | (col("node") == col("leader"))
        | col("reached").isNotNull()
    )
    flagged = followers.join(leader_edges, ["node", "leader"], "left").withColumn(
        "settled", is_resolved
    )
    return flagged.select(
        "node",
        "load",
        "settled",
        (2 * col("leader") + col("settled").cast("int")).alias("group"),
    )


def _find_unresolved_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and the ``unsettled`` node count for buckets that may contain further matches."""
    n_unresolved = count_if(~col("settled"))
    spans_groups = F.min("group") != F.max("group")
    buckets = (
        members.join(groups, "node")
        .groupBy("bucket")
        .agg(n_unresolved.alias("unsettled"), spans_groups.alias("mixed"))
    )
    unresolved = buckets.filter("mixed OR unsettled > 0").drop("mixed")
    return materialize(
        join_lookup(
            members.select("bucket", "node"), unresolved, ["bucket"], spread_by=["node"]
        ),
        "buckets",
    )


def _rebucket_skewed_nodes(
    members: DataFrame,
    skewed_nodes: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Replace buckets that contain only ``skewed_nodes`` with buckets keyed by those nodes' rare shingles."""
    retained_buckets = (
        members.join(skewed_nodes, "node", "anti").select("bucket").distinct()
    )
    retained_members = join_lookup(
        members, retained_buckets, ["bucket"], spread_by=["node"]
    ).select("bucket", "node")
    return _find_shared_buckets(
        retained_members.union(
            bucket_by_rare_shingles(candidates.join(skewed_nodes, "node"), similarity)
        )
    )


def _build_remaining_tiles(members: DataFrame, node_blocks: DataFrame) -> DataFrame:
    """Assign each node to one tile per block of each group it shares a bucket with, except its own if resolved."""
    rows = members.select("bucket", "node").join(node_blocks, "node")
    bucket_groups = rows.select(
        "bucket", col("group").alias("other_group"), col("blocks").alias("other_blocks")
    )
    needs_comparison = (col("group") != col("other_group")) | ~col("settled")
    block_key = xxhash64("group", "block")
    other_block_key = xxhash64("other_group", "other_block")
    return (
        join_lookup(rows, bucket_groups.distinct(), ["bucket"], spread_by=["node"])
        .filter(needs_comparison)
        .select("node", "group", "block", "other_group", "other_blocks")
        .distinct()
        .withColumn("other_block", explode(sequence(lit(0), col("other_blocks") - 1)))
        .select(
            xxhash64(sort_array(array(block_key, other_block_key))).alias("tile"),
            "node",
            lit(True).alias("follows"),
        )
    )


def _find_edges(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_texts: int,
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all matches within the buckets."""

    def compare_with_leaders(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        followers = _assign_blocks(nodes, "leader", block_texts)
        tile_edges = _verify(_build_leader_tiles(followers), candidates, similarity)
        return tile_edges, materialize(
            _regroup_followers(followers, tile_edges), "groups"
        )

    edges, groups = compare_with_leaders(candidates.drop("text"))
    members = _find_unresolved_buckets(members, groups)
    skewed_nodes = (
        members.filter(col("unsettled") > _CROWD_BLOCKS * block_texts)
        .select("node")
        .distinct()
    )
    if not skewed_nodes.isEmpty():
        members = _rebucket_skewed_nodes(members, skewed_nodes, candidates, similarity)
        new_edges, groups = compare_with_leaders(
            _assign_leaders(members).join(candidates.select("node", "load"), "node")
        )
        edges = edges.union(new_edges)
    remaining_tiles = _build_remaining_tiles(
        members, _assign_blocks(groups, "group", block_texts)
    )
    return edges.union(_verify(remaining_tiles, candidates, similarity))


def _find_components(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return the minimum ``id``, the ``digest`` and the ``component`` of each text in a multi-row cluster."""
    nodes = _build_nodes(sketches)
    members = _find_shared_buckets(
        nodes.select("node", explode("buckets").alias("bucket"))
    )
    edges = _find_edges(
        members, _find_candidates(members, nodes, docs), similarity, block_texts
    )
    return (
        nodes.join(connected_components(edges), "node", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .select("id", "digest", coalesce("component", "node").alias("component"))
    )


def _select_representatives(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Map each ``digest`` in a multi-row cluster to ``keeper``: the cluster's minimum ``id`` and that row's digest."""
    with scratch_space():
        clusters = save(
            _find_components(docs, sketches, similarity, block_texts),
            work_folder(docs.sparkSession, "classes"),
        )
    representative = F.min(
        struct(isnull("id").alias("nameless"), "id", "digest")
    ).alias("keeper")
    return with_group_totals(
        clusters, ["component"], representative, spread_by=["digest"]
    ).select("digest", "keeper")


def _prepare_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = sanitise_text(text_col)
    return docs.select(col(id_col), text, _digest(text), struct("*")).toDF(
        "id", "text", "digest", "row"
    )


def find_near_duplicate_clusters(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_texts: int = BLOCK_TEXTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` for each input row, dropping all other columns.

    ``component_id`` is the minimum id in the row's cluster, and ``kept`` is true if that is the row's own id. Texts
    that are null or have no words never match. Duplicate rows get identical results, rows that share only an id are
    separate documents, and null ids sort last. ``block_texts`` bounds per-task memory and does not affect the
    clusters. Empty input yields no rows.
    """
    prepared = _prepare_documents(docs, id_col, text_col).drop("row")
    sketches = _compute_sketches(prepared, similarity)
    representatives = _select_representatives(
        prepared, sketches, similarity, block_texts
    )
    component_id = coalesce("keeper.id", "id")
    return join_lookup(
        sketches, representatives, ["digest"], spread_by=["id"], how="left"
    ).select(
        col("id").alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_texts: int = BLOCK_TEXTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one minimum-id row, with all its columns, per cluster from ``find_near_duplicate_clusters``.

    Exactly one row is kept even if rows or ids are duplicated. Texts that are null or have no words are all kept.
    """
    prepared = _prepare_documents(docs, id_col, text_col)
    texts = prepared.drop("row")
    representatives = _select_representatives(
        texts, _compute_sketches(texts, similarity), similarity, block_texts
    )
    joined = join_lookup(
        prepared.drop("text"), representatives, ["digest"], spread_by=["id"], how="left"
    )
    representative_rows = joined.filter(
        "keeper.digest = digest AND keeper.id <=> id"
    ).dropDuplicates(["digest"])
    return joined.filter("keeper IS NULL").union(representative_rows).select("row.*")
