"""Graph traversal over cliques (groups of mutually linked nodes) without enumerating their pairwise edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, stack, when

from clickguard.operators.skew import (
    join_lookup,
    join_materialized_lookup,
    with_group_totals,
)
from clickguard.storage.tables import AppendTable, Load
from clickguard.storage.workspace import materialize, scratch_space, work_folder


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(
        edges, ["node"], F.min("other").alias("least"), spread_by=["other"]
    )


def _run_star_pass(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from the higher node ID to the lower."""
    node = col("node")
    other = col("other")
    min_neighbour = col("least")
    neighbours = _with_min_neighbour(edges.union(edges.select(other, node)))
    large_star = neighbours.filter(other > node).select(
        other.alias("node"), least(min_neighbour, node).alias("other")
    )
    relinked_node = when(other == min_neighbour, node).otherwise(other)
    return _with_min_neighbour(large_star).select(
        relinked_node.alias("node"), min_neighbour.alias("other")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node ID has degree 1."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(1), "other", lit(0)).alias("end", "points")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter("points > 0 AND degree > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``node``, ``other``) with its ``component``'s minimum node ID.

    Star passes (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) run until each component
    is a star. The number of passes is logarithmic in the path length, the edge count never grows, and
    each node's edges are distributed across tasks. Nodes with only self-loops are excluded.
    """
    node, other = col("node"), col("other")
    directed = (
        edges.filter(node != other)
        .select(greatest(node, other), least(node, other))
        .toDF("node", "other")
    )
    edges = materialize(directed.distinct(), "edges")
    while not _has_converged(edges):
        edges = materialize(_run_star_pass(edges).distinct(), "edges")
    return edges.union(edges.select(other, other).distinct()).toDF("node", "component")


def _expand_frontier(frontier: DataFrame, members: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a group with the frontier, with the minimum ``source`` that reaches it."""
    min_source = F.min("source").alias("source")
    frontier_groups = (
        join_materialized_lookup(
            members, frontier.drop("hops"), ["node"], spread_by=["group"]
        )
        .groupBy("group")
        .agg(min_source)
    )
    return (
        join_lookup(members, frontier_groups, ["group"], spread_by=["node"])
        .groupBy("node")
        .agg(min_source)
    )


def find_nearest_sources(members: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from ``sources`` (``node``) over ``members`` (``node``, ``group``).

    Members of the same group are one hop apart. Returns every reachable ``node`` with its distance in ``hops``
    and its nearest ``source``, breaking ties by lowest ID. Each iteration expands and writes only its frontier,
    and the search stops when no new nodes are found.
    """
    spark = members.sparkSession
    members = materialize(members.select("node", "group"), "members")
    seeds = (
        members.select("node")
        .distinct()
        .join(sources.select("node").distinct(), "node")
    )
    seeds = seeds.select("node", lit(0).alias("hops"), col("node").alias("source"))
    visited = AppendTable(spark, work_folder(spark, "reached"), seeds.schema.toDDL())
    hops = 0
    previous = frontier = visited.append(seeds, Load("hops", hops))
    while not frontier.isEmpty():
        hops += 1
        with scratch_space():
            # The graph is undirected, so any visited neighbour is in the current or the previous frontier.
            unvisited = _expand_frontier(frontier, members).join(
                frontier.union(previous), "node", "anti"
            )
            previous, frontier = frontier, visited.append(
                unvisited.withColumn("hops", lit(hops)), Load("hops", hops)
            )
    return visited.read()
