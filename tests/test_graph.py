"""Tests for connected components and hop distances against a reference breadth-first search."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from clickguard.operators.graph import connected_components, find_nearest_sources
from tests.support import create_df, collect_sorted_rows


def compute_distances(start, groups):
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            node for group in groups if frontier.intersection(group) for node in group
        } - distances.keys()
        hops += 1
    return distances


def build_test_graph(chain_length):
    """Return node groups (a shuffled chain, one large group and several small ones) and source nodes."""
    rng = random.Random(5)
    chain = [f"c{i}" for i in rng.sample(range(chain_length), chain_length)]
    other_nodes = ["", "\uffff", "\U0001f916", *(f"n{i}" for i in range(40))]
    groups = [
        *pairwise(chain),
        [f"big{i}" for i in range(70)],
        *(rng.sample(other_nodes, 3) for _ in range(12)),
    ]
    return groups, [chain[0], chain[-1], "big7", "big3", *other_nodes[:6], "unlinked"]


def test_components_are_labeled_by_minimum_node(cramped):
    groups, _ = build_test_graph(1001)
    edges = [(node, group[0]) for group in groups for node in group] + [
        ("alone", "alone")
    ]
    components = {}
    for node in sorted({node for group in groups for node in group}):
        if node not in components:
            components |= dict.fromkeys(compute_distances(node, groups), node)
    expected = sorted(components.items())
    assert (
        collect_sorted_rows(
            connected_components(create_df(cramped, edges, "node string, other string"))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("session", "chain_length"),
    [
        ("spark", 41),
        ("cramped", 7),
        pytest.param("spark", 1001, marks=pytest.mark.slow),
    ],
)
def test_nearest_sources_match_breadth_first_search(request, session, chain_length):
    spark = request.getfixturevalue(session)
    groups, sources = build_test_graph(chain_length)
    memberships = [
        (node, str(group_id)) for group_id, group in enumerate(groups) for node in group
    ]
    nearest_by_node = {}
    for source in {node for node, *_ in memberships}.intersection(sources):
        for node, hops in compute_distances(source, groups).items():
            nearest_by_node[node] = min(
                (hops, source), nearest_by_node.get(node, (hops, source))
            )
    result_df = find_nearest_sources(
        create_df(spark, memberships, "node string, group string"),
        create_df(spark, [(source,) for source in sources * 2], "node string"),
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, *nearest) for node, nearest in nearest_by_node.items()
    )
