"""Test graph jobs against dense-matrix or single-machine reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from shelfrank import jobs
from shelfrank.operators import graph
from shelfrank.operators.communities import detect_communities
from tests.support import collect_rows

EDGE_SCHEMA = "source long, target long, weight long"

for_each_dataset = pytest.mark.parametrize("kind", ["sample", "awkward"])


def build_transition_matrix(nodes, edges):
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight, *_ in edges:
        weights[node_index[source], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    return weights / weights.sum(axis=1, keepdims=True)


def reach(seeds, edges):
    """Run multi-source BFS and map each reachable node to `(depth, lowest seed at that depth)`."""
    visited = frontier = {seed: (0, seed) for seed in seeds}
    while frontier:
        candidates = [
            (target, (frontier[source][0] + 1, frontier[source][1]))
            for source, target in edges
            if source in frontier and target not in visited
        ]
        frontier = dict(sorted(candidates, reverse=True))
        visited = visited | frontier
    return visited


def compute_modularity(labels, edges):
    total_weight = sum(weight for _, _, weight in edges)
    volumes = defaultdict(int)
    for source, _, weight in edges:
        volumes[labels[source]] += weight
    internal_weight = sum(
        weight for source, target, weight in edges if labels[source] == labels[target]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def to_undirected(edges):
    return sorted(
        {
            edge
            for a, b, weight, *_ in edges
            for edge in ((a, b, weight), (b, a, weight))
        }
    )


def test_pagerank_handles_cycle_with_dangling_and_isolated_nodes(spark):
    edges = [(0, 1, 1), (1, 0, 5), (2, 0, 1), (2, 3, 3)]
    expected = np.linalg.solve(
        np.eye(5) - 0.85 * build_transition_matrix(range(5), edges).T, np.full(5, 0.03)
    )
    nodes_df = spark.range(5).toDF("node")
    ranks_df = graph.pagerank(
        nodes_df, spark.createDataFrame(edges, EDGE_SCHEMA), 0.85, 0.001
    )
    assert [score for _, score in collect_rows(ranks_df)] == pytest.approx(
        expected, rel=1e-3
    )


def test_bfs_has_no_depth_limit(spark):
    chain_df = spark.createDataFrame([(n, n + 1, 1) for n in range(20)], EDGE_SCHEMA)
    depths_df = graph.multi_source_bfs(
        spark.range(1).toDF("node"), chain_df.checkpoint()
    )
    assert collect_rows(depths_df) == [(n, n, 0) for n in range(21)]


def test_connected_components_handles_long_chains(spark):
    nodes_df = spark.range(1001).toDF("node")
    edges = [(n, n + 2, 1) for n in range(998)]
    labels_df = graph.connected_components(
        nodes_df, spark.createDataFrame(edges, EDGE_SCHEMA)
    )
    expected = [(n, n % 2, 500) for n in range(1000)] + [(1000, 1000, 1)]
    assert collect_rows(graph.canonicalize_labels(labels_df)) == expected


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2, 1)],
        [(0, leaf, leaf) for leaf in range(1, 7)],
        [(a, b, 1) for a in range(6) for b in range(a)],
    ],
    ids=["one edge", "star", "clique"],
)
def test_modularity_is_non_negative_without_community_structure(spark, edges):
    edges = to_undirected(edges)
    labels = dict(
        collect_rows(detect_communities(spark.createDataFrame(edges, EDGE_SCHEMA)))
    )
    assert compute_modularity(labels, edges) >= 0


def test_communities_do_not_depend_on_partitioning(spark):
    cliques = [(a, b, 3) for a in range(15) for b in range(a) if a // 5 == b // 5]
    edges_df = spark.createDataFrame(
        to_undirected([*cliques, (0, 5, 1), (6, 10, 1)]), EDGE_SCHEMA
    )
    for num_partitions in (1, 5):
        result_df = graph.canonicalize_labels(
            detect_communities(edges_df.repartition(num_partitions))
        )
        assert collect_rows(result_df) == [
            (node, node // 5 * 5, 5) for node in range(15)
        ]
