"""Tests for the graph operators on long chains, cycles and random graphs, checked against breadth-first search."""

from collections import defaultdict
from itertools import pairwise
from random import Random
from unittest import mock

import pytest

from rosterflow.operators import graphs
from tests.support.tables import assert_same_rows, collect_sorted_tuples


def distances(edges, start):
    distance_by_node, queue = {start: 0}, [start]
    for node in queue:
        for target in (b for a, b in edges if a == node and b not in distance_by_node):
            distance_by_node[target] = distance_by_node[node] + 1
            queue.append(target)
    return distance_by_node


def random_edges(nodes, count):
    rng = Random(5)
    return [(rng.choice(nodes), rng.choice(nodes)) for _ in range(count)]


@pytest.fixture
def writes():
    with mock.patch.object(graphs, "materialize", wraps=graphs.materialize) as spy:
        yield spy


@pytest.mark.parametrize("edges_per_batch", [7, 10_000])
def test_connected_components(spark, tiny_slices, writes, edges_per_batch):
    star_edges = [(2**63 - 1, leaf) for leaf in range(2_000, 2_100)]
    edges = [
        *pairwise(range(-300, 300)),
        *random_edges(range(1_000, 1_200), 120),
        *star_edges,
    ]
    Random(1).shuffle(edges)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    try:
        labelled_nodes = collect_sorted_tuples(
            graphs.connected_components(
                spark.createDataFrame(edges, "a bigint, b bigint")
            )
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    components = defaultdict(set)
    for node, component_id in labelled_nodes:
        components[component_id].add(node)
    undirected_edges = edges + [(b, a) for a, b in edges]
    assert [node for node, _ in labelled_nodes] == sorted(
        {a for a, b in undirected_edges if a != b}
    )
    assert all(
        nodes == distances(undirected_edges, component_id).keys()
        for component_id, nodes in components.items()
    )
    assert writes.call_count < 30


@pytest.mark.parametrize("length", [1, 2, 4, 5, 300])
def test_traverse_chains_stops_at_terminal_nodes_and_cycles(spark, writes, length):
    edges = [
        *pairwise(range(length)),
        (-1, -1),
        (-2, -3),
        (-3, -4),
        (-4, -3),
        (-5, length // 2),
    ]
    start_nodes = [0, -1, -2, -5, -6]
    traversal_df = graphs.traverse_chains(
        spark.createDataFrame(zip(start_nodes), "start bigint"),
        spark.createDataFrame(edges, "node bigint, next bigint"),
    )

    assert_same_rows(
        traversal_df,
        [
            (start, *node_distance)
            for start in start_nodes
            for node_distance in distances(edges, start).items()
        ],
    )
    assert writes.call_count <= 10


@pytest.mark.parametrize(
    "labels", [1_000, 25], ids=["one label per node", "shared labels"]
)
def test_distances_to_labels(spark, writes, labels):
    edges = [*pairwise(range(70)), (69, 0), (3, 40), *random_edges(range(100, 130), 45)]
    nodes = {node for edge in edges for node in edge}
    distances_df = graphs.distances_to_labels(
        spark.createDataFrame(edges, "source bigint, target bigint"),
        spark.createDataFrame(
            [(node, node % labels) for node in nodes], "node bigint, label bigint"
        ),
    )

    min_distances = {}
    for node in nodes:
        for target, distance in distances(edges, node).items():
            min_distances.setdefault((node, target % labels), distance)
    assert_same_rows(
        distances_df, [(*pair, distance) for pair, distance in min_distances.items()]
    )
    assert writes.call_count <= 2 * 8
