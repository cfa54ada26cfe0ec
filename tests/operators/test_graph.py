from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from deckstrata.operators import graph
from tests.support.compare import assert_same_rows, values
from tests.support.tables import make_df


def path(*nodes):
    return list(pairwise(nodes))


def make_mixed_edges():
    rng = Random(1)
    subgraphs = {
        "a chain": path(*range(100, 120)),
        "a ring": path(*range(200, 209), 200),
        "two rings that share a node": path(300, 301, 302, 300, 303, 300),
        "two rings and a bridge": path(401, 400, 401, 402, 403, 404, 403),
        "a lone self edge": path(500, 500),
        "self edges on a path and a ring": path(510, 511, 511, 512, 513, 513, 512),
        "a hub": [(600, leaf) for leaf in range(601, 660)] + path(598, 599, 600),
        "a shortcut": path(700, 701, 702, 703) + path(700, 703),
        "extreme ids": path(2**63 - 1, -(2**63), 2**63 - 1, 2**40),
        "a tangle": [(rng.randrange(30), rng.randrange(30)) for _ in range(40)],
    }
    return sorted({edge for edges in subgraphs.values() for edge in edges})


EDGES = make_mixed_edges()


def make_edges_df(edges):
    return make_df("src bigint, dst bigint", *edges)


def compute_expected_hops(edges):
    """Return the minimum hop count from each node to every reachable node, using BFS."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    distances = defaultdict(dict)
    for start in list(successors):
        frontier, hops = successors[start], 1
        while frontier:
            distances[start] |= dict.fromkeys(frontier, hops)
            frontier = {node for via in frontier for node in successors[via]} - set(
                distances[start]
            )
            hops += 1
    return distances


@pytest.mark.usefixtures("at_any_size")
def test_shortest_hops():
    distances = compute_expected_hops(EDGES)
    expected = [
        (src, dst, hops) for src in distances for dst, hops in distances[src].items()
    ]
    assert_same_rows(graph.shortest_hops(make_edges_df(EDGES)), expected)


@pytest.mark.usefixtures("at_any_size")
def test_connected_components():
    distances = compute_expected_hops([*EDGES, *((dst, src) for src, dst in EDGES)])
    expected = [
        (node, min(component), len(component)) for node, component in distances.items()
    ]
    assert_same_rows(graph.connected_components(make_edges_df(EDGES)), expected)


@pytest.mark.usefixtures("at_any_size")
def test_loops():
    distances = compute_expected_hops(EDGES)
    components = {
        node: [dst for dst in distances[node] if node in distances[dst]]
        for node in list(distances)
    }
    expected = [
        (node, (node, node) in EDGES, min(component), len(component))
        for node, component in components.items()
        if component
    ]
    assert_same_rows(graph.loops(make_edges_df(EDGES)), expected)


def test_paths_through_hub_node_are_distributed_across_tasks():
    hub_edges = [edge for node in range(1, 201) for edge in path(-node, 0, node)]
    pairs_df = graph.shortest_hops(make_edges_df(hub_edges).coalesce(1)).filter(
        "hops = 2"
    )
    rows_per_task = values(pairs_df.groupBy(F.input_file_name()).count(), "count")
    assert sum(rows_per_task) == 200 * 200
    assert max(rows_per_task) < 0.4 * sum(rows_per_task)


@pytest.mark.parametrize(
    ("algorithm", "rows"),
    [
        (graph.shortest_hops, 300 * 300),
        (graph.connected_components, 300),
        (graph.loops, 300),
    ],
)
def test_long_cycle_converges_in_few_iterations(monkeypatch, algorithm, rows):
    checkpoints = []
    original_store = graph.store

    def store_spy(*args, **kwargs):
        checkpoints.append(original_store(*args, **kwargs))
        return checkpoints[-1]

    monkeypatch.setattr(graph, "store", store_spy)
    assert algorithm(make_edges_df(path(*range(300), 0))).count() == rows
    assert len(checkpoints) <= 40
