import random
from collections import defaultdict
from itertools import combinations
from unittest import mock

import pyarrow as pa
import pytest

from planledger.operators import graphs
from tests.support.tables import to_multiset, run_concurrently

CHAIN_LENGTH = 1000


def random_edges():
    rng = random.Random(0)
    return [tuple(sorted(rng.sample(range(90), 2))) for _ in range(80)] * 2


def chain_with_detours():
    """Return a long chain of even nodes where every tenth edge also has a two-hop alternative."""
    chain_edges = [(node, node + 2) for node in range(0, CHAIN_LENGTH, 2)]
    detour_edges = [
        (node + step, node + step + 1)
        for node in range(0, CHAIN_LENGTH, 20)
        for step in (0, 1)
    ]
    return chain_edges + detour_edges


def build_adjacency_list(edges):
    adjacency = defaultdict(set)
    for source, dest in edges:
        adjacency[source].add(dest)
    return adjacency


def reached_from(node, adjacency):
    visited, stack = set(), [node]
    while stack:
        unvisited = adjacency[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return visited


def make_pairs_df(spark, pairs, columns=("source", "dest")):
    return spark.createDataFrame(pa.table(list(zip(*pairs)), names=list(columns)))


def permute_node_labels(edges):
    labels = random.Random(1).sample(range(-5000, 5000), CHAIN_LENGTH + 1)
    return [(labels[source], labels[dest]) for source, dest in edges]


def check_components(spark, edges):
    edges = permute_node_labels(edges)
    undirected_graph = build_adjacency_list(edges + [edge[::-1] for edge in edges])
    root_by_node = {
        node: min(reached_from(node, undirected_graph))
        for node in list(undirected_graph)
    }
    expected = {(node, root): 1 for node, root in root_by_node.items() if node != root}
    assert (
        to_multiset(graphs.connected_components(make_pairs_df(spark, edges)))
        == expected
    )


def check_longest_paths(spark, edges):
    lengths = {}
    for source, dest in permute_node_labels(sorted(edges)):
        lengths[dest] = max(lengths.get(dest, 0), lengths.get(source, 0) + 1)
    result_df = graphs.longest_paths(make_pairs_df(spark, permute_node_labels(edges)))
    assert to_multiset(result_df) == dict.fromkeys(lengths.items(), 1)


def check_reachable(spark, edges):
    queues = [*edges, range(1, 90, 7)]
    adjacency = build_adjacency_list(
        pair for queue in queues for pair in combinations(queue, 2)
    )
    origins = (0, 3, 4, 8)
    expected = {
        (origin, node, node in adjacency[origin]): 1
        for origin in origins
        for node in reached_from(origin, adjacency)
    }
    members = [
        (queue_id, node) for queue_id, queue in enumerate(queues) for node in queue
    ]
    result_df = graphs.find_reachable_nodes(
        make_pairs_df(spark, members, ["queue", "node"]),
        make_pairs_df(spark, zip(origins), ["node"]),
    )
    assert to_multiset(result_df) == expected


CHECKS = [check_components, check_longest_paths, check_reachable]


@pytest.mark.parametrize("make_edges", [random_edges, chain_with_detours])
def test_graph_operators_match_reference_in_bounded_iterations(spark, make_edges):
    with mock.patch.object(
        graphs, "materialize", wraps=graphs.materialize
    ) as materialize_spy:
        for future in run_concurrently(
            lambda check: check(spark, make_edges()), CHECKS
        ).values():
            future.result()
    assert materialize_spy.call_count < 60
