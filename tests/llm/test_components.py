"""Tests for connected components on topologies that are hard for graph contraction."""

import random

from dockcast.llm.components import EDGE_SCHEMA, connected_components
from dockcast.workspace import create_local_df


def test_labels_path_and_star_graphs_across_partitions(spark, many_partitions):
    shuffled_nodes = random.Random(0).sample(range(100, 160), 60)
    edges = [(node, node + 1) for node in range(-5, 40)]
    edges += list(zip(shuffled_nodes, shuffled_nodes[1:]))
    edges += [(999, leaf) for leaf in range(500, 800)] * 2 + [
        (7000, 7000),
        (None, 7001),
    ]
    expected = {node: -5 for node in range(-5, 41)} | {
        node: 100 for node in shuffled_nodes
    }
    expected |= {node: 500 for node in (*range(500, 800), 999)}
    actual = connected_components(create_local_df(spark, edges, EDGE_SCHEMA)).collect()
    assert len(actual) == len(expected) and dict(actual) == expected
