import random
from collections import defaultdict
from itertools import pairwise

from coverbook.operators.graph import connected_components, find_roots
from tests.support.compare import values

EDGE_SCHEMA = "a bigint, b bigint"


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *[(200, leaf) for leaf in range(201, 260)],
        *[(-1, -2), (-2, -3), (-3, -1), (-2, -1)],
        (500, 500),
    ]
    members = defaultdict(list)
    for node, component in values(
        connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    ):
        members[component].append(node)
    assert sorted(members.values()) == [
        [-3, -2, -1],
        list(range(100)),
        list(range(200, 260)),
    ]


def test_find_roots_matches_sequential_traversal(spark, any_size):
    parents = {node: node - 1 for node in range(1, 20)}
    parents |= dict.fromkeys(range(100, 140), 5)
    # A three-node cycle with a chain leading into it, and a two-node cycle.
    parents |= {201: 202, 202: 203, 203: 201, 204: 203, 205: 204, 301: 302, 302: 301}

    def traverse_to_root(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = find_roots(spark.createDataFrame(list(parents.items()), EDGE_SCHEMA))
    assert values(roots_df) == [
        (node, *traverse_to_root(node)) for node in sorted(parents)
    ]
