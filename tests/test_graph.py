"""Connected components: long chains, stars, single nodes and random graphs."""

import random

from claimledger.operators.graph import connected_components


def _expected(nodes, edges):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def _run(spark, nodes, edges):
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    e = spark.createDataFrame(edges, "src long, dst long")
    return {r.node: r.component for r in connected_components(n, e).collect()}


def test_chain_of_many_nodes_is_one_component(spark):
    order = list(range(150))
    random.Random(3).shuffle(order)
    edges = list(zip(order, order[1:]))
    assert set(_run(spark, order, edges).values()) == {0}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(5)
    nodes = list(range(300))
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(7, 7), (8, None)]
    assert _run(spark, nodes, edges) == _expected(nodes, [e for e in edges if None not in e])


def test_no_edges(spark):
    assert _run(spark, [4, 5], []) == {4: 4, 5: 5}
