"""Connected components on made-up graphs against a union-find reference."""

import random

from storelens.operators.graph import connected_components


def _reference(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_long_chain_and_scattered_components(spark):
    rng = random.Random(3)
    # A 300-node path in shuffled label order, a few random small components, isolated nodes.
    chain = [f"c{i:04d}" for i in range(300)]
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:]))
    others = [f"n{i:04d}" for i in range(200)]
    for _ in range(120):
        a, b = rng.sample(others, 2)
        edges.append((a, b))
    isolated = [f"z{i:02d}" for i in range(5)]
    nodes = chain + others + isolated
    got = {
        r.node: r.component
        for r in connected_components(
            spark.createDataFrame([(n,) for n in nodes], "node string"),
            spark.createDataFrame(edges, "src string, dst string"),
        ).collect()
    }
    assert got == _reference(nodes, edges)
