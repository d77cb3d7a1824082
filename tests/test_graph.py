"""Connected components against union-find on random graphs (invented ids)."""

import random

import pytest

from tidemark.operators.graph import connected_components


def _union_find(nodes, edges):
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
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


@pytest.mark.parametrize("seed,n,m", [(1, 30, 20), (2, 60, 90), (3, 40, 0), (4, 50, 49)])
def test_components_match_union_find(spark, seed, n, m):
    rnd = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(n)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(m)]
    if seed == 4:  # a long path: the worst case for label propagation
        edges = [(nodes[i], nodes[i + 1]) for i in range(n - 1)]
        rnd.shuffle(edges)
    vdf = spark.createDataFrame([(x,) for x in nodes], "id string")
    edf = spark.createDataFrame(edges or [("n000", "n000")], "src string, dst string")
    got = {r.id: r.component for r in connected_components(vdf, edf).collect()}
    assert got == _union_find(nodes, edges)
