"""Clusters against a plain k-means with whole numbers, on vectors made up for the tests."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import centroids


def by_hand(rows, k, rounds):
    """Every vector compared with every centroid."""
    kept = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows]
    now = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    for step in range(rounds + 1):
        homes = []
        for _, v in kept:
            away = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in now]
            homes.append((away.index(min(away)), min(away)))
        if step < rounds:
            for n in range(len(now)):
                own = [v for (_, v), (home, _) in zip(kept, homes, strict=True) if home == n]
                if own:
                    now[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return Counter((i, home, away) for (i, _), (home, away) in zip(kept, homes, strict=True)), now


@pytest.mark.parametrize("sample", [centroids.SAMPLE, 30])
def test_clusters(spark, sample):
    """Close clusters, vectors outside the sampled range, ties, repeated ids and rows, outliers, and rows that are no whole vector."""
    rng = random.Random(4)
    middles = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(9)]
    rows = [(n, [x + rng.gauss(0, 0.3) for x in middles[n % 9]]) for n in range(400)]
    rows += [(n, [0.5 * (n % 2)] * 64) for n in range(400, 420)] + [(7, [3.0] * 64), (7, [3.0] * 64), (500, [-900.5] * 64)]
    odd = [(600, None), (601, []), (602, [1.0] * 63), (603, [None] * 64), (604, [math.nan] * 64), (605, [math.inf] + [0.0] * 63), (606, [1e30] * 64)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(3)
    found, now = centroids.cluster(centroids.whole_vectors(table), 12, 3, sample=sample)
    want, end = by_hand(rows, 12, 3)
    assert now.tolist() == end
    assert Counter(map(tuple, found.collect())) == want
    assert centroids.cluster(centroids.whole_vectors(table.limit(0)))[0].count() == 0


def test_intervals_hold_and_settle_most_vectors():
    """Cells bound every distance; vectors of clear clusters need no comparison in full."""
    rng = np.random.default_rng(5)
    middles = rng.integers(-300, 300, (8, 64))
    x = middles[rng.integers(0, 8, 500)] + rng.integers(-40, 40, (500, 64))
    edges = centroids.cell_edges(x)
    cell, (least, most) = centroids.cells(x, edges), centroids.distance_tables(middles, edges)
    low, high = (sum(t[d][cell[:, d]] for d in range(64)) for t in (least, most))
    exact = ((x[:, None] - middles) ** 2).sum(2)
    assert (low <= exact).all() and (exact <= high).all()
    assert ((low <= high.min(1)[:, None]).sum(1) == 1).mean() > 0.9
