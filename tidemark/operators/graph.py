"""Connected components of an undirected graph held as DataFrames.

Large-star / small-star alternation (Kiveris, Lattanzi, Mirrokni, Rastogi,
Vassilvitskii, "Connected Components in MapReduce and Beyond", 2014):

* large-star: every node u links each larger neighbour to the smallest node
  of its closed neighbourhood;
* small-star: every node u links itself and its smaller neighbours to the
  smallest of them.

Both keep the components and shrink every node's distance to its
component's minimum, so the graph turns into stars centred on each
component's smallest id in a logarithmic number of rounds.  Each step is
one aggregation and one join on the edge table; no neighbour list is ever
gathered into one row, so a hub node does not become one huge record.  The
edge table is checkpointed to the shared checkpoint folder every round,
which keeps lineage short and lets a lost executor recompute one round at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    forward = edges.select("src", "dst")
    backward = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return forward.unionByName(backward).where(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour v of u to m(u) = min(u, neighbours of u)."""
    smallest = edges.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    linked = edges.join(smallest, "src").where(F.col("dst") > F.col("src"))
    return _both_ways(linked.select(F.col("dst").alias("src"), F.col("m").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    lower = edges.where(F.col("dst") < F.col("src"))
    smallest = lower.groupBy("src").agg(F.min("dst").alias("m"))
    from_neighbours = lower.join(smallest, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    from_centre = smallest.select(F.col("src"), F.col("m").alias("dst"))
    return _both_ways(from_neighbours.unionByName(from_centre))


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    """Number and combined hash of the edges, which change with the edge set."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst``
    (either direction; self-loops and repeats are harmless).  Returns
    ``id, component``.
    """
    current = _both_ways(edges).checkpoint(eager=True)
    before, now = None, _fingerprint(current)
    while now != before:  # every round brings nodes closer to their smallest id, so the rounds end
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        before, now = now, _fingerprint(current)
    centres = current.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("component"))
    ids = vertices.select("id").distinct()
    return ids.join(centres.withColumnRenamed("src", "id"), "id", "left").select(
        "id", F.coalesce(F.col("component"), F.col("id")).alias("component")
    )
