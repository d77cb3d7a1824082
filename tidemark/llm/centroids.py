"""k-means on integer vectors, with most distances settled by a vector approximation file.

Every vector is stored with an approximation of four bits a component: the cell
it falls into.  For each centroid, tables hold the least and the greatest
distance that a cell can have in a component.  Their sums bound a vector's
distance to every centroid.  Centroids whose interval lies beyond another one's
are out; the vector itself is compared only with those whose intervals overlap,
and not at all if one is left.

Cells hold equal shares of a bounded sample (``SAMPLE`` vectors, the first ones
in order of a hash of their ids).  A vector outside the sampled range in some
component has no approximation and is compared with all centroids.  So the
sample decides how much is compared, never the result.

A round reads the stored vectors once; only a sum for each centroid and
component leaves a task.  Centroids are few and live on the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tidemark.llm.corpus import read_corpus
from tidemark.session import shared_dir

COMPONENTS = 64
CENTROIDS = 40
ROUNDS = 5
SCALE = 256
#: Components of this size and above could overflow a distance of 64 bits.
LIMIT = 1 << 20
SAMPLE = 4096
CELLS = 16
FAR = np.iinfo(np.int64).max


def whole_vectors(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id`` and ``vector``, the components as integers (``floor(256 * x)``).

    Vectors of another length, with missing or non-finite components, or with one
    of a million or more (``LIMIT``) are left out.  Repeated rows stay.
    """
    x = F.col("embedding")
    good = (F.size(x) == components) & F.forall(x, lambda v: F.coalesce(F.abs(v.cast("double")) < LIMIT, F.lit(False)))
    vector = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("int"))
    return table.where(F.coalesce(good, F.lit(False))).select("vec_id", vector.alias("vector"))


def _matrix(vectors: pa.Array, components: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, components)


def cell_edges(sample: np.ndarray) -> np.ndarray:
    """For each component, the edges of cells with equal shares of the sample; the outer ones are its range."""
    return np.quantile(sample, np.linspace(0, 1, CELLS + 1), axis=0, method="lower").T


def cells(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The cell of each component; a cell reaches from its lower edge to its upper edge, both included."""
    return np.stack([np.clip(np.searchsorted(e[1:-1], x, "right"), 0, CELLS - 1) for x, e in zip(vectors.T, edges, strict=True)], 1)


def distance_tables(centroids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest squared distance of a cell from each centroid, by component, cell and centroid."""
    low, high = edges[:, :-1, None] - centroids.T[:, None, :], edges[:, 1:, None] - centroids.T[:, None, :]
    least = np.where((low <= 0) & (high >= 0), 0, np.minimum(low**2, high**2))
    return least, np.maximum(low**2, high**2)


def nearest(vectors: np.ndarray, packed: list[bytes | None], centroids: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector, the first of equals."""
    open_to = np.ones((len(vectors), len(centroids)), bool)
    known = np.flatnonzero([x is not None for x in packed])
    if len(known):
        halves = np.frombuffer(b"".join(packed[k] for k in known), np.uint8).reshape(len(known), -1)
        in_cell = np.stack([halves & 15, halves >> 4], 2).reshape(len(known), -1)[:, : len(edges)]
        least, most = distance_tables(centroids, edges)
        low, high = (np.zeros((len(known), len(centroids)), np.int64) for _ in range(2))
        for component, cell in enumerate(in_cell.T):
            low += least[component][cell]
            high += most[component][cell]
        open_to[known] = low <= high.min(1)[:, None]
    found = open_to.argmax(1)
    row, centroid = np.nonzero(open_to & (open_to.sum(1) > 1)[:, None])
    exact = np.full(open_to.shape, FAR)
    for at in range(0, len(row), 1 << 14):
        a, b = row[at : at + (1 << 14)], centroid[at : at + (1 << 14)]
        exact[a, b] = ((vectors[a] - centroids[b]) ** 2).sum(1)
    several = np.unique(row)
    found[several] = exact[several].argmin(1)
    return found


def _approximate(edges: np.ndarray):
    """Add the packed cells to each vector, two in a byte; null for vectors outside the sampled range."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["vector"], len(edges))
            inside = ((x >= edges[:, 0]) & (x <= edges[:, -1])).all(1)
            cell = np.pad(cells(x, edges), ((0, 0), (0, len(edges) % 2))).astype(np.uint8)
            packed = cell[:, ::2] | cell[:, 1::2] << 4
            told = pa.array([p.tobytes() if k else None for p, k in zip(packed, inside, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], told], ["vec_id", "vector", "cells"])

    return add


def _sums(stored: DataFrame, centroids: np.ndarray, edges: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Number and sum of the vectors nearest to each centroid."""
    k, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 1), np.int64)
        for batch in batches:
            x = _matrix(batch["vector"], width)
            np.add.at(total, nearest(x, batch["cells"].to_pylist(), centroids, edges), np.pad(x, ((0, 0), (1, 0)), constant_values=1))
        centroid, component = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(centroid), pa.array(component), pa.array(total[centroid, component])], ["k", "d", "n"])

    found = np.zeros((k, width + 1), object)
    for r in stored.mapInArrow(add, "k long, d long, n long").groupBy("k", "d").agg(F.sum("n").alias("n")).collect():
        found[r.k, r.d] = r.n
    return {n: (row[0], list(row[1:])) for n, row in enumerate(found) if row[0]}


def cluster(
    vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 2, sample: int = SAMPLE
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` (squared) of each vector, and the final centroids.

    ``vectors`` has ``vec_id`` and ``vector``, all of one length.  Centroids start
    as the vectors whose ids come first by their hash with ``seed`` (rows with the
    same id: the smaller vector first).  Each round replaces a centroid by the
    floor of its vectors' mean; one without vectors stays.  With fewer vectors
    than ``centroids`` each is a centroid; an empty table has none.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = np.array([r.vector for r in vectors.orderBy(mark, "vector").limit(max(sample, centroids)).collect()], np.int64)
    if not len(first):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), first
    edges, now = cell_edges(first), first[:centroids].copy()
    stored = vectors.mapInArrow(_approximate(edges), StructType([*vectors.schema, StructField("cells", BinaryType())])).checkpoint()
    for _ in range(rounds):
        for n, (count, total) in _sums(stored, now, edges).items():
            now[n] = [x // count for x in total]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch["vector"], len(edges))
            home = nearest(x, batch["cells"].to_pylist(), now, edges)
            columns = [batch["vec_id"], pa.array(home, pa.int32()), pa.array(((x - now[home]) ** 2).sum(1))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    kinds = vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema
    return stored.mapInArrow(assign, kinds), now


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every stored vector, with the distances summed up and a digest of its centroid."""
    found, centroids = cluster(whole_vectors(read_corpus(spark, folder, "embeddings")))
    found = found.checkpoint()
    inertia = {r.cluster: r.n for r in found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}  # a row for each centroid
    digests = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in centroids.tolist()]
    told = [(n, inertia.get(n, 0), sum(inertia.values()), x) for n, x in enumerate(digests)]
    table = spark.createDataFrame(told, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
