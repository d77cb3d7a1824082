"""Balanced shards from a consistent-hash ring with bounded loads.

The ring has a fixed number of sections.  Every shard owns many virtual nodes,
each at the end of a section; a row belongs to the first node clockwise of its
own place.  No shard takes more than its even share of the rows: what overflows
a full shard goes on clockwise to the next node with room.  So row counts
differ by one at most, and most rows keep their shard when the table or the
number of shards changes.

Only the row counts of the sections come to the driver (``SECTIONS`` numbers,
whatever the table's size); it plans which stretch of each section goes where.
Rows get their places with joins and windows on small columns.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus, row_key
from tidemark.session import shared_dir

SECTIONS = 4096
NODES = 64


def ring(spark: SparkSession, shards: int, nodes: int = NODES) -> list[tuple[int, int]]:
    """The virtual nodes as (section, shard), clockwise; a shard's nodes are the same whatever the number of shards."""
    made = spark.range(shards * nodes).select(
        F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(SECTIONS)).alias("section"), F.expr(f"id div {nodes}").alias("shard")
    )
    return sorted((r["section"], r["shard"]) for r in made.collect())


def plan_ring(counts: dict[int, int], nodes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each section go: (section, from, to, shard, first slot), ranks from 0.

    First every shard takes rows of its own sections up to its share; then the
    overflow goes on clockwise from where it lies.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    taken, plan, over = [0] * shards, [], []

    def put(section: int, low: int, high: int, shard: int) -> int:
        n = min(high - low, room[shard] - taken[shard])
        if n:
            plan.append((section, low, low + n, shard, taken[shard]))
            taken[shard] += n
        return low + n

    def node_after(section: int) -> int:
        return bisect_left(nodes, (section, -1)) % len(nodes)

    for section, n in sorted(counts.items()):
        if (low := put(section, 0, n, nodes[node_after(section)][1])) < n:
            over.append((section, low, n))
    for section, low, n in over:
        at = node_after(section)
        while low < n:
            at = (at + 1) % len(nodes)
            low = put(section, low, n, nodes[at][1])
    return plan


def shard_rows(docs: DataFrame, shards: int) -> DataFrame:
    """Put every row into one of ``shards`` shards, counts one apart at most.

    Returns ``doc_id, size`` (UTF-8 bytes of the text and one more),
    ``text_crc32, shard, slot`` (place in the shard, from 0 without gaps).  A
    missing text counts as empty; rows without an id are told apart by text.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        row_key().alias("place"),
    ).checkpoint()
    section = F.pmod("place", F.lit(SECTIONS)).alias("section")
    counts = {r["section"]: r["count"] for r in placed.groupBy(section).count().collect()}
    plan = plan_ring(counts, ring(spark, shards), shards)
    rows = ", ".join(f"({s}, {low}, {high}, {shard}, {slot})" for s, low, high, shard, slot in plan or [(-1, 0, 0, 0, 0)])
    stretches = spark.sql(f"SELECT * FROM VALUES {rows} AS t(section, low, high, shard, first_slot)")
    clockwise = Window.partitionBy("section").orderBy("place", "doc_id", "text_crc32", "size")
    ranked = placed.withColumn("section", section).withColumn("rank", F.row_number().over(clockwise) - 1)
    here = (ranked["section"] == stretches["section"]) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    return ranked.join(F.broadcast(stretches), here).select(  # a few stretches for each section
        "doc_id",
        "size",
        "text_crc32",
        F.col("shard").cast("int").alias("shard"),
        (F.col("first_slot") + F.col("rank") - F.col("low")).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All stored documents in shards of equal row counts (``law`` is ``rows``)."""
    return shard_rows(read_corpus(spark, folder), shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
