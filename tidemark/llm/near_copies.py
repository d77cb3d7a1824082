"""Near copies: documents whose word shingles overlap, joined exactly.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  A set that can link at all shares one of its first shingles (its
prefix) with the other set, whatever total order the shingles are given.  Here
the shingles have several orders.  All put rare shingles first, each breaks
ties by a hash of its own.  Sets that share a prefix shingle under the first
order are candidates, those that don't under one of the others are dropped, and
what is left is compared in full.

Whole sets are large, so only prefixes under the first order are stored and
shuffled; the sets of candidates are made from their texts again.

How rare a shingle is comes from a table of counters over the whole corpus.
Its size is fixed (``COUNTERS`` of 4 bits, so it can be broadcast).  Shingles that
share a counter look more frequent than they are; that costs candidates, never
links, because any order gives the same links.

Large groups don't become all their pairs.  Equal sets are one node.  Under
each shared shingle every set is first compared with the most typical one only;
sets linked to the same typical set are connected already, and only the others
are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import ROW_KEY, keep_rows, read_corpus, row_key
from tidemark.llm.words import WORD_BASE, blocks, grams, hashes, mix, pack, split, unpack, whole
from tidemark.operators.graph import connected_components
from tidemark.session import shared_dir

COUNTERS = 1 << 25
RANGES = 64
SLICE_BYTES = 1 << 20  # of text at a time; its words and shingles take some twenty times as much memory
ORDERS = 3
FEW_NODES = 1 << 18
TOKEN_BITS = 48
TOKEN = np.uint64((1 << TOKEN_BITS) - 1)
RANK_BITS = 42


class Sets(NamedTuple):
    """Distinct shingles of documents, in ``tokens[first[d]:first[d + 1]]``, sorted."""

    tokens: np.ndarray
    first: np.ndarray
    prints: np.ndarray


def shingle_sets(texts: pa.Array, k: int) -> Iterator[tuple[int, int, Sets]]:
    """Shingle sets of slices of a text column, with the rows of each slice.

    Words are lower-cased (A-Z).  A text with fewer than ``k`` words has one
    shingle, its words; one without words has none.
    """
    for low, high, data, bounds in blocks(texts, SLICE_BYTES):
        for part in range(0, high - low, 1 << 16):
            cut = bounds[part : part + (1 << 16) + 1]
            words = split(data[cut[0] : cut[-1]], cut - cut[0], lower=True)
            h, n = hashes(words), np.diff(words.first)
            of = words.documents()
            full = np.flatnonzero(whole(words.first, k, len(h)))
            token, owner = grams(h, k)[full], of[full]
            short = np.flatnonzero((n > 0) & (n < k))
            few = np.zeros(len(short), np.uint64)
            for place in range(k - 1):  # a polynomial over the words, so their order counts
                more = n[short] > place
                few[more] = few[more] * np.uint64(WORD_BASE) + h[words.first[short[more]] + place]
            all_tokens = np.append(token, mix(few)) >> np.uint64(64 - TOKEN_BITS)
            keys = np.unique(np.append(owner, short).astype(np.uint64) << np.uint64(TOKEN_BITS) | all_tokens)
            first = np.searchsorted(keys >> np.uint64(TOKEN_BITS), np.arange(len(n) + 1))
            tokens = keys & TOKEN
            total = np.append(np.uint64(0), np.cumsum(mix(tokens + np.uint64(1)), dtype=np.uint64))
            prints = mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)
            yield low + part, low + part + len(n), Sets(tokens, first, prints)


def _once(sets: Sets) -> np.ndarray:
    """Documents with shingles, one for each distinct set."""
    _, at = np.unique(sets.prints, return_index=True)
    return np.sort(at[np.diff(sets.first)[at] > 0])


def count_shingles(docs: DataFrame, k: int, counters: int) -> np.ndarray:
    """How frequent the shingles of each counter are, as powers of two (15 at most), two in a byte."""
    width = counters // RANGES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(counters, np.uint8)
        for batch in batches:
            for _, _, sets in shingle_sets(batch["text"], k):
                use = np.zeros(len(sets.prints), bool)
                use[_once(sets)] = True
                tokens = sets.tokens[np.repeat(use, np.diff(sets.first))]
                at, n = np.unique(tokens % np.uint64(counters), return_counts=True)
                seen[at] = np.minimum(seen[at] + n, 255)
        if seen.any():
            for n, x in enumerate(seen.reshape(RANGES, width)):  # which counters were hit, then how often
                part = np.packbits(x > 0).tobytes() + x[x > 0].tobytes()
                columns = [pa.array([n], pa.int32()), pa.array([len(part)], pa.int32()), pa.array([pa.compress(part, "zstd", asbytes=True)], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["range", "size", "seen"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for n, size, part in zip(batch["range"].to_pylist(), batch["size"].to_pylist(), batch["seen"], strict=True):
                part = np.frombuffer(pa.decompress(part.as_buffer(), size, "zstd"), np.uint8)
                hit = np.unpackbits(part[: width // 8]).astype(bool)
                total.setdefault(n, np.zeros(width, np.uint32))[hit] += part[width // 8 :]
        for n, x in total.items():
            power = np.minimum(np.ceil(np.log2(np.maximum(x, 1))), 15).astype(np.uint8)
            halves = pa.compress((power[::2] | power[1::2] << 4).tobytes(), "zstd", asbytes=True)
            yield pa.RecordBatch.from_arrays([pa.array([n], pa.int32()), pa.array([halves], pa.binary())], ["range", "seen"])

    rows = docs.select("text").mapInArrow(count, "range int, size int, seen binary").repartition("range").mapInArrow(add, "range int, seen binary")
    table = np.zeros((RANGES, width // 2), np.uint8)
    for row in rows.collect():  # RANGES rows, half of ``counters`` bytes in all
        table[row["range"]] = np.frombuffer(pa.decompress(row["seen"], width // 2, "zstd"), np.uint8)
    return table.ravel()


def _power(table: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """How frequent these shingles are."""
    at = tokens % np.uint64(2 * len(table))
    return table[at >> np.uint64(1)] >> ((at & np.uint64(1)) * np.uint64(4)).astype(np.uint8) & np.uint8(15)


def _prefixes(sets: Sets, power: np.ndarray, order: int, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first shingles of each set under one order: ranks, set of each, place in the set's order."""
    n = np.diff(sets.first)
    owner = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    tie = mix(sets.tokens + np.uint64(order << TOKEN_BITS)) >> np.uint64(64 - RANK_BITS)
    rank = np.sort(owner << np.uint64(TOKEN_BITS) | power.astype(np.uint64) << np.uint64(RANK_BITS) | tie) & TOKEN
    length = n - (n * percent + 99) // 100 + 1
    place = np.arange(len(rank)) - np.repeat(sets.first[:-1], n)
    use = place < np.repeat(length, n)
    return rank[use].view(np.int64), owner[use].astype(np.int64), place[use]


def _lists(values: np.ndarray, owner: np.ndarray, chosen: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list for each document: its values, or null if it isn't chosen."""
    keep = chosen[owner]
    offsets = np.append(0, np.cumsum(np.bincount(owner[keep], minlength=len(chosen)))).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[keep]).cast(kind))
    return pc.if_else(pa.array(chosen), lists, pa.scalar(None, lists.type))


def _packed(values: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    """The values of each of ``n`` documents in six bytes each."""
    cuts = np.searchsorted(owner, np.arange(n + 1))
    return pa.array([pack(values[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())


def similar_sets(docs: DataFrame, k: int, percent: int, counters: int = COUNTERS) -> tuple[DataFrame, DataFrame]:
    """Shingle sets of all rows, and the links between distinct sets.

    The first table has ``doc_id``, the row key, ``n_shingles`` and ``node`` (the
    fingerprint of the set, null if empty); the second ``src, dst`` of nodes
    whose intersection is at least ``percent`` of their union.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias(ROW_KEY), "text")
    powers = spark.sparkContext.broadcast(count_shingles(keyed, k, counters))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, sets in shingle_sets(batch["text"], k):
                size, power = np.diff(sets.first), _power(powers.value, sets.tokens)
                rank, owner, place = _prefixes(sets, power, 0, percent)
                chosen = np.zeros(high - low, bool)
                chosen[_once(sets)] = True
                total = np.append(0, np.cumsum(power, dtype=np.int64))
                typical = (total[sets.first[1:]] - total[sets.first[:-1]]) * 1000 // np.maximum(size, 1)
                columns = [
                    *(batch[c][low:high] for c in ("doc_id", ROW_KEY)),
                    pa.array(size, pa.int64()),
                    pa.array(sets.prints, mask=size == 0),
                    pa.array(typical, pa.int64()),
                    _lists(rank, owner, chosen, pa.int64()),
                    _lists(place, owner, chosen, pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", ROW_KEY, "n_shingles", "node", "typical", "prefix", "places"])

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, sets in shingle_sets(batch["text"], k):
                power, n = _power(powers.value, sets.tokens), high - low
                others = [_prefixes(sets, power, order, percent) for order in range(1, ORDERS)]
                columns = [
                    pa.array(sets.prints),
                    *(_packed(rank.view(np.uint64), owner, n) for rank, owner, _ in others),
                    _packed(sets.tokens, np.repeat(np.arange(n), np.diff(sets.first)), n),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["node", *compared])

    compared = [*(f"prefix{o}" for o in range(1, ORDERS)), "tokens"]
    kinds = f"doc_id long, {ROW_KEY} long, n_shingles long, node long, typical long, prefix array<long>, places array<int>"
    described = keyed.mapInArrow(describe, kinds).checkpoint()
    holders = described.where("node IS NOT NULL").groupBy("node").agg(F.min(ROW_KEY).alias(ROW_KEY))

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar enough; only the texts of documents in pairs are read again."""
        pairs = pairs.checkpoint()
        ends = pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        wanted = holders.join(ends, "node", "left_semi").select(ROW_KEY).checkpoint()
        if wanted.count() <= FEW_NODES:  # else the texts are dealt out by key
            wanted = F.broadcast(wanted)
        texts = keyed.join(wanted, ROW_KEY, "left_semi").select("text")
        sets = texts.mapInArrow(whole_sets, f"node long, {', '.join(f'{c} binary' for c in compared)}")
        return _similar(pairs, sets.dropDuplicates(["node"]), percent)

    entries = (
        described.where("prefix IS NOT NULL")
        .select("node", F.col("n_shingles").alias("size"), "typical", F.explode(F.arrays_zip("prefix", "places")).alias("x"))
        .select(F.col("x.prefix").alias("shingle"), "node", "size", "typical", F.col("x.places").alias("place"))
    )
    shared = entries.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    entries = entries.join(shared.select("shingle"), "shingle", "left_semi").distinct().checkpoint()
    hub = entries.groupBy("shingle").agg(F.max(F.struct("typical", "node", "size", "place")).alias("hub"), F.count("*").alias("n"))
    with_hub = entries.join(hub, "shingle").where(
        (F.col("node") != F.col("hub.node")) & _can_link("size", "place", "hub.size", "hub.place", percent)
    )
    first = with_hub.select(F.col("hub.node").alias("src"), F.col("node").alias("dst"), F.col("hub.typical").alias("typical")).distinct()
    hub_links = verified(first).checkpoint()

    homes = hub_links.groupBy(F.col("dst").alias("node")).agg(F.max(F.struct("typical", "src"))["src"].alias("home"))
    placed = entries.join(hub.where("n > 2").select("shingle"), "shingle", "left_semi").join(homes, "node", "left")
    placed = placed.select("shingle", "node", "size", "place", F.coalesce("home", "node").alias("home"))
    one, two = placed.alias("a"), placed.alias("b")
    apart = (F.col("a.node") < F.col("b.node")) & (F.col("a.home") != F.col("b.home"))
    rest = (
        one.join(two, F.col("a.shingle") == F.col("b.shingle"))
        .where(apart & _can_link("a.size", "a.place", "b.size", "b.place", percent))
        .select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"))
        .distinct()
    )
    links = hub_links.select("src", "dst").unionByName(verified(rest))
    return described.select("doc_id", ROW_KEY, "n_shingles", "node"), links


def _can_link(size: str, place: str, other_size: str, other_place: str, percent: int) -> Column:
    """Whether two sets whose first common shingle stands at these places can be similar enough.

    A pair that is similar passes at its first common shingle.
    """
    left = F.least(F.col(size) - F.col(place), F.col(other_size) - F.col(other_place))
    return left * (100 + percent) >= (F.col(size) + F.col(other_size)) * percent


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that share a prefix shingle under every other order and are similar enough."""
    columns, schema, compared = pairs.columns, pairs.schema, sets.columns[1:]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [(batch[f"{c}_a"], batch[f"{c}_b"]) for c in compared]
            good = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                one, two = zip(*[(unpack(a[i].as_py()), unpack(b[i].as_py())) for a, b in lists], strict=True)
                if all(len(np.intersect1d(a, b)) for a, b in zip(one[:-1], two[:-1], strict=True)):
                    common = len(np.intersect1d(one[-1], two[-1], assume_unique=True))
                    good[i] = 100 * common >= percent * (len(one[-1]) + len(two[-1]) - common)
            yield batch.select(columns).filter(pa.array(good))

    sides = [sets.select(F.col("node").alias(key), *(F.col(c).alias(f"{c}_{x}") for c in sets.columns[1:])) for key, x in (("src", "a"), ("dst", "b"))]
    return pairs.join(sides[0], "src").join(sides[1], "dst").mapInArrow(verify, schema)


def near_copies(docs: DataFrame, k: int = 5, percent: int = 80, counters: int = COUNTERS) -> DataFrame:
    """One row for each document: its shingle count and the smallest id it is linked with, over any number of links.

    Columns ``doc_id, n_shingles, component_id`` and the row key.  A document
    without words links with nothing.  A missing id is never a component's id
    unless all its documents lack one.
    """
    members, links = similar_sets(docs, k, percent, counters)
    links = links.checkpoint()
    ends = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id"))).distinct()
    groups = connected_components(ends, links)
    nodes = members.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least"))
    grouped = nodes.join(groups.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    of_node = grouped.join(named, "component").select("node", "component_id")
    return members.join(of_node, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), ROW_KEY
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near copies left, the one with the smallest id."""
    found = near_copies(docs)
    chosen = found.where("n_shingles > 0").groupBy("component_id").agg(F.min_by(ROW_KEY, F.struct("doc_id", ROW_KEY)).alias(ROW_KEY))
    alone = found.where("n_shingles = 0").select(ROW_KEY)
    return keep_rows(docs, chosen.select(ROW_KEY).unionByName(alone))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents grouped by links of at least 90 percent of common 3-word shingles."""
    return near_copies(read_corpus(spark, folder), k=3, percent=90).drop(ROW_KEY)
