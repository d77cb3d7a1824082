"""Near copies by SimHash fingerprints that differ in three bits at most.

A fingerprint has 64 bits, each the majority over the hashes of a text's word
shingles.  Fingerprints are looked up through a perfect Golay code: it puts
every 23-bit word within three bits of exactly one of 4096 codewords.  A word's
keys are the codewords nearest to itself and to its neighbours at one bit, six
at most.  Words that differ in two bits have a neighbour in common, so they
share a key.

Three wrong bits leave one of the fingerprint's four quarters intact.  Each
quarter is therefore joined exactly, together with the codewords of the 23 bits
that follow it (going round).  Whatever three bits are wrong, one of the intact
quarters has two of them at most in those 23 bits, so no link is lost.  What
shares a key is then compared in full.

Equal fingerprints are one node.  Groups under a key are compared where they
lie, and only the links that join something new leave the task.  Members of a
group too large for that (``CROWD``) are linked through the points between
them instead: three bits apart means one bit from a point that is two bits from
the other.  A point has 2,081 such neighbours at most, so the work stays in
proportion to the fingerprints however close together they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.corpus import read_corpus
from tidemark.operators.graph import connected_components
from tidemark.session import shared_dir

SHINGLE = 3
SEED = 42
DISTANCE = 3
CROWD = 4096
LINK = "src long, dst long"
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101
LENGTH, CHECKS = 23, 11


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECKS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECKS)
    return word


def _errors() -> np.ndarray:
    """The wrong bits that each remainder stands for; the code is perfect, so there is one answer."""
    table = np.zeros(1 << CHECKS, np.uint32)
    for n in range(DISTANCE + 1):
        for bits in combinations(range(LENGTH), n):
            word = sum(1 << b for b in bits)
            table[_remainder(word)] = word
    return table


REMAINDERS = np.array([_remainder(1 << b) for b in range(LENGTH)], np.uint32)
ERRORS = _errors()


def codewords(words: np.ndarray) -> np.ndarray:
    """The number (12 bits) of the codeword nearest to each 23-bit word."""
    rest = np.zeros(len(words), np.uint32)
    for bit, remainder in enumerate(REMAINDERS):
        rest ^= (words >> np.uint32(bit) & np.uint32(1)) * remainder
    return (words ^ ERRORS[rest]) >> np.uint32(CHECKS)


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of fingerprints, and the fingerprint that each belongs to.

    A key has the number of the quarter, its bits, and the number of a codeword.
    """
    found, owner = [], []
    for quarter in range(4):
        turned = prints if not quarter else prints >> np.uint64(16 * quarter) | prints << np.uint64(64 - 16 * quarter)
        exact = (turned & np.uint64(0xFFFF) | np.uint64(quarter << 16)).astype(np.int64)
        word = (turned >> np.uint64(16) & np.uint64((1 << LENGTH) - 1)).astype(np.uint32)
        near = np.sort(np.stack([codewords(word ^ np.uint32(flip)) for flip in (0, *(1 << b for b in range(LENGTH)))], 1))
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :-1]
        row = np.nonzero(new)[0]
        found.append(exact[row] << 12 | near[new])
        owner.append(prints[row])
    return np.concatenate(found), np.concatenate(owner)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The fingerprint of a text; one without words has no bits."""
    words = (text or "").encode().lower().split()  # of bytes: only A-Z change, only ASCII white space parts words
    if not words:
        return 0
    parts = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
    hashed = np.fromiter((xxh64_intdigest(x, SEED) for x in parts), ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashed), 1 << 16):
        ones += np.unpackbits(hashed[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashed)).tobytes(), "big")


def links_in_groups(group: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same group, as many as it takes to connect them.

    ``group`` is sorted.  Each item is compared with the next one of its group, then
    with the one after that, and so on.
    """
    home, found = np.arange(len(group)), []
    at, step = np.arange(len(group)), 0
    while len(at):
        step += 1
        at = at[at + step < len(group)]
        at = at[group[at] == group[at + step]]
        near = at[(home[at] != home[at + step]) & (np.bitwise_count(prints[at] ^ prints[at + step]) <= DISTANCE)]
        for one in near.tolist():
            a, b = one, one + step
            while home[a] != a:
                a = home[a]
            while home[b] != b:
                b = home[b]
            if a != b:
                home[max(a, b)] = min(a, b)
                found.append((one, one + step))
        if len(near):
            while (home[home] != home).any():
                home = home[home]
    one, two = np.array(found, np.int64).reshape(-1, 2).T
    return prints[one], prints[two]


def _compare(crowd: int):
    """Compare groups as they arrive in order of their keys.

    Yields links; a member of a crowded group comes without a partner.
    """

    def told(src: np.ndarray, dst: np.ndarray | None) -> pa.RecordBatch:
        other = pa.nulls(len(src), pa.int64()) if dst is None else pa.array(dst.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(src.view(np.int64)), other], ["src", "dst"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, prints, crowded = np.zeros(0, np.int64), np.zeros(0, np.uint64), -1
        for batch in batches:
            group = np.append(group, batch["key"].to_numpy())
            prints = np.append(prints, batch["print"].to_numpy().view(np.uint64))
            if not len(group):
                continue
            _, first, size = np.unique(group, return_index=True, return_counts=True)
            many = np.repeat((size > crowd) | (group[first] == crowded), size)
            if many.any():
                crowded = group[many][-1]
                yield told(prints[many], None)
                group, prints = group[~many], prints[~many]
            last = int(np.searchsorted(group, group[-1])) if len(group) and not many[-1] else len(group)
            if last:  # the last group may go on in the next batch
                yield told(*links_in_groups(group[:last], prints[:last]))
            group, prints = group[last:], prints[last:]
        if len(group):
            yield told(*links_in_groups(group, prints))

    return compare


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["print"].to_numpy().view(np.uint64)
        for at in range(0, len(prints), 1 << 14):
            key, owner = keys(prints[at : at + (1 << 14)])
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(owner.view(np.int64))], ["key", "print"])


def _points(bits: int):
    """All points within so many bits of each fingerprint."""
    flips = np.array([sum(1 << b for b in x) for n in range(bits + 1) for x in combinations(range(64), n)], np.uint64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["print"].to_numpy()
            for at in range(0, len(prints), 256):
                part = prints[at : at + 256]
                point = (part.view(np.uint64)[:, None] ^ flips).ravel().view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(point), pa.array(np.repeat(part, len(flips)))], ["point", "print"])

    return spread


def crowd_links(prints: DataFrame) -> DataFrame:
    """Links (``src, dst``) that connect all fingerprints (``print``) within three bits, through the points between them."""
    kind = "point long, print long"
    hubs = prints.mapInArrow(_points(1), kind).groupBy("point").agg(F.min("print").alias("src"))
    near = prints.mapInArrow(_points(2), kind)  # holds what is one bit away, too
    return near.join(hubs, "point").where("src != print").select("src", F.col("print").alias("dst")).distinct()


def fingerprint_links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (``src, dst``) that connect all distinct fingerprints (``print``) within three bits of each other."""
    keyed = prints.mapInArrow(_with_keys, "key long, print long")
    found = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_compare(crowd), LINK).checkpoint()
    links = found.where("dst IS NOT NULL").distinct()
    crowded = found.where("dst IS NULL").select(F.col("src").alias("print")).distinct()
    return links if crowded.isEmpty() else links.unionByName(crowd_links(crowded))


def fingerprint_groups(docs: DataFrame, shingle: int = SHINGLE, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, its ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for each row.

    ``component_id`` is the smallest id that can be reached over any number of
    links, its own included.  A missing or empty text has fingerprint zero, which
    links like any other.  A missing id is a component's id only if all its
    documents lack one.  Repeated rows stay.
    """
    shared_dir(docs.sparkSession)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), shingle) for x in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = columns.mapInArrow(describe, "doc_id long, print long").checkpoint()
    nodes = found.groupBy("print").agg(F.min("doc_id").alias("least")).checkpoint()
    links = fingerprint_links(nodes.select("print"), crowd).checkpoint()
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    grouped = connected_components(ends, links).withColumnRenamed("id", "print").join(nodes, "print")
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    joined = grouped.join(named, "component").select("print", "component_id")
    least = nodes.join(joined, "print", "left").select("print", F.coalesce("component_id", "least").alias("component_id"))
    return found.join(least, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents grouped by fingerprints within three bits."""
    return fingerprint_groups(read_corpus(spark, folder))
