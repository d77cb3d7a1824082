"""Passages that repeat anywhere in a corpus, found by hashes of word windows.

Every window of so many words has a seed in it: the smallest hash of its short
word sequences (winnowing).  Equal windows have equal seeds at the same place,
so only windows with a seed in common are compared, all by their hashes; no match
is extended word by word.  Neighbouring repeated windows make up a maximal repeat.

The join runs on packed arrays: tasks sort their seeds into buckets by hash, and
each bucket compares its seeds with numpy.  Windows that repeat within a task's
own stretch of text are settled there and sent once, so a passage that a third
of all documents share doesn't pile up in one bucket.  No pairs are formed.

A line shorter than a window can put many different windows under one seed.  The
windows of such frequent seeds, found in a sample of the documents, are dealt out
by seed and window together.  Equal windows agree in both, so they still meet.

Windows are compared by 112 bits of hashes (64 of the seed, 48 of the window).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import ROW_KEY, read_corpus, row_key
from tidemark.llm.words import blocks, grams, hashes, mix, pack, split, unpack, whole

WINDOW = 35
SEED_WORDS = 8
STRETCH = 1 << 23
SAMPLE = 16
#: Consecutive windows of one document with the same seed.
SEED = np.dtype([("seed", "<u8"), ("row", "<i8"), ("at", "<u4"), ("n", "u1")])
RANGE = np.dtype([("row", "<i8"), ("start", "<u4"), ("stop", "<u4")])


def _lowest(h: np.ndarray, size: int) -> np.ndarray:
    """The place of the smallest item among every ``size`` consecutive ones; the last of equals."""
    place, least, span = np.arange(len(h)), h, 1
    while span < size:
        step = min(span, size - span)
        right = least[step:] <= least[:-step]
        least = np.where(right, least[step:], least[:-step])
        place = np.where(right, place[step:], place[:-step])
        span += step
    return place


def _ranges(rows: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """Word ranges covered by windows that start at ``at``; neighbours are put together."""
    order = np.lexsort((at, rows))
    rows, at = rows[order], at[order].astype(np.int64)
    new = np.append(True, (np.diff(rows) != 0) | (np.diff(at) > 1))[: len(at)]
    out = np.zeros(int(new.sum()), RANGE)
    out["row"], out["start"] = rows[new], at[new]
    out["stop"] = at[np.append(new[1:], True)[: len(at)]] + window
    return out


def _seeds(texts: pa.Array, keys: np.ndarray, window: int, frequent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For stretches of text: seeds, hashes of their windows, and the ranges settled here.

    Each window under a ``frequent`` seed has an entry of its own.
    """
    for low, high, data, bounds in blocks(texts, STRETCH):
        words = split(data, bounds)
        h = hashes(words)
        if len(h) < window:
            continue
        at = np.flatnonzero(whole(words.first, window, len(h)))
        if not len(at):
            continue
        short = grams(h, SEED_WORDS)
        place = _lowest(short, window - SEED_WORDS + 1)[at]
        hashed = grams(h, window)[at]
        row = keys[low:high][words.documents()[at]]
        start = at - words.first[:-1][words.documents()[at]]

        order = np.argsort(hashed, kind="stable")
        same = hashed[order][1:] == hashed[order][:-1]
        again, repeated = np.zeros(len(at), bool), np.zeros(len(at), bool)
        again[order[1:]] = same
        repeated[order[1:]] |= same
        repeated[order[:-1]] |= same
        settled = _ranges(row[repeated], start[repeated], window)

        sent = np.flatnonzero(~again)
        place, hashed, row, start, at = place[sent], hashed[sent], row[sent], start[sent], at[sent]
        new = np.append(True, (np.diff(place) != 0) | (np.diff(at) != 1)) | np.isin(short[place], frequent)
        heads = np.flatnonzero(new)
        seeds = np.zeros(len(heads), SEED)
        seeds["seed"], seeds["row"], seeds["at"] = short[place[heads]], row[heads], start[heads]
        seeds["n"] = np.diff(np.append(heads, len(sent)))
        yield seeds, hashed, settled


def frequent_seeds(docs: DataFrame, window: int, buckets: int) -> np.ndarray:
    """Seeds with more than a quarter of a bucket's share of all windows, in a sample of the documents."""
    none = np.zeros(0, np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[ROW_KEY].to_numpy(zero_copy_only=False)
            for seeds, hashed, _ in _seeds(batch["text"], keys, window, none):
                seed, of = np.unique(seeds["seed"], return_inverse=True)
                n = np.bincount(of, seeds["n"]).astype(np.int64)
                columns = [pa.array([*seed.view(np.int64).tolist(), None], pa.int64()), pa.array([*n.tolist(), len(hashed)], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["seed", "n"])

    sample = docs.where(F.pmod(ROW_KEY, F.lit(SAMPLE)) == 0).select(ROW_KEY, "text")
    counts = sample.mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    most = counts.orderBy(F.desc("n")).limit(4 * buckets + 1).collect()  # the sum of all comes first, without a seed
    total = sum(r.n for r in most if r.seed is None)
    return np.array([r.seed for r in most if r.seed is not None and 4 * buckets * r.n > total], np.int64).view(np.uint64)


def deal_windows(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """Seeds and hashes of windows, packed by ``bucket``, and the ranges settled before; equal windows share a bucket."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_seeds(docs, window, buckets))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[ROW_KEY].to_numpy(zero_copy_only=False)
            for seeds, hashed, settled in _seeds(batch["text"], keys, window, frequent.value):
                first = hashed[np.cumsum(seeds["n"], dtype=np.int64) - seeds["n"]]
                dealt_by = seeds["seed"] + np.where(np.isin(seeds["seed"], frequent.value), first, np.uint64(0))
                bucket = (dealt_by % np.uint64(buckets)).astype(np.int64)
                of_window = np.repeat(bucket, seeds["n"])
                order, by_window = np.argsort(bucket, kind="stable"), np.argsort(of_window, kind="stable")
                used, cuts = np.unique(bucket[order], return_index=True)
                seed_parts = np.split(seeds[order], cuts[1:])
                window_parts = np.split(hashed[by_window], np.searchsorted(of_window[by_window], used)[1:])
                told = [b""] * len(used)
                told[len(settled) % len(used)] = settled.tobytes()
                columns = [
                    pa.array(used, pa.int32()),
                    pa.array([x.tobytes() for x in seed_parts], pa.binary()),
                    pa.array([pack(x >> np.uint64(16)) for x in window_parts], pa.binary()),
                    pa.array(told, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "seeds", "windows", "settled"])

    return docs.select(ROW_KEY, "text").mapInArrow(deal, "bucket int, seeds binary, windows binary, settled binary")


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word ranges (row key, ``start``, ``stop``) covered by windows that occur more than once.

    ``docs`` has the row key and ``text``.  A document's ranges can overlap.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def extend(table: pa.Table) -> pa.Table:
        seeds = np.frombuffer(b"".join(table["seeds"].to_pylist()), SEED)
        hashed = np.concatenate([unpack(x) for x in table["windows"].to_pylist()])
        _, of, times = np.unique(seeds["seed"], return_inverse=True, return_counts=True)
        shared = times[of] > 1
        sizes = seeds["n"].astype(np.int64)
        hashed = hashed[np.repeat(shared, sizes)]
        seeds, sizes = seeds[shared], sizes[shared]
        inner = np.arange(len(hashed)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        both = np.repeat(mix(seeds["seed"]), sizes) + hashed
        order = np.argsort(both, kind="stable")
        same = both[order][1:] == both[order][:-1]
        repeated = np.zeros(len(both), bool)
        repeated[order[1:]] |= same
        repeated[order[:-1]] |= same
        found = _ranges(np.repeat(seeds["row"], sizes)[repeated], (np.repeat(seeds["at"], sizes) + inner)[repeated], window)
        found = np.concatenate([found, np.frombuffer(b"".join(table["settled"].to_pylist()), RANGE)])
        return pa.table({ROW_KEY: found["row"], "start": found["start"].astype(np.int32), "stop": found["stop"].astype(np.int32)})

    return deal_windows(docs, window, buckets).groupBy("bucket").applyInArrow(extend, f"{ROW_KEY} long, start int, stop int")


def _cut(text: str | None, ranges: list[dict] | None) -> tuple[str, int, int]:
    """The words outside the ranges joined by single spaces; how many words there were, and how many went."""
    data = np.frombuffer((text or "").encode() + b" ", np.uint8)
    words = split(data, np.array([0, len(data)]))
    n = len(words.starts)
    depth = np.zeros(n + 1, np.int64)
    if ranges:
        np.add.at(depth, [x["start"] for x in ranges], 1)
        np.add.at(depth, [x["stop"] for x in ranges], -1)
    stay = np.cumsum(depth)[:n] == 0
    data = data.copy()
    data[words.ends] = 0x20
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts[stay]] += 1
    inside[words.ends[stay] + 1] -= 1
    return data[np.cumsum(inside[:-1], dtype=np.int8) > 0].tobytes()[:-1].decode(), n, int(n - stay.sum())


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, the ``text`` without words in repeated windows, ``n_words`` before and ``n_removed``.

    Kept words are joined by single spaces.  All copies of a passage go.  A
    missing text has no words.
    """
    keyed = docs.select("doc_id", row_key().alias(ROW_KEY), "text")
    of_row = repeated_ranges(keyed, window).groupBy(ROW_KEY).agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [_cut(t.as_py(), r.as_py()) for t, r in zip(batch["text"], batch["ranges"], strict=True)]
            texts, n, gone = zip(*done, strict=True) if done else ([], [], [])
            columns = [batch["doc_id"], pa.array(texts, pa.string()), pa.array(n, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "n_removed"])

    schema = keyed.select("doc_id", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    return keyed.join(of_row, ROW_KEY, "left").select("doc_id", "text", "ranges").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document without its repeated passages: word counts and a digest of what is left."""
    cut = without_repeats(read_corpus(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
