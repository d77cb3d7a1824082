"""Passages of benchmark items in documents, even with words replaced.

Seeds are hashes of a few words of a window, picked by fixed masks; the words a
mask skips may differ.  Documents and benchmark items that share a seed are
aligned there and compared word by word: a leak is a stretch of at least
``LEAST_WORDS`` words (or the whole item, if shorter) of which ``PERCENT`` are
the same.

Seeds of all benchmark items are marked in a table of fixed size, which every
task gets; only seeds that hit it leave a task, so the documents themselves are
never shuffled.  Words are lower-cased runs of letters and digits.  Items
shorter than ``LEAST_WORDS`` have masks of their own length, which find them
wherever the replaced words stand.  Missing texts hold nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import ROW_KEY, drop_rows, read_corpus, row_key
from tidemark.llm.words import NOT_ALNUM, blocks, hashes, mix, split, whole
from tidemark.session import shared_dir

MASKS = ["1100101101", "1011000111", "1101010011", "1110011001"]
SHARES = 5
LEAST_WORDS = 13
PERCENT = 80
MARKS = 1 << 25


def item_masks(n_words: int) -> list[str]:
    """Masks for items of so many words.

    The words of a short item are dealt into ``SHARES`` shares, and each mask
    skips as many shares as words may differ, so one mask skips all of those.
    """
    if n_words >= LEAST_WORDS:
        return MASKS
    spare = n_words * (100 - PERCENT) // 100
    return ["".join("01"[k % SHARES not in skipped] for k in range(n_words)) for skipped in combinations(range(SHARES), spare)]


def spaced_seeds(h: np.ndarray, first: np.ndarray, masks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of every window under every mask (a row for each mask), and where the windows start."""
    at = np.flatnonzero(whole(first, len(masks[0]), len(h)))
    out = np.zeros((len(masks), len(at)), np.uint64)
    for n, mask in enumerate(masks):
        for k in (k for k, x in enumerate(mask) if x == "1"):
            out[n] = (out[n] + h[at + k]) * np.uint64(0x9E3779B97F4A7C15 + 2 * n)
            out[n] ^= out[n] >> np.uint64(29)
    return mix(out), at


def _item_words(items: DataFrame) -> DataFrame:
    """The word hashes of each different item, once: ``item_key, item_id, item``."""

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in blocks(batch["text"]):
                words = split(data, bounds, lower=True, apart=NOT_ALNUM)
                h = hashes(words)
                whole_items = pa.array([h[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["item_id"][low:high], whole_items], ["item_id", "item"])

    kind = items.schema["item_id"].dataType.simpleString()
    found = items.select("item_id", "text").mapInArrow(words_of, f"item_id {kind}, item binary").where("octet_length(item) > 0")
    return found.withColumn("item_key", F.xxhash64("item_id", "item")).dropDuplicates(["item_key"])


def _item_seeds(words: DataFrame) -> DataFrame:
    """Seeds of the benchmark and where they stand in their items: ``seed, item_key, place``."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, item in zip(batch["item_key"], batch["item"], strict=True):
                h = np.frombuffer(item.as_buffer(), np.uint64)
                found, at = spaced_seeds(h, np.array([0, len(h)]), item_masks(len(h)))
                columns = [pa.array(found.ravel().view(np.int64)), pa.repeat(key, found.size), pa.array(np.tile(at, len(found)), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["seed", "item_key", "place"])

    return words.select("item_key", "item").mapInArrow(seeds, "seed long, item_key long, place int")


def _marks(seeds: DataFrame) -> np.ndarray:
    """Which of ``MARKS`` places some seed falls on; the rest of a document's seeds needn't be looked up."""
    places = seeds.select(F.pmod("seed", F.lit(MARKS)).alias("at")).distinct()
    words = places.groupBy(F.expr("at div 64").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits"))
    table = np.zeros(MARKS // 64, np.int64)
    found = words.toArrow()  # MARKS bits in all
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, start_word, n_words, n_same`` and the row key.

    One row for each document and item, of the longest stretch.  ``items`` has
    ``item_id, text``; ids can be missing or repeat, so items are told apart by
    id and words.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    wanted = _item_words(items).checkpoint()
    seeds = _item_seeds(wanted).checkpoint()
    marks = spark.sparkContext.broadcast(_marks(seeds))
    n_words = F.expr("octet_length(item) div 8")
    reach = int(wanted.agg(F.max(n_words)).first()[0] or 0)
    sizes = wanted.select(F.least(n_words, F.lit(LEAST_WORDS)).alias("n")).distinct().collect()  # LEAST_WORDS rows at most
    all_masks = [item_masks(r.n) for r in sizes]

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[ROW_KEY].to_numpy(zero_copy_only=False)
            for low, _, data, bounds in blocks(batch["text"]):
                words = split(data, bounds, lower=True, apart=NOT_ALNUM)
                h = hashes(words)
                hits_at, hit_seeds = [], []
                for masks in all_masks:
                    found, at = spaced_seeds(h, words.first, masks)
                    place = found % np.uint64(MARKS)
                    m, g = np.nonzero((marks.value[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1))
                    hits_at.append(at[g])
                    hit_seeds.append(found[m, g].view(np.int64))
                if not sum(map(len, hits_at)):
                    continue
                at, seed = np.concatenate(hits_at), np.concatenate(hit_seeds)
                order = np.argsort(at, kind="stable")
                at, seed = at[order], seed[order]
                of = words.documents()[at]
                # hits near each other share the words around them
                cuts = np.flatnonzero((np.diff(of) > 0) | (np.diff(at) > reach)) + 1
                rows = []
                for d, places, found in zip(of[np.append(0, cuts)].tolist(), np.split(at, cuts), np.split(seed, cuts), strict=True):
                    start, stop = max(words.first[d], places[0] - reach), min(words.first[d + 1], places[-1] + reach)
                    rows.append((low + d, start - words.first[d], h[start:stop].tobytes(), found, places - start))
                of_row, starts, around, seed, places = zip(*rows, strict=True)
                columns = [
                    batch["doc_id"].take(pa.array(of_row)),
                    pa.array(keys[list(of_row)]),
                    pa.array(starts, pa.int64()),
                    pa.array(around, pa.binary()),
                    pa.array(seed, pa.list_(pa.int64())),
                    pa.array(places, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", ROW_KEY, "start", "around", "seeds", "places"]
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias(ROW_KEY), "text")
    near = keyed.mapInArrow(hits, f"doc_id long, {ROW_KEY} long, start long, around binary, seeds array<long>, places array<long>").checkpoint()
    each = near.select(ROW_KEY, "start", F.explode(F.arrays_zip("seeds", "places")).alias("x"))
    joined = each.select(ROW_KEY, "start", F.col("x.seeds").alias("seed"), F.col("x.places").alias("at")).join(seeds.select("seed", "item_key", "place"), "seed")
    # a short item can stand at many places of a document, whose words are sent once for all of them
    aligned = joined.groupBy(ROW_KEY, "start", "item_key").agg(F.collect_set(F.col("at") - F.col("place")).alias("shifts"))
    both = aligned.join(near.select("doc_id", ROW_KEY, "start", "around").dropDuplicates([ROW_KEY, "start"]), [ROW_KEY, "start"])
    both = both.join(wanted, "item_key")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for around, item, shifts in zip(*(batch[c] for c in ("around", "item", "shifts")), strict=True):
                stretches = [longest_stretch(around.as_py(), item.as_py(), shift) for shift in shifts.as_py()]
                found.append(max(stretches, key=lambda x: (x[1], x[2], x[0])))
            table = pa.table(
                {c: batch[c] for c in ("doc_id", ROW_KEY, "item_key", "item_id")}
                | {
                    "start_word": pa.array([s + a for s, (a, _, _) in zip(batch["start"].to_pylist(), found, strict=True)], pa.int64()),
                    "n_words": pa.array([n for _, n, _ in found], pa.int64()),
                    "n_same": pa.array([n for _, _, n in found], pa.int64()),
                }
            )
            yield from table.filter(pc.greater(table["n_words"], 0)).to_batches()

    kind = items.schema["item_id"].dataType.simpleString()
    compared = both.mapInArrow(compare, f"doc_id long, {ROW_KEY} long, item_key long, item_id {kind}, start_word long, n_words long, n_same long")
    best = F.max_by(F.struct("doc_id", "item_id", "start_word", "n_words", "n_same"), F.struct("n_words", "n_same", "start_word")).alias("best")
    return compared.groupBy(ROW_KEY, "item_key").agg(best).select("best.doc_id", "best.item_id", "best.start_word", "best.n_words", "best.n_same", ROW_KEY)


def longest_stretch(around: bytes, item: bytes, shift: int) -> tuple[int, int, int]:
    """Start, length and equal words of the longest stretch that is similar enough; zeros if there is none.

    ``shift`` is where the item's first word would stand among the words ``around``.
    """
    words, wanted = np.frombuffer(around, np.uint64), np.frombuffer(item, np.uint64)
    low, high = max(shift, 0), min(shift + len(wanted), len(words))
    same = words[low:high] == wanted[low - shift : high - shift]
    least = min(LEAST_WORDS, len(wanted))
    if len(same) < least:
        return 0, 0, 0
    # a stretch is good enough if the balance doesn't fall from its start to its end
    balance = np.append(0, np.cumsum(np.where(same, 100 - PERCENT, -PERCENT)))
    lowest_start = np.minimum.accumulate(balance)
    starts = np.searchsorted(-lowest_start, -balance, "left")
    lengths = np.arange(len(balance)) - starts
    end = int(np.argmax(lengths))
    if lengths[end] < least:
        return 0, 0, 0
    start = int(starts[end])
    return low + start, end - start, int(same[start:end].sum())


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; columns stay as they are."""
    return drop_rows(docs, find_leaks(docs, items))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in the stored documents."""
    return find_leaks(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark")).drop(ROW_KEY)
