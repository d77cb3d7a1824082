"""Text quality learnt without labels.

Simple labellers each look at one trait of a text (symbols, capitals, repeats,
function words, ...) and vote good, bad or not at all.  They overlap and err.
Expectation maximisation over the vote patterns of the whole corpus estimates
how far each labeller can be trusted, and from that the chance that a text with
given votes is good.  These soft labels train a linear scorer on hashed words
and word shapes, which also judges texts on which few labellers vote.

The patterns are counted over all documents.  The scorer is fitted on a bounded
sample of them (``MOST_FITTED`` rows, texts up to ``LONGEST_FITTED``
characters).  Scoring reads whole texts.  A missing or empty text is not kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus
from tidemark.llm.words import LOWER, SPACE, Words, blocks, hashes, mix, prefix_hashes, split

MOST_FITTED = 4000
LONGEST_FITTED = 10_000
TABLE = 1 << 18
ROUNDS = 80
KEEP = 0.5
RESULT = "_quality"

#: Function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to in is that for it with as was on be by are this der die und das von zu den mit ist des dem ein eine nicht "
    "auf für sich le la les et des du un une que qui dans est pour sur par pas de el los las y en por con para se del al no su"
).split()

#: Each labeller's trait with the values from which it votes bad and up to which it votes good (swapped if more is better).
LABELLERS = {
    "symbols": (0.06, 0.01),
    "capitals": (0.35, 0.08),
    "repeats": (0.15, 0.03),
    "variety": (0.25, 0.45),
    "function_words": (0.04, 0.12),
    "ends_in_letter_or_stop": (0.75, 0.95),
    "word_length": (14.0, 9.0),
    "words": (4.0, 20.0),
}


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def _kinds() -> np.ndarray:
    """Bytes by what they are: small letter, capital, digit, white space; other bytes stand for themselves."""
    kind = np.arange(256, dtype=np.uint8)
    kind[[b for b in range(256) if b > 127 or chr(b).islower()]] = ord("x")
    kind[65:91], kind[48:58], kind[SPACE] = ord("X"), ord("9"), 0x20
    return kind


KINDS = _kinds()
STOPS = np.isin(np.arange(256), np.frombuffer(b"xX9.,;:?!'\")-", np.uint8))
PLAIN = np.isin(np.arange(256), np.frombuffer(b"xX9 .,;:?'\"()-", np.uint8))


def _share(flags: np.ndarray, first: np.ndarray, of: np.ndarray | None = None) -> np.ndarray:
    total = np.append(0, np.cumsum(flags))[first]
    return np.diff(total) / np.maximum(np.diff(first) if of is None else of, 1)


def traits(words: Words) -> np.ndarray:
    """The labellers' traits, a row for each in the order of ``LABELLERS``."""
    kind, bounds, first = KINDS[words.data], words.bounds, words.first
    small = split(LOWER[words.data], bounds)
    h = hashes(small)
    letters = _share((kind == ord("X")) | (kind == ord("x")), bounds) * np.diff(bounds)
    again = np.append(False, h[1:] == h[:-1])
    key = np.unique(np.stack([words.documents().astype(np.uint64), h]), axis=1) if len(h) else np.zeros((2, 0), np.uint64)
    distinct = np.bincount(key[0].astype(np.int64), minlength=len(first) - 1)
    listed = split(np.frombuffer(" ".join(FUNCTION_WORDS).encode(), np.uint8), np.array([0, len(" ".join(FUNCTION_WORDS).encode())]))
    n = np.diff(first)
    return np.stack(
        [
            _share(~PLAIN[kind], bounds),
            _share(kind == ord("X"), bounds, letters),
            _share(again, first),
            distinct / np.maximum(np.minimum(n, 400), 1),
            _share(np.isin(h, hashes(listed)), first),
            _share(STOPS[kind[words.ends - 1]], first),
            _share(words.ends - words.starts, first),
            n.astype(float),
        ]
    )


def votes(words: Words) -> np.ndarray:
    """1 for good, 0 for bad, 2 for no vote; a row for each labeller."""
    found = traits(words)
    out = np.full(found.shape, 2, np.int64)
    for row, values, (bad, good) in zip(out, found, LABELLERS.values(), strict=True):
        more_is_bad = bad > good
        row[values >= bad if more_is_bad else values <= bad] = 0
        row[values <= good if more_is_bad else values >= good] = 1
    return out


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Chance of each vote pattern to be good, by expectation maximisation.

    ``patterns`` has a row for each pattern and a column for each labeller.  The
    start is the majority vote; each round estimates how often each labeller
    votes good, bad or not at all on good and on bad texts, and then the texts.
    """
    good = (1 + (patterns == 1).sum(axis=1)) / (2 + (patterns < 2).sum(axis=1))
    for _ in range(rounds):
        chance = []
        for weight in (counts * good, counts * (1 - good)):
            total = np.log((weight.sum() + 1) / (counts.sum() + 2))
            for column in patterns.T:
                seen = np.bincount(column, weight, 3) + 1
                total = total + np.log(seen / seen.sum())[column]
            chance.append(total)
        good = 1 / (1 + np.exp(np.clip(chance[1] - chance[0], -30, 30)))
    return good


def _features(words: Words) -> np.ndarray:
    """Hashed features of each word: the word, its shape, the shape's start, and whether it repeats the last word."""
    h = hashes(split(LOWER[words.data], words.bounds))
    shapes = prefix_hashes(words._replace(data=KINDS[words.data]), [None, 2])
    again = np.append(False, h[1:] == h[:-1]).astype(np.uint64)
    last = KINDS[words.data][words.ends - 1].astype(np.uint64)
    rows = [h, shapes[0], shapes[1], mix(again + np.uint64(7)), mix(last + np.uint64(1000))]
    return np.stack([(mix(row + np.uint64(n)) % np.uint64(TABLE)).astype(np.int32) for n, row in enumerate(rows)])


def _scores(features: np.ndarray, first: np.ndarray, model: Model) -> np.ndarray:
    total = np.zeros(features.shape[1])
    for row in features:
        total += model.weights[row]
    return 1 / (1 + np.exp(-np.clip(model.bias + _share(total, first), -30, 30)))


def fit(texts: list[str], good: np.ndarray) -> Model:
    """Logistic regression on a text's mean features, with chances for labels."""
    model = Model(np.zeros(TABLE), 0.0)
    if not texts:
        return model
    for _, _, data, bounds in blocks(pa.array(texts, pa.large_string()), 1 << 40):
        words = split(data, bounds)
    features, of, n = _features(words), words.documents(), np.maximum(np.diff(words.first), 1)
    weights, bias, m, v = np.zeros(TABLE), np.zeros(1), [np.zeros(TABLE), np.zeros(1)], [np.zeros(TABLE), np.zeros(1)]
    for k in range(1, ROUNDS + 1):
        off = (_scores(features, words.first, Model(weights, float(bias[0]))) - good) / len(texts)
        slope = np.zeros(TABLE)
        for row in features:
            slope += np.bincount(row, (off / n)[of], TABLE)
        for x, g, a, b in ((weights, slope + 1e-6 * weights, m[0], v[0]), (bias, off.sum(keepdims=True), m[1], v[1])):
            a += 0.1 * (g - a)
            b += 0.01 * (g**2 - b)
            x -= 0.3 * (a / (1 - 0.9**k)) / (np.sqrt(b / (1 - 0.99**k)) + 1e-7)
    return Model(weights, float(bias[0]))


def _votes_of(docs: DataFrame) -> DataFrame:
    """``docs`` with the votes on each text as one number."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 3 ** np.arange(len(LABELLERS))
        for batch in batches:
            found = [powers @ votes(split(data, bounds)) for _, _, data, bounds in blocks(batch["text"])]
            found = np.concatenate([np.zeros(0, np.int64), *found])
            yield pa.RecordBatch.from_arrays([batch["place"], batch["size"], pa.array(found)], ["place", "size", "votes"])

    placed = docs.select(F.xxhash64("text").alias("place"), F.char_length("text").cast("long").alias("size"), "text")
    return placed.mapInArrow(vote, "place long, size long, votes long")


def train(docs: DataFrame) -> Model:
    """Estimate the labellers on all documents and fit the scorer on a sample of them."""
    counted = _votes_of(docs).groupBy("votes").count().collect()  # at most 3 ** len(LABELLERS) patterns
    if not counted:
        return fit([], np.zeros(0))
    numbers = np.array([r["votes"] for r in counted])
    patterns = numbers[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    good = dict(zip(numbers.tolist(), estimate(patterns, np.array([r["count"] for r in counted])).tolist(), strict=True))
    short = docs.where(F.char_length("text").between(1, LONGEST_FITTED))
    places = short.select(F.xxhash64("text").alias("place")).distinct().orderBy("place").limit(MOST_FITTED)
    sample = short.join(F.broadcast(places), F.xxhash64("text") == F.col("place"), "left_semi").select("text").distinct()
    texts = sorted(r["text"] for r in sample.limit(MOST_FITTED).collect())
    if not texts:
        return fit([], np.zeros(0))
    powers = 3 ** np.arange(len(LABELLERS))
    seen = np.concatenate([powers @ votes(split(data, bounds)) for _, _, data, bounds in blocks(pa.array(texts, pa.large_string()))])
    return fit(texts, np.array([good[x] for x in seen.tolist()]))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a struct ``_quality`` of ``score`` (0 to 1) and ``keep``, in place of a column of that name; others stay."""
    docs = docs.drop(RESULT)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros(0)]
            for _, _, data, bounds in blocks(batch["text"]):
                words = split(data, bounds)
                parts.append(np.where(np.diff(words.first) > 0, _scores(_features(words), words.first, shared.value), 0))
            found = np.concatenate(parts)
            result = pa.StructArray.from_arrays([pa.array(found), pa.array(found >= KEEP)], ["score", "keep"])
            yield pa.RecordBatch.from_arrays([*batch.columns, result], [*batch.schema.names, RESULT])

    return docs.mapInArrow(score, docs.withColumn(RESULT, F.lit(None).cast("struct<score: double, keep: boolean>")).schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every stored document: ``doc_id, score, keep``."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    return score_documents(docs, train(docs)).select("doc_id", f"{RESULT}.*")
