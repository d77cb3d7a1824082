"""Toxic passages, tagged by a linear-chain conditional random field.

Labels exist for documents only.  Token labels come from them: a word of a
toxic document is labelled toxic if it, or one of its beginnings, is many times
as frequent in toxic documents as in clean ones.  A two-state chain with hashed
features (the word and its beginnings) learns these labels.  Forward-backward
marginals then give each word's chance to be toxic; their sum and the text's
length give the document's score, and runs of likely words the offending spans.

The model is fitted on a bounded sample of labelled rows (``MOST_LABELLED`` of
each class, texts up to ``LONGEST_LABELLED`` characters).  Scoring reads every
text in full.  A missing or empty text has no toxic words and gets the score of
such a text.  Without labels of both classes every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import free_name, read_corpus
from tidemark.llm.words import NOT_LETTERS, Words, blocks, hashes, prefix_hashes, split

MOST_LABELLED = 2000
LONGEST_LABELLED = 10_000
BEGINNINGS = [None, 3, 4, 5, 6, 7, 8]
TABLE = 1 << 18
LIFT = 12.0
LEAST_SEEN = 4
ROUNDS = 60
WORDS_AT_ONCE = 1 << 15
THRESHOLD = 0.7
RESULT = "_toxicity"
SPANS = "struct<score: double, predicted: int, spans: array<struct<start: int, end: int>>>"


class Model(NamedTuple):
    """Weights of hashed features, bias, log potentials of the four transitions, weights of a document's sums."""

    weights: np.ndarray
    bias: float
    steps: np.ndarray
    document: np.ndarray


def _features(words: Words) -> np.ndarray:
    return (prefix_hashes(words, BEGINNINGS) % np.uint64(TABLE)).astype(np.int32)


def marginals(scores: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's chance to be toxic, with the forward and backward messages.

    ``scores`` are log odds of the words alone; document d has words first[d]
    to first[d + 1].  All documents advance together, the longest first, so
    the documents still going are always the leading ones.
    """
    odds = np.exp(np.clip(scores, -30, 30))
    (a, b), (c, d) = np.exp(steps)
    forward, backward = np.zeros(len(scores)), np.full(len(scores), 0.5)
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    heads, sizes = first[:-1][order], lengths[order]
    going = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), "right")
    for t, n in enumerate(going):
        at = heads[:n] + t
        if t:
            f = f[:n]
            one, zero = (b + f * (d - b)) * odds[at], a + f * (c - a)
        else:
            one, zero = b * odds[at], np.full(n, a)
        f = one / (one + zero)
        forward[at] = f
    for t in range(len(going) - 2, -1, -1):
        at = heads[: going[t + 1]] + t
        g = backward[at + 1]
        one, zero = g * odds[at + 1], 1 - g
        to_one, to_zero = c * zero + d * one, a * zero + b * one
        backward[at] = to_one / (to_one + to_zero)
    both = forward * backward
    return both / (both + (1 - forward) * (1 - backward)), forward, backward


def _expected_steps(scores: np.ndarray, forward: np.ndarray, backward: np.ndarray, at: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How often each of the four transitions into the words ``at`` is expected, worked out a stretch at a time."""
    total = np.zeros(4)
    for n in range(0, len(at), 1 << 16):
        now = at[n : n + (1 << 16)]
        odds, f, g = np.exp(np.clip(scores[now], -30, 30)), forward[now - 1], backward[now]
        joint = np.stack([(1 - f) * (1 - g), (1 - f) * g * odds, f * (1 - g), f * g * odds]) * np.exp(steps).reshape(4, 1)
        total += (joint / joint.sum(axis=0)).sum(axis=1)
    return total


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Features of the distinct words, and which of them each word is."""
    _, at, which = np.unique(hashes(words), return_index=True, return_inverse=True)
    order = np.argsort(at)
    place = np.empty(len(at), np.int32)
    place[order] = np.arange(len(at))
    at = at[order]
    return _features(words._replace(starts=words.starts[at], ends=words.ends[at])), place[which]


def _token_labels(features: np.ndarray, which: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words of toxic documents with a feature that is much more frequent there."""
    telling = np.zeros(features.shape[1], bool)
    clean_words, toxic_words = (np.bincount(which[toxic == x], minlength=len(telling)) for x in (False, True))
    for row in features:
        clean_seen, toxic_seen = (np.bincount(row, n, TABLE) for n in (clean_words, toxic_words))
        lift = (toxic_seen / max(toxic.sum(), 1)) / ((clean_seen + 1) / max((~toxic).sum(), 1))
        telling |= ((lift >= LIFT) & (toxic_seen >= LEAST_SEEN))[row]
    return toxic & telling[which]


def _sums(chance: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What a document's score is made of: the toxic words expected, and how many words there are."""
    total = np.diff(np.append(0, np.cumsum(chance))[first])
    n = np.diff(first)
    return np.stack([np.ones(len(n)), np.log(total + 0.1), np.log(n + 10.0), np.log(total / np.maximum(n, 1) + 0.001)], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, lightly held back."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        held = np.diag([1e-3] + [0.1] * (len(w) - 1))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + held, x.T @ (p - y) + held @ w)
    return w


def fit(texts: list[str], toxic: list[bool]) -> Model | None:
    """Fit the chain and the document score; None if a class is missing."""
    if len(set(toxic)) < 2:
        return None
    column, parts = pa.array(texts, pa.large_string()), []
    for _, _, data, bounds in blocks(column, 1 << 40):
        parts.append(split(data, bounds, lower=True, apart=NOT_LETTERS))
    words = parts[0]
    (features, which), of = _distinct(words), words.documents()
    wanted = _token_labels(features, which, np.array(toxic)[of]).astype(float)
    inner = np.ones(len(of), bool)
    inner[words.first[:-1][np.diff(words.first) > 0]] = False
    now = np.flatnonzero(inner)
    seen = np.bincount((2 * wanted[now - 1] + wanted[now]).astype(np.int8), minlength=4).astype(float)

    # Adam on the conditional likelihood of the labels
    weights, rest = np.zeros(TABLE), np.array([-3.0, 0, 0, 0, 0])
    moments = [np.zeros(TABLE), np.zeros(TABLE), np.zeros(5), np.zeros(5)]
    for k in range(1, ROUNDS + 1):
        scores, steps = weights[features].sum(axis=0)[which] + rest[0], rest[1:].reshape(2, 2)
        chance, forward, backward = marginals(scores, words.first, steps)
        off = chance - wanted
        slope, of_word = np.zeros(TABLE), np.bincount(which, off, features.shape[1])
        for row in features:
            slope += np.bincount(row, of_word, TABLE)
        others = np.append(off.sum(), _expected_steps(scores, forward, backward, now, steps) - seen)
        for x, slope_of, m, v in ((weights, slope + 0.05 * weights, *moments[:2]), (rest, others, *moments[2:])):
            m += 0.1 * (slope_of - m)
            v += 0.01 * (slope_of**2 - v)
            x -= 0.25 * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.99**k)) + 1e-6)
    weights[np.abs(weights) < 1e-3] = 0
    steps = rest[1:].reshape(2, 2)
    chance = marginals(weights[features].sum(axis=0)[which] + rest[0], words.first, steps)[0]
    document = _logistic(_sums(chance, words.first), np.array(toxic, float))
    return Model(weights.astype(np.float32), float(rest[0]), steps, document)


def train(docs: DataFrame, labels: DataFrame, use: Column) -> Model | None:
    """Fit a model on a bounded sample of the labelled documents that ``use`` admits.

    ``labels`` has ``doc_id, toxic``.  The sample is the same on every run: the
    smallest hashes of the ids.
    """
    known = labels.where(use & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    short = docs.where(F.char_length("text") <= LONGEST_LABELLED).select("doc_id")
    there = known.join(short, "doc_id", "left_semi")
    ordered = [there.where(F.col("toxic") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED) for x in (0, 1)]
    chosen = F.broadcast(ordered[0].unionByName(ordered[1]))  # MOST_LABELLED ids of each class
    rows = (
        docs.where(F.char_length("text") <= LONGEST_LABELLED)
        .select("doc_id", "text")
        .join(chosen, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"), F.max("text").alias("text"))
        .orderBy("doc_id")
        .collect()
    )
    return fit([r["text"] for r in rows], [r["toxic"] == 1 for r in rows])


def _spans(words: Words, tagged: np.ndarray) -> pa.Array:
    """Runs of tagged words of each document, as offsets in characters."""
    at = np.flatnonzero(tagged)
    counts = np.zeros(len(words.first) - 1, np.int64)
    low = high = np.zeros(0, np.int64)
    if len(at):
        of = words.documents()[at]
        new = np.append(True, (np.diff(at) > 1) | (np.diff(of) > 0))
        heads, tails = at[new], at[np.append(new[1:], True)]
        characters = np.zeros(len(words.data) + 1, np.int32)
        np.cumsum((words.data & 0xC0) != 0x80, out=characters[1:])
        begin = characters[words.bounds[of[new]]]
        low, high = characters[words.starts[heads]] - begin, characters[words.ends[tails]] - begin
        counts = np.bincount(of[new], minlength=len(counts))
    both = pa.StructArray.from_arrays([pa.array(low, pa.int32()), pa.array(high, pa.int32())], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), both)


def score_texts(texts: pa.Array, model: Model | None) -> pa.StructArray:
    """Score, decision and toxic spans of each text."""
    scores, spans = [np.zeros(0)], []
    for low, high, data, bounds in blocks(texts):
        words = split(data, bounds, lower=True, apart=NOT_LETTERS)
        if model is None:
            scores.append(np.zeros(high - low))
            spans.append(_spans(words, np.zeros(len(words.starts), bool)))
            continue
        alone = np.full(len(words.starts), model.bias)
        for n in range(0, len(alone), WORDS_AT_ONCE):  # the features of all words would take many times the text's memory
            now = slice(n, n + WORDS_AT_ONCE)
            for row in _features(words._replace(starts=words.starts[now], ends=words.ends[now])):
                alone[now] += model.weights[row]
        chance = marginals(alone, words.first, model.steps)[0]
        scores.append(1 / (1 + np.exp(-np.clip(_sums(chance, words.first) @ model.document, -30, 30))))
        spans.append(_spans(words, chance >= 0.5))
    score = np.concatenate(scores)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    columns = [pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32)), pa.chunked_array(spans, kind).combine_chunks()]
    return pa.StructArray.from_arrays(columns, ["score", "predicted", "spans"])


def score_documents(docs: DataFrame, model: Model | None, result: str = RESULT) -> DataFrame:
    """``docs`` with a struct of ``score, predicted, spans``.

    It replaces a column of its name (``result``); other columns stay.  Missing and
    empty texts have a score, too.
    """
    docs = docs.drop(result)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = score_texts(batch["text"], shared.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, result])

    return docs.mapInArrow(score, docs.withColumn(result, F.lit(None).cast(SPANS)).schema)


def held_out(doc_id: Column) -> Column:
    """The third of all ids whose labels are never learnt."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that aren't toxic; columns stay as they are."""
    model = train(docs, labels, ~held_out(F.col("doc_id")))
    result = free_name(docs, RESULT)
    return score_documents(docs, model, result).where(F.col(result)["predicted"] == 0).drop(result)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every stored document, learnt from the labels outside the held-out third."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    model = train(docs, read_corpus(spark, folder, "labels"), ~held_out(F.col("doc_id")))
    return score_documents(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), f"{RESULT}.*")
