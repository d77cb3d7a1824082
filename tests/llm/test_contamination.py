"""Benchmark items of any length, against a comparison at every place; texts are made up for the tests."""

import random

import numpy as np

from tidemark.llm import contamination


def longest_anywhere(words, item):
    """Length and equal words of the longest similar stretch over all alignments, and the longest run of equal words."""
    text, wanted = (np.array([hash(x) for x in w], np.int64).view(np.uint64) for w in (words, item))
    best, run = (0, 0), 0
    for shift in range(-len(item) + 1, len(words)):
        best = max(best, contamination.longest_stretch(text.tobytes(), wanted.tobytes(), shift)[1:])
        same = "".join("01"[a == b] for a, b in zip(words[max(shift, 0) :], item[max(-shift, 0) :], strict=False))
        run = max(run, *map(len, same.split("0")))
    return best, run


def test_leaks_equal_a_full_search(spark):
    """Every stretch with ten equal words in a row is found, in its full length; nothing else is."""
    rng = random.Random(8)
    items = [[f"i{n}x{k}" for k in range(rng.choice([13, 20, 45]))] for n in range(12)]
    texts = []
    for _ in range(60):
        words = [f"w{rng.randrange(99)}" for _ in range(rng.randrange(30))]
        for item in rng.sample(items, 2):
            start = rng.randrange(len(item))
            words += [x if rng.random() > 0.1 else "else" for x in item[start : start + rng.randrange(8, 45)]] + ["and"] * rng.randrange(4)
        texts.append(words)
    docs = spark.createDataFrame([(n, " ".join(w)) for n, w in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(n, " ".join(w)) for n, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.n_words, r.n_same) for r in contamination.find_leaks(docs, table).collect()}
    full = {(d, i): longest_anywhere(words, item) for d, words in enumerate(texts) for i, item in enumerate(items)}
    assert all(full[k][0] == told for k, told in found.items())
    assert {k for k, (best, run) in full.items() if best[0] and run >= 10} <= set(found)
    assert len(found) > 30


def test_very_long_items(spark):
    """An item of 50,000 words is stored once, and found by any passage of it."""
    item = [f"long{n}" for n in range(50_000)]
    rows = [(1, " ".join(item[30_000:30_020])), (2, " ".join(["x", *item, "y"])), (3, "clean")]
    found = contamination.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    )
    assert {(r.doc_id, r.start_word, r.n_words) for r in found.collect()} == {(1, 0, 20), (2, 1, 50_000)}
