"""The manifest against trees built level by level, on rows made up for the tests."""

import hashlib
import random

import pytest

from tidemark.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of some nodes, and the siblings of each by level, with its place among them."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            run = nodes[k // 8 * 8 : k // 8 * 8 + 8]
            paths[leaf].append((k % 8, run[: k % 8] + run[k % 8 + 1 :]))
        nodes = [sha(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
        at = [k // 8 for k in at]
    return nodes[0], paths


def row(doc_id, source, lang, n_chars, text):
    return sha(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, source, lang, n_chars, text)))


def by_hand(rows):
    """Rows of (id, source, language, length, text, received text)."""
    parts = {}
    for r in rows:
        parts.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, row(*r[:5]), row(*r[:4], r[5])))
    names = sorted(parts, key=lambda x: (x is not None, (x or "").encode()))
    grown = [tree([leaf for _, _, leaf, _ in sorted(parts[x])]) for x in names]
    root, above = tree([subroot for subroot, _ in grown])
    want = []
    for name, (subroot, paths), up in zip(names, grown, above, strict=True):
        for (_, i, leaf, now), path in zip(sorted(parts[name]), paths, strict=True):
            for place, others in path + up:
                now = sha(*others[:place], now, *others[place:])
            proof = sha(*(x for _, others in path + up for x in others))
            want.append((i, leaf, subroot, root, proof, now, now == root))
    return sorted(want)


@pytest.mark.parametrize("levels", [manifest.LEVELS, 1])
def test_proofs(spark, levels):
    """Parts of one row and of many, missing values, altered texts; with blocks of 8, trees go over several tables."""
    rng = random.Random(6)
    names = ["en"] * 30 + ["de"] * 4 + ["é", "", "Z", "a", None, *(f"x{n}" for n in range(9))]
    rows = []
    for n in rng.sample(range(10**6), 300):
        text = rng.choice(["", "é ü", "Some Text", "x" * 5000, None])
        rows.append((n, rng.choice(["web", None]), rng.choice(names), rng.choice([None, 5]), text, text.lower() if text and n % 3 == 0 else text))
    rows += [(10**7, "web", "lone", 1, "t", "t"), (0, "b", "en", 1, "t", "t"), (0, "a", "en", 1, "t", "T"), (0, "a", "en", 1, "t", "t")]
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received string").repartition(5)
    assert sorted(map(tuple, manifest.prove(table, "received", levels).collect())) == by_hand(rows)


def test_empty_and_single_tables(spark):
    kinds = "doc_id long, source string, lang string, n_chars long, text string"
    assert manifest.prove(spark.createDataFrame([], kinds)).count() == 0
    found = manifest.prove(spark.createDataFrame([(None, None, None, None, None)], kinds)).first()
    assert found.root == found.subroot == found.leaf == sha("-----") and found.proof_sha256 == sha() and found.verified
