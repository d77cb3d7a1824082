"""Fingerprint groups against a comparison of all pairs, on rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tidemark.llm import fingerprints


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashed = [xxh64_intdigest(x.encode(), 42) for x in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def components(prints):
    """The smallest place that each print is linked with, from all pairs."""
    home = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and home[a] != home[b]:
                low, high = sorted((home[a], home[b]))
                home = [low if x == high else x for x in home]
    return home


def test_any_three_wrong_bits_leave_a_common_key():
    rng = random.Random(1)
    for wrong in (*(sum(1 << b for b in rng.sample(range(64), 3)) for _ in range(300)), *(7 << b for b in range(62)), 1, 3):
        one = rng.getrandbits(64)
        key, owner = fingerprints.keys(np.array([one, one ^ wrong], np.uint64))
        assert set(key[owner == one]) & set(key[owner != one])


def test_golay_code_is_perfect():
    words = np.arange(1 << 23, dtype=np.uint32)[:: 1 << 5]
    nearest = fingerprints.codewords(words)
    assert nearest.max() < 4096
    assert len(np.unique(fingerprints.ERRORS)) == 2048


@pytest.mark.parametrize("crowd", [fingerprints.CROWD, 3])
def test_links_connect_what_all_pairs_connect(spark, crowd):
    """Crowded groups, compared through the points between them, give the same components."""
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {0, *centres}
    for centre in centres:
        for _ in range(40):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))))
    prints = sorted(prints)
    signed = {x - (x >> 63 << 64): n for n, x in enumerate(prints)}
    table = spark.createDataFrame([(x,) for x in signed], "print long").repartition(3)
    links = fingerprints.fingerprint_links(table, crowd).collect()
    home = list(range(len(prints)))
    for r in links:
        assert (prints[signed[r.src]] ^ prints[signed[r.dst]]).bit_count() <= 3
        low, high = sorted((home[signed[r.src]], home[signed[r.dst]]))
        home = [low if x == high else x for x in home]
    assert home == components(prints)


def test_groups_of_documents(spark):
    """Copies, near copies, short, empty, missing and very long texts, repeated rows and a missing id."""
    rng = random.Random(3)
    base = [" ".join(f"w{rng.randrange(500)}é" for _ in range(n)) for n in (1, 2, 3, 60, 200, 400, 70000)]
    rows = list(enumerate(base))
    for n in range(60):
        words = base[3 + n % 3].split()
        words[rng.randrange(len(words))] = "Other"
        rows.append((100 + n, "\t".join(words)))
    rows += [(7, None), (8, ""), (9, " \n"), (50, base[3].upper()), (50, base[3].upper()), (None, base[4]), (None, "alone")]
    docs = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, print int").repartition(3)
    prints = [by_hand(t) for _, t in rows]
    home = components(prints)
    least = {h: min((i for (i, _), x in zip(rows, home, strict=True) if x == h and i is not None), default=None) for h in home}
    want = Counter((i, f"{p:016x}", least[h]) for (i, _), p, h in zip(rows, prints, home, strict=True))
    assert Counter(map(tuple, fingerprints.fingerprint_groups(docs).collect())) == want
    assert fingerprints.fingerprint_groups(docs.limit(0)).count() == 0
