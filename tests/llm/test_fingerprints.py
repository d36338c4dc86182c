"""SimHash groups against all pairs of fingerprints compared."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from ledgerlake.llm import fingerprints
from ledgerlake.llm.fingerprints import fingerprint, fingerprint_groups, linked_fingerprints
from ledgerlake.llm.components import connected_components
from tests.llm.rows import TEXTS, awkward, documents


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    return bits - (1 << 64) if bits >> 63 else bits


def smallest_reachable(bits):
    least = list(range(len(bits)))
    links = [(a, b) for a, b in combinations(range(len(bits)), 2) if ((bits[a] ^ bits[b]) & (1 << 64) - 1).bit_count() <= 3]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


def test_groups_are_those_of_all_pairs(spark):
    rng = random.Random(5)
    texts = [t for t in TEXTS if len(t or "") < 50_000]
    for _ in range(30):
        base = rng.choices([f"w{i}" for i in range(300)], k=rng.choice([3, 40, 400]))
        for changes in (0, 0, 1, 2):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "other"
            texts.append(" ".join(copy))
    bits = [plain_fingerprint(t) for t in texts]
    assert [fingerprint(t) for t in texts] == bits
    found = fingerprint_groups(awkward(documents(spark, texts))).collect()
    assert sorted(map(tuple, found)) == list(zip(range(len(texts)), bits, smallest_reachable(bits)))


def test_spark_hashes_alike(spark):
    assert spark.sql("select xxhash64('one two three')").first()[0] == fingerprint("One two three")


def test_trees_lose_no_link(spark, monkeypatch):
    """Many shards, deep cuts inside them, a dense group and long chains of near fingerprints."""
    monkeypatch.setattr(fingerprints, "SHARD", 64)
    monkeypatch.setattr(fingerprints, "AT_ONCE", 500)
    rng = np.random.default_rng(1)
    bits = set(rng.integers(-(1 << 63), 1 << 63, 900).tolist())
    for start in list(bits)[:40]:
        x = start & (1 << 64) - 1
        for _ in range(12):
            for b in rng.choice(64, rng.integers(1, 5), replace=False):
                x ^= 1 << int(b)
            bits.add(x - (1 << 64) if x >> 63 else x)
    bits |= {1 << a | 1 << b for a in range(20) for b in range(20)}
    bits = sorted(bits)
    roots = dict(map(tuple, connected_components(linked_fingerprints(spark.createDataFrame([(b,) for b in bits], "bits bigint"))).collect()))
    assert [roots.get(b, b) for b in bits] == [bits[i] for i in smallest_reachable(bits)]


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d"), (4, "a b c d"), (4, "zz yy xx ww vv"), (None, "q r s t u"), (2, None)]
    found = fingerprint_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == sorted([(None, 4), (4, 4), (4, 4), (None, None), (2, 2)], key=str)
    assert fingerprint_groups(documents(spark, [])).count() == 0
