"""Near-duplicate groups against all pairs compared in full."""

from __future__ import annotations

import random
import re
from itertools import combinations

from ledgerlake.llm import near_duplicates
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.near_duplicates import near_duplicate_groups
from tests.llm.rows import TEXTS, awkward, documents


def shingle_set(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(texts, percent):
    """Smallest index reachable over links, by comparing every pair."""
    sets, least = [shingle_set(t) for t in texts], list(range(len(texts)))
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return [(i, len(s), m, i == m) for i, (s, m) in enumerate(zip(sets, least))]


def variants(seed: int) -> list[str]:
    """Texts of random words with copies changed in zero to eight places."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([4, 6, 30, 80, 200]))
        for changes in (0, 0, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(changes if len(base) > 6 else 0):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


def test_groups_are_those_of_all_pairs(spark):
    texts = TEXTS + variants(3)
    for percent in (80, 85):
        found = near_duplicate_groups(awkward(documents(spark, texts)), percent)
        assert sorted(map(tuple, found.collect())) == groups(texts, percent)


def test_documents_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    found = near_duplicate_groups(spark.createDataFrame(rows), 85).collect()
    expected = groups([r.text for r in rows], 85)
    assert sorted(map(tuple, found)) == [(rows[i].doc_id, n, rows[m].doc_id, k) for i, n, m, k in expected]


def test_repeated_and_missing_ids(spark):
    a, b = "a b c d e f g", "h i j k l m n"
    docs = spark.createDataFrame([(5, a), (5, b), (3, b), (7, a), (None, a), (None, None)], "doc_id bigint, text string")
    found = near_duplicate_groups(docs).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(5, 3, 3, False), (5, 3, 3, False), (3, 3, 3, True), (7, 3, 3, False),
                                                         (None, 3, None, True), (None, 0, None, True)], key=str)
    assert near_duplicate_groups(docs.where("false")).count() == 0


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 900), (900, 900)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(chain, "x int, y int")).collect()))
    assert found == {**{i: 0 for i in range(1, 301)}, 1000: 900}


def test_pairs_compared_grow_with_a_large_group(spark, monkeypatch):
    """Variants of one text, most of them just too different to be linked."""
    compared = []

    def noted(pairs, *rest):
        compared[-1] += pairs.count()
        return confirm(pairs, *rest)

    confirm = near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", noted)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    for size in (100, 600):
        texts = []
        for _ in range(size):
            copy = list(base)
            for at in rng.sample(range(150), rng.randrange(1, 6)):
                copy[at] = f"x{rng.random()}"
            texts.append(" ".join(copy))
        compared.append(0)
        found = near_duplicates.near_duplicate_groups(documents(spark, texts), 85)
        assert sorted(map(tuple, found.collect())) == groups(texts, 85)
    assert compared[1] < 12 * compared[0]


def test_one_document_of_each_group_stays(spark):
    docs = awkward(documents(spark, ["a b c d e f", "a b c d e f", "q r s t u v", None]))
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
