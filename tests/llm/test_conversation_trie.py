"""The conversation trie against one built in a dictionary."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from ledgerlake.llm.queries import trie_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, id string, pos string, block string"


def plain_trie(turns, ids):
    said = defaultdict(list)
    for conv, turn, role, text in turns:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: tuple(t[2:] for t in sorted(said[c])) for c in ids}
    members = defaultdict(list)
    for c, path in said.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        tokens = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        leaf = lambda p: not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in members)
        ends = ",".join(str(c) for c in sorted(convs) if said[c] == path)
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs), sum(len(p) == len(path) + 1 for p in below),
                     sum(map(leaf, below)), tokens, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def check(spark, turns, ids):
    table = spark.createDataFrame([(*t, "other", "other", "other") for t in turns], SCHEMA)
    found = trie_report(table, spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(turns, ids)


def test_random_conversations(spark):
    """Made-up chats of 0 to 37 turns with common beginnings, ties, nulls and repeated turns."""
    rng, turns = random.Random(4), []
    for conv in range(60):
        for turn in range(rng.choice([0, 1, 2, 3, 5, 8, 9, 16, 37])):
            text = f"said {turn}" if turn < conv % 7 else rng.choice(["yes", "no  way", "", None, "\t"])
            turns.append((conv, turn // 2 if conv % 5 == 0 else turn or None, rng.choice(["user", None]) if turn > 3 else "user", text))
    turns += turns[:20]
    rng.shuffle(turns)
    check(spark, turns, range(60))


def test_conversations_without_turns(spark):
    check(spark, [], [7, 3])
    check(spark, [(5, 0, "user", "hello there")], [5, 2, 9])
    assert trie_report(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "conv_id bigint")).count() == 0
