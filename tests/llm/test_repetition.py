"""Periodic runs against a plain search over every period of every text."""

from __future__ import annotations

import random
import re

from ledgerlake.llm import repetition
from ledgerlake.llm.queries import repetition_report
from ledgerlake.llm.repetition import without_repeats
from tests.llm.rows import TEXTS, awkward, documents


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, spans = len(words), {}
    for p in range(1, n // 2 + 1):
        i = 0
        while i < n - p:
            j = i
            while j < n - p and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(12, 2 * p):
                spans.setdefault((i, j + p - i), p)
            i = j + 1
    runs = sorted((s, length, p) for (s, length), p in spans.items())
    gone = {i for s, length, p in runs for i in range(s + p, s + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive(seed: int) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 6)):
            unit = rng.choices("abc" if rng.random() < .6 else [f"w{i}" for i in range(500)], k=rng.choice([1, 2, 3, 5, 8, 13, 40, 70]))
            words += unit * rng.randrange(1, 6) + unit[:rng.randrange(len(unit))]
        texts.append(" ".join(words))
    return texts


def found(df):
    return [([tuple(r) for r in row.runs], row.collapsed) for row in df.orderBy("doc_id").collect()]


def test_runs_are_those_of_a_plain_search(spark):
    texts = [t for t in TEXTS if len(t or "") < 50_000] + repetitive(1)
    assert found(without_repeats(awkward(documents(spark, texts)))) == [plain(t) for t in texts]


def test_runs_across_tiles(spark, monkeypatch):
    """Tiles of a few words cut nearly every run into fragments."""
    monkeypatch.setattr(repetition, "TILE", 32)
    texts = repetitive(2)
    assert found(without_repeats(documents(spark, texts))) == [plain(t) for t in texts]


def test_long_text_of_one_word(spark):
    (runs, collapsed), = found(without_repeats(documents(spark, ["word " * 200_000])))
    assert runs == [(0, 200_000, 1)] and collapsed == "word"


def test_repeated_and_missing_ids(spark):
    rows = [(1, "x " * 20), (1, "y z"), (1, "x " * 20), (None, "y " * 13), (None, None)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), len(r.runs), r.collapsed) for r in got) == [("1", 0, "y z"), ("1", 1, "x"), ("1", 1, "x"), ("None", 0, ""), ("None", 1, "y")]
    assert without_repeats(documents(spark, [])).count() == 0


def test_report(spark):
    docs = documents(spark, ["a b c " * 5 + "d", "a b"])
    many, none = repetition_report(docs).orderBy("doc_id").collect()
    assert tuple(many)[:6] == (0, 1, 0, 15, 3, 5000) and tuple(none)[:6] == (1, 0, None, None, None, None)
    digests = spark.sql("select sha2('0,15,3\n', 256), sha2('a b c d', 256), sha2('', 256), sha2('a b', 256)").first()
    assert (many.runs_sha256, many.collapsed_sha256, none.runs_sha256, none.collapsed_sha256) == tuple(digests)
